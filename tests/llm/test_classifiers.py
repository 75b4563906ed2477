import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm.language import LanguageIdentifier
from tallybrook.llm.quality import QualityClassifier
from tallybrook.llm.subwords import FeatureConfig, TrainingSample, TrainingConfig
from tests.helpers import assert_rows, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

SHORT_TRAINING = TrainingConfig(updates=1500)
ALPHABETS = {"north": "aeiklmnst", "south": "aeoulmrbd", "east": "аеиклмнст"}
WITH_LANG = "doc_id BIGINT, text STRING, lang STRING"
LABELS = "doc_id BIGINT, quality INT"


def make_language_rows(doc_ids):
    return [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for n in doc_ids
        for lang in [list(ALPHABETS)[n % 3]]
    ]


def make_quality_sample(seed):
    """Return ``(text, label)``: clean synthetic text (1) or one of two low-quality variants of it (0)."""
    words = generate_text(seed, 40).split()
    return [
        (" ".join(words), 1),
        ("!! ".join(words).upper(), 0),
        (" ".join(sorted(words[:4] * 10)), 0),
    ][seed % 3]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *make_language_rows(range(150)),
        (500, "no label", None),
        (501, None, "north"),
        (None, "no id", "west"),
    ]
    return LanguageIdentifier.fit(documents(spark, rows, WITH_LANG), SHORT_TRAINING)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *[(n, make_quality_sample(n)[1]) for n in range(90)],
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, [(n, make_quality_sample(n)[0]) for n in range(90)])
    return QualityClassifier.fit(
        docs_df, documents(spark, labels, LABELS), SHORT_TRAINING
    )


def test_features_are_word_and_char_ngrams_regardless_of_position():
    single_word_bag, _, repeated_word_bag, empty_bag = FeatureConfig(longest=3).bags(
        pa.array(["abc", "other words", " abc\nabc ", ""])
    )
    assert len(single_word_bag[0]) == len(
        ["abc", "a", "b", "c", " a", "ab", "bc", "c ", " ab", "abc", "bc "]
    )
    assert np.array_equal(single_word_bag, repeated_word_bag) and len(empty_bag[0]) == 0


def test_training_sample_respects_limits_and_keeps_rare_labels(spark):
    docs_df = documents(
        spark,
        [(n, "x" * 10, "rare" if n < 2 else "common") for n in range(500)],
        WITH_LANG,
    )
    labels_df = docs_df.selectExpr("doc_id", "lang AS label")
    sample = TrainingSample.draw(docs_df, labels_df, TrainingConfig(max_rows=40))
    assert sample.labels == ["common"] * 20 + ["rare"] * 2 and sample.totals == {
        "common": 498,
        "rare": 2,
    }
    assert (
        TrainingSample.draw(
            docs_df, labels_df, TrainingConfig(max_characters=100)
        ).labels
        == ["common"] * 5 + ["rare"] * 2
    )


def test_identifies_language_of_held_out_texts(spark, identifier):
    held_out_rows = make_language_rows(range(1000, 1090))
    predictions_df = identifier.identify(documents(spark, held_out_rows, WITH_LANG))
    assert_rows(
        predictions_df.drop("score"),
        [(doc_id, lang, False) for doc_id, _, lang in held_out_rows],
    )


def test_language_identification_uses_full_text(spark, identifier):
    text = f"{generate_text(1, 2000, ALPHABETS['north'])} {generate_text(2, 20_000, ALPHABETS['east'])}"
    assert (
        identifier.identify(documents(spark, [(1, text)])).first().lang_pred == "east"
    )


def test_unknown_script_is_rejected_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    rows = [*EDGE_CASE_ROWS, (50, "漢字 かな 漢字"), (51, "12 + 3 😀")]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert to_multiset((row.doc_id,) for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        2,
        3,
        None,
        51,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(row.rejected for row in predictions if row.doc_id in (1, 50, 51))


def test_quality_filter_keeps_only_clean_held_out_texts(spark, classifier):
    accepted_df = classifier.accepted(
        documents(spark, [(n, make_quality_sample(n)[0]) for n in range(1000, 1090)]),
        0.3,
    )
    assert_rows(
        accepted_df.select("doc_id"),
        [(n,) for n in range(1000, 1090) if make_quality_sample(n)[1]],
    )
    assert_extra_columns_preserved(accepted_df)


def test_scores_every_edge_case_row(spark, classifier):
    scores = classifier.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_empty_training_set_gives_default_predictions(spark):
    empty_df = documents(spark, [], WITH_LANG)
    single_doc_df = documents(spark, [(1, "text")])
    identifier = LanguageIdentifier.fit(empty_df)
    classifier = QualityClassifier.fit(single_doc_df, documents(spark, [], LABELS))
    assert (
        identifier.identify(empty_df).count() == classifier.score(empty_df).count() == 0
    )
    assert_rows(identifier.identify(single_doc_df), [(1, "und", 0.0, True)])
    assert_rows(classifier.score(single_doc_df), [(1, 0.5)])
