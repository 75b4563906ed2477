import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.bpe import BpeCodec, Vocabulary
from tallybrook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallybrook.llm.ragged import Ragged
from tallybrook.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    library_encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tallybrook.llm.transducer import Transducer, compile_transducer
from tests.helpers import assert_rows, to_multiset, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    tokenizer,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'aZé9́ \u0085 　\x1c\x00Σ😀",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=5,
)


def definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def ragged_to_lists(ragged):
    return [row.tolist() for row in ragged.rows()]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunk_encoder_and_bpe_merges_match_reference_token_ids(name):
    encoder = library_encoder(definition(name))
    vocabulary = Vocabulary(definition(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    def check_token_ids(texts):
        expected = [reference_token_ids(name, text) for text in texts]
        assert (
            ragged_to_lists(encoder.encode(pa.array(["skipped", *texts])[1:]))
            == expected
        )
        for text, ids in zip(texts, expected, strict=True):
            parts = [
                vocabulary.merge(part) if isinstance(part, str) else [part]
                for part in vocabulary.split(text)
            ]
            assert sum(parts, []) == ids

    check_token_ids()


def test_full_cache_evicts_rare_chunks_without_changing_results():
    cache_misses = []

    def encode_chunks(chunks):
        cache_misses.extend(chunks)
        return Ragged.of_lists(
            [reference_token_ids(BYTE_TOKENIZER, chunk) for chunk in chunks], ID_TYPE
        )

    encoder = ChunkEncoder(encode_chunks, may_cut=True, capacity=2000)
    for seed in [*range(20), 0]:
        text = f"{generate_text(seed)} frequent rare{seed}"
        assert ragged_to_lists(encoder.encode(pa.array([text]))) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]
    assert (cache_misses.count(" frequent"), cache_misses.count(" rare0")) == (1, 2)


def test_skips_chunking_for_unsupported_pre_tokenizer_config():
    config = json.loads(definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two\nthree"
    assert ragged_to_lists(library_encoder(config_json).encode(pa.array([text]))) == [
        load_tokenizer(config_json).encode(text).ids
    ]


def build_transducer(directory, entries):
    (directory / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon"))


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=4), st.lists(st.integers(0, 3), max_size=3)
    ),
    st.lists(st.text("abé\0")),
)
def test_transducer_lookup_matches_source_mapping(
    tmp_path_factory, entries, extra_words
):
    words = [*entries, *extra_words]
    lexicon = build_transducer(tmp_path_factory.mktemp("lexicon"), entries)
    found, ids = lexicon.look_up(Ragged.of_binary(pa.array(words, pa.string())))
    assert found.tolist() == [word in entries for word in words]
    assert ragged_to_lists(ids) == [entries.get(word, []) for word in words]


def test_transducer_shares_common_suffixes(tmp_path):
    entries = {
        f"{prefix}inging": [token_id, 7, 7]
        for token_id, prefix in enumerate("abcdefghij")
    }
    assert build_transducer(tmp_path, entries).arc_count == 10 + len("inging") + 1


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_codec_matches_reference_tokenizer_on_edge_cases(spark, name):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    codec = BpeCodec.compile(docs_df, resolve_tokenizer_path(name), lexicon_size=200)
    expected = [
        (doc_id, tuple(reference_token_ids(name, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (doc_id, tuple(unpack_token_ids(ids)))
        for doc_id, ids in collect_rows(codec.encode(docs_df))
    ) == to_multiset(expected)
    expected_texts = [
        (doc_id, tokenizer(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_rows(codec.decode(codec.encode(docs_df)), expected_texts)


def test_codec_compiled_from_empty_corpus_falls_back_to_bpe_merges(spark):
    empty_df = documents(spark, [])
    codec = BpeCodec.compile(empty_df, resolve_tokenizer_path(WORD_TOKENIZER))
    assert codec.encode(empty_df).count() == 0
    encoded = codec.encode(documents(spark, [(1, generate_text(1))])).first()
    assert unpack_token_ids(encoded.ids) == reference_token_ids(
        WORD_TOKENIZER, generate_text(1)
    )
    assert_rows(
        codec.decode(create_df(spark, "doc_id BIGINT, ids BINARY", [(1, None)])),
        [(1, "")],
    )


def test_vocabulary_rejects_unsupported_tokenizer_options():
    config = json.loads(definition(WORD_TOKENIZER))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary(json.dumps(config))
