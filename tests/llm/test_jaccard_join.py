import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallybrook.llm import jaccard_join
from tallybrook.llm.documents import with_facts
from tallybrook.llm.jaccard_join import ChosenPathJoin
from tallybrook.llm.linking import LINK_SCHEMA, resolve_link_components, tiled
from tallybrook.llm.runtime import workspace
from tallybrook.session import temporary_settings
from tests.helpers import assert_rows, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    brute_force_connected_components,
    documents,
    mutate_text,
    generate_text,
)


def shingles(text):
    words = (text or "").lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    shingle_sets = [shingles(text) for _, text in rows]
    component_ids, degrees = brute_force_connected_components(
        shingle_sets,
        lambda a, b: not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8,
    )
    return [
        (row[0], rows[root_index][0], degree)
        for row, root_index, degree in zip(rows, component_ids, degrees, strict=True)
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = [
        mutate_text(generate_text(100 + n // 6, 150), n % 6, n) for n in range(120)
    ]
    chain_words = generate_text(1, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # A Jaccard similarity of 4/5 is exactly at the threshold, and 3/4 is below it.
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "k l m n o p q r",
        "k l m n o p q",
        "Two  words",
        "two\nWORDS",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    assert_rows(
        ChosenPathJoin().classes(documents(spark, rows)),
        brute_force_jaccard_clusters(rows),
    )


def test_skewed_buckets_are_split_and_tiled_without_losing_links(spark, as_if_big):
    texts = [mutate_text(generate_text(1, 200), 1 + n % 5, n) for n in range(70)] + [
        generate_text(2)
    ] * 60
    texts += [f"{generate_text(3, 70)} {generate_text(100 + n, 30)}" for n in range(60)]
    rows = list(enumerate(texts))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        assert_rows(
            ChosenPathJoin(small_bucket=8, passes=2).classes(documents(spark, rows)),
            brute_force_jaccard_clusters(rows),
        )


def test_documents_sharing_only_a_passage_are_not_compared(spark, monkeypatch):
    candidate_counts = []

    def spy_tiled(members_df, load, work):
        candidate_counts.append(members_df.count())
        return tiled(members_df, load, work)

    monkeypatch.setattr(jaccard_join, "tiled", spy_tiled)
    texts = [f"{generate_text(3, 80)} {generate_text(100 + n, 20)}" for n in range(80)]
    rows = list(enumerate([*texts, f"{texts[0]} again", f"{texts[1]} again"]))
    assert_rows(
        ChosenPathJoin(small_bucket=30, passes=1).classes(documents(spark, rows)),
        brute_force_jaccard_clusters(rows),
    )
    assert candidate_counts[-1] == 4


def test_keeps_one_representative_per_cluster(spark):
    near_duplicates = [
        (100 + n, mutate_text(generate_text(1, 150), n % 7, n)) for n in range(40)
    ]
    representative_ids = {
        cluster_id for _, cluster_id, _ in brute_force_jaccard_clusters(near_duplicates)
    }
    deduplicated_df = ChosenPathJoin().representatives(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (50, mutate_text(generate_text(4), 1, 0)),
                *near_duplicates,
            ],
        )
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {
            *EDGE_CASE_ROWS,
            *(row for row in near_duplicates if row[0] in representative_ids),
        },
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert_rows(ChosenPathJoin().classes(documents(spark, [])), [])


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathJoin(threshold=1).runs
        == 1
        < ChosenPathJoin(recall=0.9).runs
        < ChosenPathJoin().runs
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


def test_tile_size_is_bounded_and_core_cost_is_linear(spark):
    members_df = spark.range(1000).selectExpr(
        "0 AS bucket", "id AS node", "id >= 10 AS is_core"
    )
    with workspace(spark, "test") as work:
        tile_sizes = [
            count
            for _, count in collect_rows(
                tiled(members_df, F.lit(1 / 32), work).groupBy("tile").count()
            )
        ]
    assert max(tile_sizes) < 80 and sum(tile_sizes) < 1400


def test_components_merge_across_link_partitions(spark):
    links = [(b"%d" % n, b"%d" % (n + 2)) for n in range(40)]
    random.Random(0).shuffle(links)
    with workspace(spark, "test") as work:
        node_roots = collect_rows(
            resolve_link_components(
                create_df(spark, LINK_SCHEMA, links), work, links_per_task=15
            )
        )
    assert (
        len(node_roots) == 42
        and len({(int(node) % 2, root) for node, root in node_roots}) == 2
    )
    assert all(int(node) % 2 == int(root) % 2 for node, root in node_roots)


def test_sketches_are_deleted_from_disk_before_texts_are_fetched(
    spark, tmp_path, monkeypatch
):
    stored_columns = set()

    def spy_with_facts(df, facts):
        stored_columns.update(
            name
            for file in tmp_path.rglob("*.parquet")
            for name in pq.read_schema(file).names
        )
        return with_facts(df, facts)

    monkeypatch.setattr("tallybrook.storage.shared_root", lambda spark: str(tmp_path))
    monkeypatch.setattr("tallybrook.llm.jaccard_join.with_facts", spy_with_facts)
    docs_df = documents(
        spark,
        [
            (1, generate_text(1)),
            (2, mutate_text(generate_text(1), 1, 0)),
            (3, generate_text(3)),
        ],
    )
    assert_rows(ChosenPathJoin().classes(docs_df), [(1, 1, 1), (2, 1, 1), (3, 3, 0)])
    assert "node" in stored_columns and "sketch" not in stored_columns
