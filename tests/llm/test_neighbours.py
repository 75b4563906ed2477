import math

import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm.kd_tree import KdTree
from tallybrook.llm.neighbours import ProjectedSearch, chi_square_quantile
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import documents


def vectors(spark, rows):
    return documents(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def brute_force_knn(points, query_ids, k=5):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    return {
        (query, neighbour): similarities[query, neighbour]
        for query in query_ids
        for neighbour in np.argsort(-similarities[query])[:k]
    }


def test_chi_square_quantiles_match_reference_values():
    expected = {(0.95, 1): 3.841, (0.99, 8): 20.09, (0.5, 30): 29.336}
    assert {case: round(chi_square_quantile(*case), 3) for case in expected} == expected


def test_kd_tree_visits_all_points_within_radius_and_prunes_most_others():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    leaves = KdTree(points, 16).leaves_within(
        points[:1], np.array([0.25]), np.array([0])
    )
    visited = set(np.concatenate([leaf for _, leaf in leaves]))
    assert (
        set(np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.25)) <= visited
        and len(visited) < 400
    )


def test_recall_across_multiple_shards_and_blocks(spark):
    points = np.random.default_rng(1).normal(size=(1500, 24))
    vectors_df = vectors(spark, enumerate(points.tolist()))
    expected = brute_force_knn(points, range(0, 1500, 10))
    search = ProjectedSearch(shard_values=12_000, block_queries=64)
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_rows(
            search.search(vectors_df, vectors_df.where("vec_id % 10 = 0"))
        )
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
    assert search.recall(vectors_df, vectors_df.where("vec_id % 10 = 0")) == len(
        hits
    ) / len(expected)


def test_search_stops_early_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(2)
    original_leaves_within = KdTree.leaves_within
    visited = set()
    points = np.repeat(rng.normal(size=(800, 32)), 20, axis=0) + rng.normal(
        scale=0.01, size=(16_000, 32)
    )

    def spy_leaves_within(*args):
        for queries, leaf in original_leaves_within(*args):
            visited.update(leaf)
            yield queries, leaf

    monkeypatch.setattr(KdTree, "leaves_within", spy_leaves_within)
    shard = pa.table({"vec_id": np.arange(len(points)), "vector": points.tolist()})
    assert all(
        0 < vec_id < 20
        for vec_id in ProjectedSearch()
        ._search_tile(shard, shard[:1])["vec_id"]
        .to_pylist()
    )
    assert len(visited) < len(points) / 4


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            (6, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    neighbours_df = ProjectedSearch().search(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 6")
    )
    assert_rows(
        neighbours_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.0), (1, 4, 5, -1.0)]
    )


def test_duplicate_vectors_return_smallest_ids(spark):
    vectors_df = vectors(spark, [(n, [0.1, 0.7, -0.3]) for n in range(600)])
    neighbours_df = ProjectedSearch(k=2, shard_values=900).search(
        vectors_df, vectors_df.where("vec_id IN (1, 500)")
    )
    assert_rows(
        neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (500, 1, 0), (500, 2, 1)]
    )


def test_ranks_near_identical_vectors_in_double_precision(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=64) + rng.normal(scale=1e-4, size=(400, 64))).astype(
        np.float32
    )
    vectors_df = documents(
        spark, enumerate(points.tolist()), "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_rows(
            ProjectedSearch().search(vectors_df, vectors_df.where("vec_id < 20"))
        )
    }
    assert actual == pytest.approx(
        brute_force_knn(points.astype(np.float64), range(20)), abs=1e-14
    )


def test_empty_corpus_returns_no_neighbours(spark):
    assert_rows(
        ProjectedSearch().search(vectors(spark, []), vectors(spark, [(1, [1.0])])), []
    )
