"""Cosine nearest-neighbour search with a few stable random projections (SRS; Sun, Wang, Qin, Zhang and Lin, 2014).

Unit vectors are projected onto m Gaussian directions. The ratio of projected to true squared distance then follows
the chi-square distribution with m degrees of freedom. Each query retrieves candidates from a kd-tree at increasing
projected radii and scores them exactly, until any point closer than its k-th best would have been retrieved with
the requested confidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.llm.kd_tree import KdTree
from tallybrook.llm.runtime import RESULTS_WORKSPACE, Workspace, ship_library, workspace

_FIRST_SHELL, _SHELL_GROWTH = 0.02, 3
_LEAF_SIZE = 128
_QUERY_BLOCK_SIZE = 1024
_MAX_VALUES_PER_BLOCK = 1 << 20
_MIN_DISTANCE = 1e-9


@dataclass(frozen=True)
class ProjectedSearch:
    """Finds each of a query's ``k`` true nearest neighbours with probability at least ``confidence``.

    All vectors are indexed, in shards of about ``shard_values`` values. Queries are replicated to every shard in
    blocks of the same size, or of ``block_queries`` queries if that is smaller. The search verifies few points if
    neighbours are much closer than other vectors, and most points otherwise. A confidence of 1 makes it exhaustive.

    Rows are ignored if their id is null, or their vector is null, empty, zero or contains a null or non-finite value.
    Only vectors of equal length are compared. Rows are deduplicated by id, keeping the greatest vector.
    """

    k: int = 5
    projections: int = 8
    confidence: float = 0.98
    shard_values: int = 1 << 20
    block_queries: int = 1 << 14
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact cosine ``score``; smaller ids win ties.

        Both inputs must have ``vec_id`` and ``embedding``. A query never matches the row with its own id.
        """
        ship_library(vectors.sparkSession)
        with workspace(vectors.sparkSession, "neighbours") as ws:
            candidates = self._best_per_shard(
                ws.table(_prepare_vectors(vectors)),
                ws.table(_prepare_vectors(queries)),
                ws,
            )
            rank = (
                F.row_number()
                .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
                .alias("rank")
            )
            return RESULTS_WORKSPACE.table(
                candidates.select("query_id", rank, "vec_id", "score").where(
                    F.col("rank") <= self.k
                )
            )

    def recall(self, vectors: DataFrame, queries: DataFrame) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds, measured against an exhaustive search."""
        ground_truth = (
            replace(self, confidence=1)
            .search(vectors, queries)
            .select("query_id", "vec_id")
        )
        joined = ground_truth.join(
            self.search(vectors, queries), ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _best_per_shard(
        self, vectors: DataFrame, queries: DataFrame, ws: Workspace
    ) -> DataFrame:
        # Replication of both sides is lowest when blocks are as large as shards, so only memory limits their size.
        load = F.greatest(
            F.sum("size") / self.shard_values, F.count("*") / self.block_queries
        )
        shard_counts = vectors.groupBy("size").agg(
            F.ceil(F.sum("size") / self.shard_values).alias("shard")
        )
        block_counts = queries.groupBy("size").agg(F.ceil(load).alias("block"))
        partition_counts = ws.lookup(shard_counts.join(block_counts, "size"))

        def group_by_tile(df: DataFrame, partition_col: str, replicate_col: str):
            return (
                partition_counts.join(df, ["size"])
                .withColumn(
                    partition_col, F.pmod(F.xxhash64("vec_id"), F.col(partition_col))
                )
                .withColumn(
                    replicate_col,
                    F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)),
                )
                .groupBy("size", "shard", "block")
            )

        tiles = group_by_tile(vectors, "shard", "block").cogroup(
            group_by_tile(queries, "block", "shard")
        )
        schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        return tiles.applyInArrow(
            lambda shard, block: self._search_tile(shard, block), schema
        )

    def _search_tile(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        top_k = _TopKNeighbours(_VectorBatch(block), _VectorBatch(shard), self.k)
        if not (len(shard) and len(block)):
            return top_k.table()
        projection = np.random.default_rng(self.seed).normal(
            size=(top_k.points.unit.shape[1], self.projections)
        )
        points = top_k.points.unit @ projection
        centres = top_k.queries.unit @ projection
        point_sq_norms = (points * points).sum(axis=1)
        centre_sq_norms = (centres * centres).sum(axis=1)
        tree = KdTree(points, _LEAF_SIZE)
        stop_ratio = chi_square_quantile(self.confidence, self.projections)
        # Append columns for the squared norms so that a single matrix product gives squared distances.
        augmented_centres = np.column_stack(
            [-2 * centres, centre_sq_norms, np.ones(len(block))]
        )
        augmented_points = np.column_stack(
            [points, np.ones(len(shard)), point_sq_norms]
        )

        # Each iteration searches between the squared radii `inner` and `outer`; no point is beyond `max_sq_distance`.
        max_sq_distance = 2 * (centre_sq_norms + point_sq_norms.max()) + 1
        inner = np.full(len(block), -1.0)
        outer = np.full(len(block), _FIRST_SHELL * self.projections)
        active_queries = np.arange(len(block))
        while len(active_queries):
            for query_chunk in np.array_split(
                active_queries, math.ceil(len(active_queries) / _QUERY_BLOCK_SIZE)
            ):
                for query_idx, point_idx in tree.leaves_within(
                    centres, outer, query_chunk
                ):
                    sq_distances = (
                        augmented_points[point_idx] @ augmented_centres[query_idx].T
                    )
                    top_k.verify(
                        point_idx,
                        query_idx,
                        (sq_distances > inner[query_idx])
                        & (sq_distances <= outer[query_idx]),
                    )
            stop_sq_radii = np.minimum(
                stop_ratio * np.maximum(2 - 2 * top_k.scores[:, -1], _MIN_DISTANCE),
                max_sq_distance,
            )
            active_queries = active_queries[
                outer[active_queries] < stop_sq_radii[active_queries]
            ]
            inner = outer
            outer = np.minimum(outer * _SHELL_GROWTH, stop_sq_radii)
        return top_k.table()


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    shapes = degrees_of_freedom / 2 + np.arange(2 * high)
    log_factorials = np.array([math.lgamma(shape + 1) for shape in shapes])
    while high - low > 1e-9:
        mid = (low + high) / 2
        cdf = np.exp(shapes * math.log(mid / 2) - mid / 2 - log_factorials).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


def _prepare_vectors(df: DataFrame) -> DataFrame:
    # Single-precision vectors are only upcast inside the tasks, which halves the data transferred to them.
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_df = df.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return (
        valid_df.dropna()
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
    )


class _VectorBatch:
    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        values = (
            table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        values = values.reshape(len(table), -1 if len(table) else 1)
        # Scaling by a power of two preserves cosine similarity and keeps the squares from overflowing.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.unit = (self.values / self.norms[:, None]).astype(np.float32)


class _TopKNeighbours:
    """Tracks the top ``k`` verified points for each query, in descending score order."""

    def __init__(self, queries: _VectorBatch, points: _VectorBatch, k: int):
        self.queries = queries
        self.points = points
        self._k = k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.zeros(self.scores.shape, np.int64)

    def verify(
        self, point_idx: np.ndarray, query_idx: np.ndarray, mask: np.ndarray
    ) -> None:
        """Score the pairs selected by ``mask`` (one row per point, one column per query) and update the top ``k``."""
        has_candidates = mask.any(axis=0)
        dimensions = self.points.unit.shape[1]
        query_idx = query_idx[has_candidates]
        mask = mask.compress(has_candidates, axis=1)
        # A single-precision product prunes pairs that score too low even allowing for worst-case rounding error.
        min_scores = (
            self.scores[query_idx, -1].astype(np.float32)
            - (dimensions + 4) * np.finfo(np.float32).eps
        )
        candidates = np.flatnonzero(
            mask
            & (
                self.points.unit[point_idx] @ self.queries.unit[query_idx].T
                >= min_scores
            )
        )
        chunk_size = max(1, _MAX_VALUES_PER_BLOCK // dimensions)
        for start in range(0, len(candidates), chunk_size):
            rows, columns = np.divmod(
                candidates[start : start + chunk_size], len(query_idx)
            )
            self._merge(query_idx[columns], point_idx[rows])

    def _merge(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        scores = (self.queries.values[query_idx] * self.points.values[point_idx]).sum(
            axis=1
        )
        scores /= self.queries.norms[query_idx] * self.points.norms[point_idx]
        scores[self.queries.ids[query_idx] == self.points.ids[point_idx]] = -np.inf
        affected_queries = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected_queries, self._k)])
        scores = np.concatenate([scores, self.scores[affected_queries].ravel()])
        ids = np.concatenate(
            [self.points.ids[point_idx], self._ids[affected_queries].ravel()]
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[affected_queries], self._ids[affected_queries] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def table(self) -> pa.Table:
        is_filled = np.isfinite(self.scores)
        query_ids = np.repeat(self.queries.ids, is_filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[is_filled],
                "score": self.scores[is_filled],
            }
        )
