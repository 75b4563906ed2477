"""Near-duplicate document detection with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingles collapse into one weighted set, whose tokens are its MinHash sketch values.
2. In each of several runs, buckets are split recursively on sampled tokens, so that similar sets tend to share a
   bucket. Buckets that are small or nearly homogeneous are compared by brute force on the sketches.
3. Candidate pairs form connected components, within which exact similarity is computed on the shingles.

No step materialises all pairs: tasks return one link and one count per member.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallybrook.frames import union_all
from tallybrook.llm.documents import (
    filter_kept_documents,
    select_keyed_texts,
    with_facts,
)
from tallybrook.llm.linking import (
    LINK_SCHEMA,
    resolve_link_components,
    map_tiles,
    find_component_roots,
    find_spanning_links,
    tiled,
)
from tallybrook.llm.ragged import Ragged, lengths_to_offsets
from tallybrook.llm.runtime import (
    RESULTS_WORKSPACE,
    Batches,
    Workspace,
    slice_batches,
    map_batches,
    workspace,
)
from tallybrook.llm.shingles import (
    SKETCH_SIZE,
    SKETCH_TYPE,
    build_shingle_sets,
    pairwise_jaccard,
    sketches,
)
from tallybrook.operators.lookup import LookupTable

# Counting requires a shuffle but splitting does not, so bucket sizes are only computed every few levels.
_LEVELS_PER_PASS = 3
_SHINGLES_PER_MEMBER = 512


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of lower-cased word shingles have a Jaccard similarity of at least ``threshold``.

    The number of runs is chosen to find a pair at the threshold with probability ``recall``, even if its buckets are
    split in all ``passes``. Every reported link is verified exactly. ``small_bucket`` is the number of sets per
    brute-force comparison block; a larger bucket that is not split further is distributed over several tasks.

    A text shorter than one shingle matches only texts with the same words. Null, empty and other texts without words
    match nothing. Duplicate rows count as copies, and rows that share an id are distinguished by their text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 512
    passes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other matching rows) for every row.

        A class is a connected component of the link graph. Its id is its smallest ``doc_id``, with nulls first.
        """
        # Jaccard distance is a metric, so sets within half the allowed distance of one pivot all match each other.
        classified = self._classify(docs, core_similarity=(1 + self.threshold) / 2)
        return classified.select(
            "document.doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each class, with all its columns."""
        # Sets that match the same pivot are connected, which is sufficient when link counts are not needed.
        classified = self._classify(docs, core_similarity=self.threshold)
        return filter_kept_documents(
            docs, classified.withColumn("kept", F.col("document") == F.col("leader"))
        )

    @property
    def min_agreement(self) -> int:
        """The number of sketch positions a candidate pair must agree on, using half the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    @property
    def runs(self) -> int:
        """The minimum number of runs that achieves the target recall.

        All runs share the same sketches, so the miss probability is computed separately for each agreement level.
        """
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        survival = 1
        extra_branch_prob, num_branches = math.modf(1 / self.threshold)
        for _ in range(self.passes * _LEVELS_PER_PASS):
            survival = 1 - (1 - agreement * survival) ** num_branches * (
                1 - extra_branch_prob * agreement * survival
            )
        agreement_probs = self._agreement_chances()[self.min_agreement :]
        miss_probs = 1 - survival[self.min_agreement :]
        return next(
            num_runs
            for num_runs in count(1)
            if agreement_probs @ (1 - miss_probs**num_runs) >= self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _classify(self, docs: DataFrame, core_similarity: float) -> DataFrame:
        """Assign each row its class representative (``leader``) and link count.

        Sets with at least ``core_similarity`` to their candidate component's pivot are not compared with each other.
        """
        with workspace(docs.sparkSession, "jaccard") as ws:
            nodes, sets, components = self._search(docs, ws)
            candidates = sets.join(components, "node").select(
                "document", "node", "weight", "root"
            )
            shingled = ws.table(
                self._shingled(
                    docs, ws.lookup(candidates.withColumnRenamed("root", "bucket"))
                )
            )
            matches = ws.table(
                self._exact_matches(
                    self._without_loners(shingled, ws), core_similarity, ws
                )
            )

            linked = sets.join(resolve_link_components(matches, ws), "node").select(
                "node", "root", "document"
            )
            representatives = ws.lookup(
                linked.groupBy("root").agg(F.min("document").alias("leader"))
            )
            near_duplicates = representatives.join(
                linked.drop("document"), ["root"]
            ).join(matches.groupBy("node").sum("links"), "node")
            n_links = F.coalesce("sum(links)", F.lit(0)) + F.col("weight") - 1
            assignments = sets.join(near_duplicates, "node", "left").select(
                "node", _leader_or_self(), n_links.alias("n_links")
            )
            classified = ws.lookup(assignments.where("n_links > 0")).join(
                nodes, ["node"], "left"
            )
            return RESULTS_WORKSPACE.table(
                classified.select(
                    "document",
                    _leader_or_self(),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                )
            )

    def _search(
        self, docs: DataFrame, ws: Workspace
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's ``node``, the distinct sets with their ``weight``, and their candidate components.

        Sketches account for most of the stored data, so they are deleted to free space before the texts are shuffled.
        """
        with workspace(docs.sparkSession, "sketches") as sketch_ws:
            sketched = sketch_ws.table(self._sketched(docs))
            sets = sketch_ws.table(
                sketched.where("node IS NOT NULL")
                .groupBy("node")
                .agg(
                    F.min("document").alias("document"),
                    F.count("*").alias("weight"),
                    F.min("sketch").alias("sketch"),
                )
            )
            components = resolve_link_components(
                self._candidate_links(sets.select("node", "sketch"), sketch_ws), ws
            )
            return (
                ws.table(sketched.drop("sketch")),
                ws.table(sets.drop("sketch")),
                components,
            )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        def compute_sketches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sets = build_shingle_sets(batch["text"], self.shingle_words)
                nodes = pa.array(
                    [xxh3_128_digest(row) if len(row) else None for row in sets.rows()],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"],
                        "node": nodes,
                        "sketch": sketches(sets),
                    }
                )

        schema = "document STRUCT<doc_id: BIGINT, text_hash: BIGINT>, node BINARY, sketch BINARY"
        return map_batches(select_keyed_texts(docs), compute_sketches, schema)

    def _candidate_links(self, sets: DataFrame, ws: Workspace) -> DataFrame:
        """Return links connecting the sets that share a bucket and whose sketches agree on enough positions."""
        members = sets.withColumn(
            "bucket", F.explode(F.sequence(F.lit(1), F.lit(self.runs)))
        )
        small_buckets, large_buckets = [], []
        for passes_left in reversed(range(self.passes)):
            for _ in range(_LEVELS_PER_PASS):
                members = self._split(members)
            bucket_sizes = ws.lookup(
                members.groupBy("bucket").count().where("count > 1")
            )
            collisions = ws.table(
                bucket_sizes.join(members.drop("sketch"), ["bucket"]).join(sets, "node")
            )
            is_small = F.col("count") <= self.small_bucket
            small_buckets.append(
                collisions.where(is_small).select(
                    F.col("bucket").alias("tile"), "node", "sketch"
                )
            )
            if bucket_sizes.table.where(~is_small).isEmpty():
                break
            members = ws.table(self._around_pivots(collisions.where(~is_small), ws))
            if passes_left:
                # Splitting cannot shrink a homogeneous bucket, so only split those with many non-core members.
                splittable = ws.lookup(
                    members.where("NOT is_core")
                    .groupBy("bucket")
                    .count()
                    .where(~is_small)
                )
                large_buckets.append(splittable.join(members, ["bucket"], "left_anti"))
                members = splittable.join(members, ["bucket"], "left_semi")
            else:
                large_buckets.append(members)
        if not large_buckets:
            return map_tiles(
                union_all(small_buckets), self._compare_sketches, LINK_SCHEMA
            )
        members = ws.table(union_all(large_buckets))
        tiles = tiled(members, F.lit(1 / self.small_bucket), ws).select(
            "tile", "node", "sketch"
        )
        links = map_tiles(
            union_all([*small_buckets, tiles]), self._compare_sketches, LINK_SCHEMA
        )
        return links.union(members.where("is_core").select("node", "pivot"))

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each bucket on an average of 1 / threshold sampled sketch positions, with one child per token."""
        uniform_sample = F.xxhash64("bucket", F.lit(self.seed)) / 2.0**64 + 0.5
        branches = F.sequence(F.lit(1), F.floor(uniform_sample + 1 / self.threshold))
        path_hash = F.xxhash64("bucket", F.lit(self.seed), "branch")
        child_bucket = F.xxhash64(
            path_hash,
            _sketch_value_at(
                F.col("sketch"), F.pmod(path_hash, F.lit(SKETCH_SIZE)).cast("int")
            ),
        )
        return members.withColumn("branch", F.explode(branches)).select(
            child_bucket.alias("bucket"), "node", "sketch"
        )

    def _around_pivots(self, members: DataFrame, ws: Workspace) -> DataFrame:
        """Pick a pivot per bucket and flag its candidate matches as ``is_core``; the pivot connects them all."""
        pivots = ws.lookup(
            members.groupBy("bucket").agg(
                F.min(F.struct("node", "sketch")).alias("first")
            )
        )
        positions = F.sequence(F.lit(0), F.lit(SKETCH_SIZE - 1))
        matching_positions = F.filter(
            positions,
            lambda pos: _sketch_value_at(F.col("sketch"), pos)
            == _sketch_value_at(F.col("first.sketch"), pos),
        )
        pivot_columns = {
            "is_core": F.size(matching_positions) >= self.min_agreement,
            "pivot": F.col("first.node"),
        }
        return pivots.join(
            members.select("bucket", "node", "sketch"), ["bucket"]
        ).withColumns(pivot_columns)

    def _compare_sketches(
        self, members: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        tokens = Ragged.of_binary(members["sketch"], SKETCH_TYPE).values.reshape(
            -1, SKETCH_SIZE
        )
        min_agreement = self.min_agreement
        ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        return find_spanning_links(
            members["node"],
            ends,
            lambda a, b: (tokens[a] == tokens[b]).sum(axis=1) >= min_agreement,
        )

    def _shingled(self, docs: DataFrame, candidates: LookupTable) -> DataFrame:
        def compute_shingles(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sets = build_shingle_sets(batch["text"], self.shingle_words)
                shingles = pa.ListArray.from_arrays(
                    sets.offsets.astype(np.int32), sets.values
                )
                yield batch.select(["node", "weight", "bucket"]).append_column(
                    "shingles", shingles
                )

        candidate_texts = with_facts(
            select_keyed_texts(docs), candidates
        ).dropDuplicates(["document"])
        return map_batches(
            candidate_texts,
            compute_shingles,
            "node BINARY, weight BIGINT, bucket BINARY, shingles ARRAY<BIGINT>",
        )

    def _without_loners(self, sets: DataFrame, ws: Workspace) -> DataFrame:
        """Prune sets that cannot reach the threshold because too many shingles are unique within their component.

        A single frequency count thus eliminates large components of documents that only share a long passage.
        """
        large_buckets = ws.lookup(
            sets.groupBy("bucket").count().where(F.col("count") > self.small_bucket)
        )
        if not large_buckets.size:
            return sets
        owner = F.struct("node", F.size("shingles").alias("size")).alias("owner")
        shingles = large_buckets.join(sets, ["bucket"]).select(
            "bucket", owner, F.explode("shingles").alias("shingle")
        )
        frequencies = shingles.groupBy("bucket", "shingle").agg(
            F.count("*").alias("uses"), F.first("owner").alias("owner")
        )
        unique_counts = (
            frequencies.where("uses = 1").groupBy("owner.node", "owner.size").count()
        )
        unmatchable = unique_counts.where(
            (F.col("size") - F.col("count")) / F.col("size") < self.threshold
        )
        return ws.lookup(unmatchable.select("node")).join(sets, ["node"], "left_anti")

    def _exact_matches(
        self, sets: DataFrame, core_similarity: float, ws: Workspace
    ) -> DataFrame:
        """Return rows of ``node``, a ``root`` that it is connected to, and a partial count of its ``links``."""
        pivot_aggs = F.min_by("shingles", "node").alias("pivot"), F.min("node").alias(
            "root"
        )
        pivots = ws.lookup(sets.groupBy("bucket").agg(*pivot_aggs))
        overlap = F.size(F.array_intersect("shingles", "pivot"))
        is_core = (
            overlap / (F.size("shingles") + F.size("pivot") - overlap)
            >= core_similarity
        )
        members = ws.table(
            pivots.join(sets, ["bucket"]).withColumn("is_core", is_core).drop("pivot")
        )
        core_members = members.where("is_core").select("root", "node", "weight")
        core_with_totals = ws.lookup(
            core_members.groupBy("root").agg(F.sum("weight").alias("total"))
        ).join(core_members, ["root"])

        load = (
            F.greatest(F.size("shingles") / _SHINGLES_PER_MEMBER, F.lit(1))
            / self.small_bucket
        )
        tile_matches = map_tiles(
            tiled(members, load, ws), self._compare_sets, f"{LINK_SCHEMA}, links BIGINT"
        )
        return tile_matches.union(
            core_with_totals.select("node", "root", F.col("total") - F.col("weight"))
        )

    def _compare_sets(
        self, members: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        shingles = members["shingles"]
        side = members["side"].to_numpy()
        weight = members["weight"].to_numpy()
        sets = Ragged(
            shingles.flatten().to_numpy(),
            lengths_to_offsets(shingles.value_lengths().to_numpy()),
        )
        root = np.arange(len(members))
        link_counts = np.zeros(len(members), np.int64)
        for start, end in pairwise(tile_offsets):
            rows = np.arange(start, end)
            left = rows[side[rows] <= 0]
            right = rows[side[rows] >= 0]
            is_self_join = side[start] == 0
            left_sets = sets.take(left)
            matches = (
                pairwise_jaccard(
                    left_sets, left_sets if is_self_join else sets.take(right)
                )
                >= self.threshold
            )
            link_counts[left], link_counts[right] = (
                matches @ weight[right],
                weight[left] @ matches,
            )
            a, b = np.nonzero(matches)
            root[rows] = start + find_component_roots(
                len(rows), left[a] - start, right[b] - start
            )
        result = pa.record_batch(
            {
                "node": members["node"],
                "root": members["node"].take(root),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)


def _sketch_value_at(sketch: Column, position: Column) -> Column:
    return F.substring(
        sketch, position * SKETCH_TYPE.itemsize + 1, SKETCH_TYPE.itemsize
    )


def _leader_or_self() -> Column:
    return F.coalesce("leader", "document").alias("leader")
