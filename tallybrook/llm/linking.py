"""Compare bucket members pairwise in tasks of bounded size, and resolve the links into connected components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.runtime import Batches, Workspace, map_batches, runs
from tallybrook.operators.components import connected_components
from tallybrook.operators.lookup import LookupTable

LINK_SCHEMA = "node BINARY, root BINARY"

_BYTES_PER_STEP = 1 << 22


def tiled(members: DataFrame, load: Column, ws: Workspace) -> DataFrame:
    """Replicate the members of each ``bucket`` into tiles, so that each pair to compare shares exactly one tile.

    A bucket is hash-partitioned into blocks by ``node``; ``load`` is the fraction of a block that a member occupies.
    A tile holds one block (``side`` 0) or two (-1 and 1). Members flagged ``is_core`` are known to match each other.
    They go in separate blocks that are never paired together, so a hot bucket of near-duplicates has linear cost.
    """
    is_core = F.col("is_core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1))).otherwise(0)))

    block_counts = members.groupBy("bucket").agg(
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), outer_blocks + F.when(is_core, 0).otherwise(core_blocks) - 1
    )
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        ws.lookup(block_counts.where(outer_blocks > 0))
        .join(members, ["bucket"])
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            *members.columns,
            tile.alias("tile"),
            F.signum(block - F.col("partner")).cast("int").alias("side"),
        )
    )


def map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Call ``func`` with each batch of complete tiles and the offsets of the tiles in that batch.

    Each tile is sorted by ``sort_cols``, with ties broken by ``node`` so that a retried task produces the same links.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            offsets = np.append(
                np.unique(batch["tile"], return_index=True)[1], len(batch)
            )
            for start, end in runs(
                offsets, max(1, len(batch) * _BYTES_PER_STEP // batch.nbytes)
            ):
                yield func(
                    batch[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )

    return map_batches(
        members.repartition("tile").sortWithinPartitions("tile", *sort_cols, "node"),
        process_partition,
        schema,
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_tile_start = pc.index(batch["tile"], batch["tile"][-1]).as_py()
        if last_tile_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_spanning_links(
    nodes: pa.Array,
    ends: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Compare each row with the following rows up to its ``ends`` entry (exclusive), and link it to its component root.

    Pairs that are already connected are skipped, and each row gets at most one link.
    """
    root = rows = np.arange(len(nodes))
    for offset in count(1):
        rows = rows[rows + offset < ends[rows]]
        if not len(rows):
            break
        unconnected = rows[root[rows] != root[rows + offset]]
        if len(matched := unconnected[is_match(unconnected, unconnected + offset)]):
            root = find_component_roots(
                len(nodes), root[matched], root[matched + offset]
            )[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)}).filter(
        root != np.arange(len(nodes))
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges ``src`` to ``dst``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def resolve_link_components(
    links: DataFrame, ws: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Return every linked ``node`` with the ``root`` of its connected component, which is one of its nodes.

    Each task first contracts bounded chunks of links locally. Only the edges that connect these local components go
    through the iterative distributed contraction.
    """

    def contract_locally(batches: Batches) -> Batches:
        for chunk in _rebatch_by_size(batches, links_per_task):
            encoded = pc.dictionary_encode(pa.concat_arrays(chunk.columns))
            root = find_component_roots(
                len(encoded.dictionary), *np.split(encoded.indices.to_numpy(), 2)
            )
            yield pa.record_batch(
                {"node": encoded.dictionary, "root": encoded.dictionary.take(root)}
            )

    links = ws.table(links.select("node", "root").where("node != root").distinct())
    local_roots = ws.table(
        map_batches(
            links.coalesce(math.ceil((links.count() + 1) / links_per_task)),
            contract_locally,
            LINK_SCHEMA,
        )
    )
    root_bounds = ws.lookup(
        local_roots.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
    )
    if root_bounds.table.where("lowest != highest").isEmpty():
        return root_bounds.table.select("node", F.col("lowest").alias("root"))
    root_edges = (
        root_bounds.join(local_roots, ["node"]).select("root", "lowest").toDF("a", "b")
    )
    global_roots = LookupTable.of(connected_components(root_edges, ws.folder)).named(
        "lowest", "merged"
    )
    root = F.coalesce("merged", "lowest").alias("root")
    return ws.table(
        global_roots.join(root_bounds.table, ["lowest"], "left").select("node", root)
    )


def _rebatch_by_size(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), size):
            pending.append(batch[start : start + size])
            if sum(map(len, pending)) >= size:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)
