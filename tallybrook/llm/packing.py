"""Pack tokenised documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.documents import texts
from tallybrook.llm.ragged import Ragged, lengths_to_offsets, ranges
from tallybrook.llm.runtime import (
    RESULTS_WORKSPACE,
    Batches,
    slice_batches,
    map_batches,
    ship_library,
)
from tallybrook.llm.tokenizing import library_encoder


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one
    piece containing only ``end_id``. Rows are split independently, including duplicates and rows with a null id.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids = (
                library_encoder(tokenizer_json).encode(batch["text"]).ending_in(end_id)
            )
            piece_counts = -(-ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(ids)), piece_counts)
            piece_idx = ranges(0, piece_counts)
            end = (
                ids.lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": Ragged(
                        ids.values, lengths_to_offsets(end - start)
                    ).to_binary(),
                }
            )

    return map_batches(
        texts(docs),
        split_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 20_000) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. A full piece becomes its own sequence without a shuffle.
    The rest are hash-partitioned into pools of about ``pool_size``, so each pool has the corpus's length distribution
    and only its last sequences are underfilled. Duplicate rows are packed as separate pieces. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    ship_library(pieces.sparkSession)
    # A sequence takes the id of its first piece. The ids are materialised so that they are stable across task retries.
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    # Token ids leave most of their 32 bits unused. Zstandard's entropy coding exploits this; Snappy does not.
    unpacked = RESULTS_WORKSPACE.table(with_ids, compression="zstd").withColumn(
        "offset", F.lit(0).cast("long")
    )
    is_full = F.col("length").eqNullSafe(capacity)
    partial = unpacked.where(~is_full)
    num_pools = max(1, math.ceil(partial.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool_pieces = pa.Table.from_struct_array(pool["piece"]).sort_by("sequence_id")
        lengths = pool_pieces["length"].fill_null(0).to_numpy()
        bins = best_two_fit(lengths, capacity)
        first_idx = np.repeat(bins.offsets[:-1], bins.lengths)
        offsets = lengths_to_offsets(lengths[bins.values])
        packed = pool_pieces.take(bins.values)
        placement = {
            "sequence_id": packed["sequence_id"].take(first_idx),
            "offset": offsets[:-1] - offsets[first_idx],
        }
        return pa.table(
            dict(zip(packed.column_names, packed.columns, strict=True)) | placement
        )

    pooled = partial.select(
        F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools)).alias("pool"),
        F.struct("*").alias("piece"),
    )
    return unpacked.where(is_full).union(
        pooled.groupBy("pool").applyInArrow(pack_pool, unpacked.schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id``, keeping ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Ragged:
    """Return the item indices in each bin. Items of equal length are assigned in input order."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    # Swaps consume small items that later gaps may need. The best cutoff for reserving them depends on the length
    # distribution, so try several.
    packings = (
        list(_fill_bins(_LengthHistogram(lengths, capacity), cutoff))
        for cutoff in (0, capacity // 6, capacity // 4)
    )
    bins = Ragged.of_lists(min(packings, key=len), np.int64)
    item_indices = np.empty(len(lengths), np.int64)
    item_indices[np.argsort(bins.values, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    return Ragged(item_indices, bins.offsets)


def _fill_bins(histogram: _LengthHistogram, cutoff: int) -> Iterator[list[int]]:
    while histogram.largest(histogram.capacity):
        current_bin, gap = [], histogram.capacity
        while length := histogram.largest(gap):
            histogram.add(length, -1)
            current_bin.append(length)
            gap -= length
        # Never swap out a bin's only item: it is the largest remaining and would fit no better in a later bin.
        if len(current_bin) > 1 and (
            pair := histogram.tightest_pair(
                current_bin[-1] + 1, current_bin[-1] + gap, cutoff
            )
        ):
            histogram.add(current_bin.pop(), 1)
            for length in pair:
                histogram.add(length, -1)
                current_bin.append(length)
        yield current_bin


class _LengthHistogram:
    """Counts of remaining items by length, with forward and reversed bitsets of the available lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self._counts = [0] * (capacity + 1)
        self._present = self._mirrored = 0
        for length, count in enumerate(np.bincount(lengths).tolist()):
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        was_present = self._counts[length] > 0
        self._counts[length] += count
        if was_present != (self._counts[length] > 0):
            self._present ^= 1 << length
            self._mirrored ^= 1 << (self.capacity - length)

    def largest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return ((self._present & ((2 << limit) - 1)) | 1).bit_length() - 1

    def tightest_pair(
        self, min_total: int, max_total: int, cutoff: int
    ) -> tuple[int, int] | None:
        """Return the two lengths above ``cutoff`` with the largest sum in range, preferring the most balanced pair."""
        for total in range(max_total, min_total - 1, -1):
            half = (
                total // 2
                if total % 2 or self._counts[total // 2] > 1
                else total // 2 - 1
            )
            pair_mask = (
                self._present
                & (self._mirrored >> (self.capacity - total))
                & ((2 << half) - 1)
            )
            if (smaller := pair_mask.bit_length() - 1) > cutoff:
                return total - smaller, smaller
        return None
