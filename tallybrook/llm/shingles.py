"""Word shingle hashing, MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallybrook.llm.documents import split_words
from tallybrook.llm.ragged import Ragged, lengths_to_offsets, ranges, to_string_list
from tallybrook.llm.runtime import runs

SKETCH_SIZE = 128
SKETCH_TYPE = np.dtype("<u2")

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(SKETCH_SIZE)], np.uint32
)
_VALUES_PER_BLOCK = 1 << 16
_COLUMNS_PER_BLOCK = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` lower-cased words.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words, vocabulary = split_words(pc.utf8_lower(texts))
    vocab_bytes = to_string_list(vocabulary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.values]
    positions = ranges(0, words.lengths)
    remaining = np.repeat(words.lengths, words.lengths) - positions
    shingles = np.zeros(len(hashes), np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles
            ^ (shingles >> 29)
            ^ np.roll(hashes, -offset) * (remaining > offset)
        ) * _HASH_MULTIPLIER
    valid = Ragged(shingles.view(np.int64), words.offsets).where(
        (remaining >= shingle_size) | (positions == 0)
    )
    for row in valid.rows():
        row.sort()
    return valid.where(
        (np.diff(valid.values, prepend=0) != 0) | (ranges(0, valid.lengths) == 0)
    )


def sketches(sets: Ragged) -> pa.Array:
    """Compute a MinHash sketch of each set, keeping 16 bits of the minimum under each permutation.

    The fraction of positions at which two sketches match estimates the Jaccard similarity of their sets.
    """
    result = np.zeros((len(sets), SKETCH_SIZE), SKETCH_TYPE)
    non_empty = np.flatnonzero(sets.lengths)
    offsets = lengths_to_offsets(sets.lengths[non_empty])
    values = (sets.values >> 32).astype(np.uint32)
    for start, end in runs(offsets, _VALUES_PER_BLOCK):
        block, row_starts = (
            values[offsets[start] : offsets[end]],
            offsets[start:end] - offsets[start],
        )
        min_hashes = [
            np.minimum.reduceat(block * multiplier, row_starts)
            for multiplier in _PERMUTATIONS
        ]
        result[non_empty[start:end]] = np.transpose(min_hashes)
    return Ragged(result.ravel(), np.arange(len(sets) + 1) * SKETCH_SIZE).to_binary()


def pairwise_jaccard(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the Jaccard similarity matrix of ``left`` and ``right``. The diagonal is 0 if ``left is right``."""
    values, counts = np.unique(left.values, return_counts=True)
    shared = (
        values[counts > 1]
        if left is right
        else values[np.isin(values, right.values, kind="sort")]
    )
    overlap = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, shared),
        _iter_incidence_blocks(right, shared),
        strict=True,
    ):
        overlap += left_block @ right_block.T
    if left is right:
        np.fill_diagonal(overlap, 0)
    return overlap / (left.lengths[:, None] + right.lengths - overlap)


def _iter_incidence_blocks(sets: Ragged, elements: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` against the sorted ``elements`` in column blocks of bounded width."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = sets.row_numbers()[order]
    for start in range(0, len(elements), _COLUMNS_PER_BLOCK):
        block = elements[start : start + _COLUMNS_PER_BLOCK]
        in_range = slice(
            np.searchsorted(values, block[0]),
            np.searchsorted(values, block[-1], "right"),
        )
        columns = np.searchsorted(block, values[in_range])
        is_match = block[columns] == values[in_range]
        matrix = np.zeros((len(sets), len(block)), np.float32)
        matrix[rows[in_range][is_match], columns[is_match]] = 1
        yield matrix
