"""Ragged arrays stored as flat values and offsets, for vectorised processing of variable-length rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_string_list(array: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Ragged:
    """Ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> Ragged:
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """Create a view over the bytes of a string or binary array. Nulls become empty rows."""
        if not len(array):
            return cls.of_lists([], dtype)
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:])[:-1]

    def take(self, indices: np.ndarray) -> Ragged:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def grouped(self, offsets: np.ndarray) -> Ragged:
        """Merge the rows between each pair of consecutive ``offsets`` into one row."""
        return Ragged(self.values, self.offsets[offsets])

    def followed_by(self, other: Ragged) -> Ragged:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def ending_in(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return ``weights[row].sum()`` for each row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            weights[self.values], self.offsets[:-1][non_empty]
        )
        return sums
