"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, 2001), stored as one flat buffer.

Words share states for common prefixes and, where the remaining ids match, for common suffixes.
The buffer holds little-endian 32-bit integers: the start state, the arc count, each arc's key (its state
times 256 plus its byte, ascending), each arc's target, the offsets of the arc outputs, and the outputs themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tallybrook.llm.ragged import Ragged

MAX_WORD_BYTES = 128

# Every word is terminated by a byte that never occurs in UTF-8. Its arc emits the remaining ids and leads to state 0.
_END_BYTE, _END_STATE = 0xFF, 0
_UINT32 = np.dtype("<u4")
_MAX_STATES = 1 << 24


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Compile words of up to ``MAX_WORD_BYTES`` bytes and their ids into a transducer buffer."""
    states: dict[tuple, int] = {(): _END_STATE}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, emitted_count: int
    ) -> int:
        """Return the state reached after the ``depth`` bytes and ``emitted_count`` ids shared by all ``words``."""
        arcs = []
        for byte, branch in groupby(words, key=lambda entry: entry[0][depth]):
            branch = list(branch)
            # Emit ids as early as possible so that identical suffixes map to the same state.
            common_ids = commonprefix([ids for _, ids in branch])
            target = (
                _END_STATE
                if byte == _END_BYTE
                else build_state(branch, depth + 1, len(common_ids))
            )
            arcs.append((byte, target, common_ids[emitted_count:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END_BYTE]), tuple(ids))
            for word, ids in entries.items()
        ),
        0,
        0,
    )
    if len(states) > _MAX_STATES:
        raise ValueError(f"The words need more than {_MAX_STATES} states.")
    keys = [256 * state + byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = Ragged.of_lists([ids for arcs in states for _, _, ids in arcs], _UINT32)
    parts = [[start, len(keys)], keys, targets, outputs.offsets, outputs.values]
    return b"".join(np.asarray(part, _UINT32).tobytes() for part in parts)


class Transducer:
    """A compiled transducer file, memory-mapped so that all tasks on a machine share one copy."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, _UINT32, "r"))
        self._start, self.arc_count = buffer[:2].tolist()
        n_arcs = self.arc_count
        self._keys, self._targets, offsets, outputs = np.split(
            buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._outputs = Ragged(outputs, offsets.view("<i4"))

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the UTF-8 ``words`` that were found, and their ids. Traversal is vectorised across words."""
        words = words.ending_in(_END_BYTE)
        arc_indices = np.zeros(len(words.values), np.int64)
        found = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.arc_count else 0)
        position = words.offsets[active]
        state = np.full(len(active), self._start, _UINT32)
        while len(active):
            key = 256 * state + words.values[position]
            arc_indices[position] = arc = np.minimum(
                np.searchsorted(self._keys, key), self.arc_count - 1
            )
            has_arc = self._keys[arc] == key
            state = self._targets[arc]
            found[active[has_arc & (state == _END_STATE)]] = True
            still_active = has_arc & (state != _END_STATE)
            active = active[still_active]
            position = position[still_active] + 1
            state = state[still_active]
        paths = Ragged(arc_indices, words.offsets).where(
            np.repeat(found, words.lengths)
        )
        return found, self._outputs.take(paths.values).grouped(paths.offsets)
