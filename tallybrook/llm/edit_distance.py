"""Bounded Levenshtein distance using a banded bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations

from os.path import commonprefix


def is_within_edit_distance(a: str, b: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b``, in code points, is at most ``max_distance``."""
    distance = abs(len(a) - len(b))
    if distance > max_distance:
        return False
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([a, b]))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]

    # In column j, bit t represents row j - max_distance + t. Names follow the paper: `vp`/`vn` and `hp`/`hn` are the
    # positive/negative vertical and horizontal deltas, and `d0` marks cells whose diagonal delta is zero.
    band_mask = (2 << 2 * max_distance) - 1
    final_diagonal = 1 << (max_distance + len(a) - len(b))
    vn = (1 << max_distance) - 1
    vp = band_mask & ~vn
    padded_a = [None] * max_distance + list(a)
    for column, b_char in enumerate(b):
        match_mask = sum(
            1 << bit
            for bit, a_char in enumerate(
                padded_a[column : column + 2 * max_distance + 1]
            )
            if a_char == b_char
        )
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & final_diagonal
        if distance > max_distance:
            return False
        hp, hn = vn | ~(d0 | vp), vp & d0
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True
