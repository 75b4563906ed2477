"""Column expressions that run in near-linear time in the length of a document."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. ``combine`` must be associative with identity 0.

    Appending one element at a time would copy the array on every step, so this doubles the stride on each pass instead.
    """

    def scan(items: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            scan_step,
        )

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return let(values, scan)


def sorted_contains(items: Column, value: Column) -> Column:
    """Check whether ``items`` contains ``value`` using binary search. ``items`` must be sorted in ascending order."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.pow(2, exponent).cast("int")
            return F.when(F.get(items, next_index) <= target, next_index).otherwise(
                index
            )

        exponents = F.sequence(
            F.log2(F.greatest(F.size(items), F.lit(1))).cast("int"), F.lit(0)
        )
        return F.get(items, F.aggregate(exponents, F.lit(0), advance)).eqNullSafe(
            target
        )

    return let(value, binary_search)


def between(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. ``start`` must be non-negative."""
    return F.slice(items, start + 1, F.greatest(end - start, F.lit(0)))


def to_code_points(text: Column) -> Column:
    """Encode ``text`` as UTF-32, so :func:`slice_code_points` need not scan from the start as ``substring`` does."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode ``code_points[start:end]`` to a string. ``start`` must be non-negative."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    with_bom = F.concat(
        F.lit(codecs.BOM_UTF32_BE),
        F.substring(code_points, 4 * start + 1, 4 * (end - start)),
    )
    return F.decode(with_bom, "UTF-32")
