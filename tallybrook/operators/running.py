"""Skew-aware running aggregates per key, with hot keys split across multiple tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybrook.operators.skew import HotKeys

PREVIOUS = "previous"

_SLICE_COL = "_slice"


class Accumulator(Enum):
    """An associative aggregation, so a partial aggregate can replace the rows that it covers."""

    SUM = "sum"
    MAX = "max"
    LAST = "last"

    def total(self, name: str, order_by: Sequence[str]) -> Column:
        if self is Accumulator.LAST:
            return F.max_by(name, F.struct(*order_by))
        return F.sum(name) if self is Accumulator.SUM else F.max(name)

    def before(self, name: str, window: WindowSpec) -> Column:
        """Return the aggregate over the rows preceding the current row."""
        if self is Accumulator.LAST:
            return F.lag(name).over(window)
        return self.total(name, ()).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, previous: Column, current: Column) -> Column:
        if self is Accumulator.LAST:
            return current
        return (
            F.coalesce(previous + current, previous, current)
            if self is Accumulator.SUM
            else F.greatest(previous, current)
        )


Accumulators = Mapping[str, Accumulator]


def totals(
    df: DataFrame,
    keys: Sequence[str],
    accumulators: Accumulators,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with its final aggregates. Only ``Accumulator.LAST`` requires ``order_by``."""
    return df.groupBy(*keys).agg(
        *[acc.total(name, order_by).alias(name) for name, acc in accumulators.items()]
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    accumulators: Accumulators,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Replace each column in ``accumulators`` with its running aggregate per key, including the current row.

    The new struct column ``previous`` holds the aggregates before the current row, and is null
    for a key's first row. ``order_by`` must be non-null and unique within a key. ``initial_state``
    provides the aggregates to resume from, one row per key.

    Hot keys are range-partitioned into slices on ``order_by``. Each slice is seeded with the pre-aggregated
    subtotal of the preceding slices, so the rows themselves are shuffled only once. ``df`` is scanned
    several times; cache or materialize it if it is expensive to compute.
    """
    hot_keys = HotKeys.find(df, keys, order_by)
    partition_cols = list(keys)
    # Initial values are added as rows with null ordering columns, so they sort first.
    if initial_state is not None:
        df = df.unionByName(
            initial_state.select(*keys, *accumulators), allowMissingColumns=True
        )
    if hot_keys:
        partition_cols.append(_SLICE_COL)
        df = hot_keys.with_slice(df, _SLICE_COL)
        subtotals = totals(
            df.where(hot_keys.is_hot), partition_cols, accumulators, order_by
        )
        slice_seeds = _prefix_scan(subtotals, keys, [_SLICE_COL], accumulators).where(
            F.col(PREVIOUS).isNotNull()
        )
        df = df.unionByName(
            slice_seeds.select(*partition_cols, f"{PREVIOUS}.*"),
            allowMissingColumns=True,
        )
    return (
        _prefix_scan(df, partition_cols, order_by, accumulators)
        .where(F.col(order_by[0]).isNotNull())
        .drop(_SLICE_COL)
    )


def _prefix_scan(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
    accumulators: Accumulators,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    previous = F.struct(
        *[acc.before(name, window).alias(name) for name, acc in accumulators.items()]
    )
    with_previous = df.withColumn(
        PREVIOUS, F.when(F.row_number().over(window) > 1, previous)
    )
    return with_previous.withColumns(
        {
            name: acc.combine(F.col(PREVIOUS)[name], F.col(name))
            for name, acc in accumulators.items()
        }
    )
