"""Sessionization: group each key's rows into activity spans separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.numbers import floor_to_multiple
from tallybrook.functions.times import epoch_micros
from tallybrook.operators.running import Accumulators

# A timedelta for a TIMESTAMP_NTZ column, or a number in the unit of an integer column.
Gap = timedelta | int


def aggregate_slot_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: Gap, folds: Accumulators
) -> DataFrame:
    """Pre-aggregate rows into one span, from ``first`` to ``last``, per key and time bucket of length ``gap``.

    Rows within a bucket are never more than ``gap`` apart. Even a hot key has at most one span
    per bucket, which makes it safe to process all of a key's spans in one window partition.
    """
    if isinstance(gap, timedelta):
        bucket = floor_to_multiple(
            epoch_micros(F.col(time_col)), gap // timedelta(microseconds=1)
        )
    else:
        bucket = floor_to_multiple(F.col(time_col), gap)
    return _merge_spans(
        df.withColumns(
            {"_slot": bucket, "first": F.col(time_col), "last": F.col(time_col)}
        ),
        keys,
        "_slot",
        folds,
    )


def with_inactivity_gaps(spans: DataFrame, keys: Sequence[str], gap: Gap) -> DataFrame:
    """Add ``paused_since``: the key's previous activity time, if that is more than ``gap`` before the span."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = F.max("last").over(preceding_window)
    return spans.withColumn(
        "paused_since", F.when(F.col("first") - previous_end > F.lit(gap), previous_end)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: Gap, folds: Accumulators
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``gap`` apart."""
    session_id = F.count("paused_since").over(
        Window.partitionBy(*keys).orderBy("first")
    )
    return _merge_spans(
        with_inactivity_gaps(spans, keys, gap).withColumn("_stretch", session_id),
        keys,
        "_stretch",
        folds,
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], group_col: str, folds: Accumulators
) -> DataFrame:
    aggregates = [acc.total(name, ["last"]).alias(name) for name, acc in folds.items()]
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return spans.groupBy(*keys, group_col).agg(*bounds, *aggregates).drop(group_col)
