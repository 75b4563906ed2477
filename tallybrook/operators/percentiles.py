"""Exact percentiles per key, without collecting all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.running import Accumulator, running
from tallybrook.storage import materialize


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key. ``percentiles`` maps output column names to percentages.

    Rows with a null key or value are ignored.
    """
    counts = materialize(
        df.select(key_col, value_col)
        .dropna()
        .groupBy(key_col, value_col)
        .agg(F.count("*").alias("_rank"))
    )
    totals = LookupTable.materialized(
        counts.groupBy(key_col).agg(F.sum("_rank").alias("_total"))
    )
    ranked = running(
        totals.join(counts, [key_col]),
        [key_col],
        [value_col],
        {"_rank": Accumulator.SUM},
    )
    conditions = {
        name: 100 * F.col("_rank") >= percent * F.col("_total")
        for name, percent in percentiles.items()
    }
    return ranked.groupBy(key_col).agg(
        *[
            F.min(F.when(condition, F.col(value_col))).alias(name)
            for name, condition in conditions.items()
        ]
    )
