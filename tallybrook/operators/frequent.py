"""Frequent item estimation with a fixed number of counters (mergeable Misra-Gries summary)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counters(
    summary: DataFrame, counts: DataFrame, item_col: str, num_counters: int
) -> DataFrame:
    """Merge exact ``counts`` (item, ``estimate``) into a ``summary`` (item, ``estimate``, ``seen``).

    The result has at most ``num_counters + 1`` rows. Estimates never exceed the true count and undercount
    by at most ``seen / (num_counters + 1)``, where ``seen`` is the exact number of occurrences so far.
    """
    total_seen = F.coalesce(summary.agg(F.max("seen")).scalar(), F.lit(0)) + F.coalesce(
        counts.agg(F.sum("estimate")).scalar(), F.lit(0)
    )
    merged = (
        counts.unionByName(summary.drop("seen"))
        .groupBy(item_col)
        .agg(F.sum("estimate").alias("estimate"))
    )
    top_items = merged.orderBy(F.desc("estimate"), item_col).limit(num_counters + 1)
    decrement = top_items.agg(
        F.when(F.count("*") > num_counters, F.min("estimate")).otherwise(0)
    ).scalar()
    # Keep counters that reach zero so that there is always a row to store ``seen``.
    return top_items.select(
        item_col,
        (F.col("estimate") - decrement).alias("estimate"),
        total_seen.alias("seen"),
    )
