"""Utilities for jobs that require ordered input.

Files and partitions are read in no particular order, so limiting the micro-batch size would split the input at
arbitrary points. These jobs instead read all available input in place as one micro-batch and sort it across the
cluster. If a later batch contains an out-of-order row, they fail before writing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybrook.streaming.job import Job

# A stream whose micro-batches arrive in the order the job requires, such as one opened with ``limited=False``.
OrderedStream = DataFrame


def raise_out_of_order_error(late_value: Column, high_water_mark: Column) -> Column:
    """Return an expression that fails the query with an out-of-order error when evaluated."""
    message = "The input is out of order: %s came after %s had been processed."
    return F.raise_error(
        F.format_string(
            message, late_value.cast("string"), high_water_mark.cast("string")
        )
    )


class HighWaterMark:
    """Tracks the maximum value of a column seen so far, for jobs that use it as the current time."""

    def __init__(self, job: Job, field: StructField):
        self._table = job.state(
            "clock", StructType([StructField("now", field.dataType)]), ["now"]
        )

    def advance(self, ranges_df: DataFrame, batch_id: str) -> None:
        """Advance the mark to the batch's maximum ``last``. Fail if any ``first`` is below the current mark."""
        combined_df = ranges_df.select("first", "last").unionByName(
            self._table.read(before=batch_id), allowMissingColumns=True
        )
        first, now = F.min("first"), F.max("now")
        new_mark = F.when(first < now, raise_out_of_order_error(first, now)).otherwise(
            F.greatest(F.max("last"), now)
        )
        self._table.replace(combined_df.agg(new_mark.alias("now")), batch_id)
