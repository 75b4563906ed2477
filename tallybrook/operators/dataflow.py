"""A keyed dataflow built from user-defined steps.

A step maps a column to a column. Built-in expressions run in the JVM, :func:`python_step` wraps
any Python function as a step, and a ``pandas_udf`` can be used directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = Callable[[Column], Column]


def python_step(function: Callable, return_type: str) -> Step:
    """Wrap ``function`` as an Arrow-optimized UDF that is applied to each value. ``return_type`` is a SQL type."""
    return F.udf(function, return_type, useArrow=True)


@dataclass(frozen=True)
class Dataflow:
    """``prepare`` transforms each line, ``expand`` maps the result to an array of items, and ``key`` and
    ``amount`` extract each item's grouping key and the value to sum."""

    prepare: Step = lambda line: line
    expand: Step = F.array
    key: Step = lambda item: item
    amount: Step = lambda item: F.lit(1)

    def items(self, lines: DataFrame) -> DataFrame:
        """Return one row per item with the line's ``seq``, a 1-based ``item_no``, ``item``, ``key`` and ``amount``."""
        items = lines.select(
            "seq",
            F.posexplode(self.expand(self.prepare(F.col("line")))).alias(
                "position", "item"
            ),
        )
        return items.select(
            "seq",
            (F.col("position") + 1).cast("long").alias("item_no"),
            "item",
            self.key(F.col("item")).alias("key"),
            self.amount(F.col("item")).alias("amount"),
        )
