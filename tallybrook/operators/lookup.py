"""Skew-aware joins against a lookup table that has few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallybrook.operators.skew import HotKeys, get_slice_count
from tallybrook.session import get_size_conf_bytes
from tallybrook.storage import materialize

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
_SALT = "_salt"


@dataclass(frozen=True)
class LookupTable:
    """A lookup table and its measured, uncompressed size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Measure a table without materializing it. Use this when the table is cheap to rescan."""
        return cls(table, table.agg(_total_size(table)).first()[0])

    @classmethod
    def materialized(
        cls, table: DataFrame, directory: str | None = None
    ) -> LookupTable:
        """Materialize a table to shared storage and measure its size in the same pass."""
        observation = Observation()
        materialized_df = materialize(
            table.observe(observation, _total_size(table)), directory
        )
        return cls(materialized_df, observation.get["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= get_size_conf_bytes(
            self.table.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "10m"
        )

    def named(self, *columns: str) -> LookupTable:
        return replace(self, table=self.table.toDF(*columns))

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Return ``df.join(table, keys, how)`` for inner, left, left_semi and left_anti joins.

        The table is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the
        rows of each hot key are salted across all partitions. The salt is a hash of the whole row, so it
        is deterministic across task retries; if exact duplicates are common, add a distinguishing column.
        """
        spark = df.sparkSession
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), how)
        # Force a sort-merge join: the planner may underestimate the table's size from its compressed files.
        table = self.table.hint("merge")
        hot_keys = HotKeys.find(df, keys)
        if not hot_keys:
            return df.join(table, list(keys), how)
        num_salts = F.when(hot_keys.is_hot, get_slice_count(spark)).otherwise(1)
        salted_df = df.withColumn(_SALT, F.pmod(F.hash(*df.columns), num_salts))
        replicated_table = table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_table, [*keys, _SALT], how).drop(_SALT)


def _total_size(table: DataFrame) -> Column:
    row_size = F.lit(8 + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_size), F.lit(0)).alias("size")
