"""Batch inserts into a declared Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.frames import strip_constraints
from tallybrook.operators.binding import bind_by_position
from tallybrook.operators.faults import (
    constraint_checks,
    filter_faulty,
    flag_faults,
    filter_valid,
)
from tallybrook.sources.declarations import Declaration
from tallybrook.storage import HadoopDirectory


class CatalogTable:
    """Declared Parquet table, registered as a temp view so that SQL and ``spark.table`` can read it by name."""

    def __init__(self, spark: SparkSession, table: Declaration):
        self.table = table
        table_dir = HadoopDirectory(spark, table.require("path"))
        table_dir.create()
        spark.read.schema(strip_constraints(table.schema)).parquet(
            table_dir.path
        ).createOrReplaceTempView(table.name)

    def insert(self, df: DataFrame, quarantine: str) -> None:
        """Append ``df`` by column position, writing rows that violate a constraint to ``quarantine`` instead.

        A DataFrame with the wrong column count or types is rejected before anything is written.
        """
        flagged_df = flag_faults(
            bind_by_position(df, self.table.schema),
            constraint_checks(self.table.schema),
        )
        filter_faulty(flagged_df).write.mode("append").parquet(quarantine)
        filter_valid(flagged_df).write.insertInto(self.table.name)
