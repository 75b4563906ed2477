"""Append-only Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.frames import Schema, conform_to_schema, empty, strip_constraints
from tallybrook.sinks.commits import CommitDirectory
from tallybrook.storage import HadoopDirectory


class ParquetTable:
    """Parquet table with a declared schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = strip_constraints(schema)

    def read(self) -> DataFrame:
        if not HadoopDirectory(self.spark, self.path).names():
            return empty(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


class AppendLog(ParquetTable):
    """Append-only log with idempotent batch writes. When read as plain Parquet, ``commit`` gives the batch order."""

    def read(self, before: str | None = None) -> DataFrame:
        """Return all rows, or only those committed prior to the batch ID ``before``."""
        commit_dir = CommitDirectory(self.spark, self.path)
        commits = commit_dir.commits(before)
        if not commits:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(commit_dir.path_of, commits)
        )

    def holds(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` is already committed, in which case :meth:`write` does not evaluate its input."""
        return CommitDirectory(self.spark, self.path).next_commit(batch_id) is None

    def write(self, df: DataFrame, batch_id: str) -> None:
        commit_dir = CommitDirectory(self.spark, self.path)
        if commit := commit_dir.next_commit(batch_id):
            commit_dir.add(commit, conform_to_schema(df, self.schema).write.parquet)
