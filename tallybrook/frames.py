"""Schema and DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

Schema = StructType | str


def parse_schema(schema: Schema) -> StructType:
    """Return ``schema`` as a StructType, preserving NOT NULL constraints and VARCHAR lengths."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def strip_constraints(schema: Schema) -> StructType:
    """Remove NOT NULL constraints and VARCHAR lengths, which Spark's readers and casts do not accept."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, VarcharType)
                    else field.dataType
                ),
            )
            for field in parse_schema(schema)
        ]
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive ``columns`` through a single-row generator so that they are evaluated only once.

    With a plain projection, predicate pushdown would copy their expressions into every downstream filter.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(*columns_except(rows, list(columns)), F.inline(F.array(values)))


def semi_join_null_safe(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    key_structs_df = keys_df.select(F.struct(*keys_df.columns).alias("_wanted"))
    return rows.join(
        key_structs_df, F.struct(*keys_df.columns) == F.col("_wanted"), "left_semi"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk, and unpersist on exit."""
    # A micro-batch can report an output ordering on a column that it does not have, which makes
    # Spark 4.1 fail to read it from the cache. Adding a projection clears that ordering.
    cached_df = rows.withColumn("_cached", F.lit(True)).persist()
    try:
        yield cached_df.drop("_cached")
    finally:
        cached_df.unpersist()
