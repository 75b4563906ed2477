"""Row-level validation. The ``fault`` column names the first failed check, or is null for a valid row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from tallybrook.frames import Schema, parse_schema, columns_except

FAULT = "fault"


def flag_faults(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Set ``fault`` to the name of the first check whose condition is true, preserving any existing fault."""
    existing_fault = F.col(FAULT) if FAULT in df.columns else F.lit(None).cast("string")
    fault = F.coalesce(
        existing_fault, *[F.when(failed, name) for name, failed in checks.items()]
    )
    return df.select(*columns_except(df, [FAULT]), fault.alias(FAULT))


def constraint_checks(schema: Schema) -> dict[str, Column]:
    """Build checks for the NOT NULL and VARCHAR(n) constraints of ``schema``."""
    checks = {}
    for field in parse_schema(schema):
        if not field.nullable:
            checks[f"missing_{field.name}"] = F.col(field.name).isNull()
        if isinstance(field.dataType, VarcharType):
            checks[f"long_{field.name}"] = F.length(field.name) > field.dataType.length
    return checks


def filter_valid(df: DataFrame) -> DataFrame:
    return df.where(F.col(FAULT).isNull()).drop(FAULT)


def filter_faulty(df: DataFrame) -> DataFrame:
    return df.where(F.col(FAULT).isNotNull())


def fail_on_fault(df: DataFrame) -> DataFrame:
    """Fail the query on the first invalid row, regardless of downstream filters and projections."""
    # Including the partition ID makes the filter non-deterministic, so Spark pushes no other predicate below it.
    message = F.format_string(
        "Bad record in task %d: %s",
        F.spark_partition_id(),
        F.to_json(F.struct(*df.columns)),
    )
    return df.where(
        F.when(F.col(FAULT).isNull(), True).otherwise(F.raise_error(message))
    ).drop(FAULT)
