"""Schemas, standard aggregates and the target database table shared by the sensor jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.faults import constraint_checks
from tallybrook.operators.running import Accumulator
from tallybrook.sinks.database import DatabaseTable, EmbeddedDatabase

READING_SCHEMA = "id STRING, ts BIGINT, temperature DOUBLE"
STATS_SCHEMA = "id STRING, cnt BIGINT, max_temp DOUBLE"
STATS_ACCUMULATORS = {"cnt": Accumulator.SUM, "max_temp": Accumulator.MAX}

# The target table for per-sensor statistics. It stores temperatures with precision 10 and scale 2.
TARGET_SCHEMA = "id VARCHAR(64) NOT NULL, cnt BIGINT, max_temp DOUBLE"
MAX_STORABLE_TEMPERATURE = 99_999_999.99


def aggregate_sensor_stats(readings: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute ``cnt`` and ``max_temp`` per id. Only non-null ids are counted, so the null id has a count of 0."""
    return readings.groupBy("id", *extra_keys).agg(
        F.count("id").alias("cnt"), F.max("temperature").alias("max_temp")
    )


def to_stats_increments(
    readings: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Map each reading to its contribution to its id's ``cnt`` and ``max_temp`` under ``STATS_ACCUMULATORS``."""
    count_increment = F.col("id").isNotNull().cast("long")
    return readings.select(
        *passthrough_cols,
        "id",
        count_increment.alias("cnt"),
        F.col("temperature").alias("max_temp"),
    )


def filter_readings_in_range(
    readings: DataFrame, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return readings with a non-null id and a temperature within the bounds, excluding null and NaN temperatures."""
    return readings.where(
        F.col("id").isNotNull()
        & F.nanvl("temperature", F.lit(None)).between(lower_bound, upper_bound)
    )


def target_constraint_checks(temperature_col: str) -> dict[str, Column]:
    """Return checks that flag rows whose id or temperature violates the target table's constraints."""
    return {
        **constraint_checks(TARGET_SCHEMA),
        f"unstorable_{temperature_col}": F.abs(temperature_col)
        > MAX_STORABLE_TEMPERATURE,
    }


def create_embedded_target(stored: DataFrame) -> DatabaseTable:
    """Create the target table in an embedded database for local sessions, seeded with ``stored``."""
    target = EmbeddedDatabase(stored.sparkSession).create_table(
        "temp_count", "id", "cnt BIGINT, max_temp DOUBLE"
    )
    target.write(stored, "stored")
    return target
