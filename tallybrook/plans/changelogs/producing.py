"""Jobs that produce aggregate changelogs and running sums, per record or per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.numbers import to_hundredths
from tallybrook.functions.text import extract_site
from tallybrook.functions.times import hour_start
from tallybrook.operators.changelog import IS_ADD, changed_steps, retract_steps
from tallybrook.operators.running import Accumulator, running
from tallybrook.plans.sensors import (
    MAX_STORABLE_TEMPERATURE,
    STATS_ACCUMULATORS,
    STATS_SCHEMA,
    to_stats_increments,
    filter_readings_in_range,
)
from tallybrook.plans.topics.decoding import decode_people
from tallybrook.plans.totals.people import USER_AGGREGATIONS, to_user_stat_increments
from tallybrook.sinks.log import AppendLog
from tallybrook.sources.tables import read_table
from tallybrook.sources.topics import POSITION_COLUMNS
from tallybrook.storage import materialize
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream
from tallybrook.streaming.periodic import PeriodicChangelog
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import emit_running_aggregates


def log_sensor_changes(job: Job, readings: OrderedStream) -> AppendLog:
    """Emit a retraction and an add for each reading that changes its sensor's aggregates, in ``seq`` order."""
    log = job.log("changes", f"seq BIGINT, {IS_ADD} BOOLEAN, {STATS_SCHEMA}")
    emit_running_aggregates(
        job,
        to_stats_increments(readings, "seq"),
        ["id"],
        ["seq"],
        STATS_ACCUMULATORS,
        log,
        retract_steps,
    )
    return log


def sensor_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded readings and return their per-record retract log."""
    return replay(
        spark, data_dir, "sensor_readings", log_sensor_changes, ordered=True
    ).read()


def sensor_upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sensor's updated aggregates for each recorded reading that changes them, computed in batch mode."""
    increments = to_stats_increments(
        read_table(spark, data_dir, "sensor_readings"), "seq"
    )
    return changed_steps(running(increments, ["id"], ["seq"], STATS_ACCUMULATORS))


def person_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-record retract log of each user's count of non-null names and latest timestamp."""
    people = decode_people(read_table(spark, data_dir, "person_messages"))
    running_stats = running(
        materialize(to_user_stat_increments(people, *POSITION_COLUMNS)),
        ["user_id"],
        POSITION_COLUMNS,
        USER_AGGREGATIONS,
    )
    return retract_steps(running_stats).select(
        *POSITION_COLUMNS, IS_ADD, "user_id", "cnt", "max_ts"
    )


def log_hourly_changes(job: Job, readings: OrderedStream) -> PeriodicChangelog:
    """Emit at most one retraction and one add per sensor and hour. Readings must be in arrival order."""
    increments = to_stats_increments(
        readings, hour_start(F.col("arrived_at")).alias("hour_start")
    )
    return PeriodicChangelog(
        job, increments, ["id"], "hour_start", STATS_ACCUMULATORS
    ).start()


def sensor_hourly_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded readings and return their hourly retract log, including the final hour."""
    changelog = replay(
        spark, data_dir, "sensor_readings", log_hourly_changes, ordered=True
    )
    changelog.close()
    return changelog.read()


def log_rolling_sums(
    job: Job, readings: OrderedStream, key: Column, amount: Column
) -> AppendLog:
    """Emit the running ``cnt`` and ``total`` amount per key for every record, in ``seq`` order."""
    total_type = readings.select(F.sum(amount)).schema[0].dataType
    increment_cols = F.lit(1).cast("long").alias("cnt"), amount.cast(total_type).alias(
        "total"
    )
    increments = readings.select("seq", key.alias("key"), *increment_cols)
    log = job.log("sums", increments.schema)
    emit_running_aggregates(
        job,
        increments,
        ["key"],
        ["seq"],
        {"cnt": Accumulator.SUM, "total": Accumulator.SUM},
        log,
    )
    return log


def log_site_sums(job: Job, readings: OrderedStream) -> AppendLog:
    """Emit each site's running temperature sum, in integer hundredths so that batching cannot affect the result."""
    valid_readings = filter_readings_in_range(
        readings, -MAX_STORABLE_TEMPERATURE, MAX_STORABLE_TEMPERATURE
    )
    return log_rolling_sums(
        job,
        valid_readings,
        extract_site(F.col("id")),
        to_hundredths(F.col("temperature")),
    )


def site_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count and temperature sum per site for every valid recorded reading."""
    log = replay(spark, data_dir, "sensor_readings", log_site_sums, ordered=True)
    return log.read().withColumnsRenamed({"key": "site", "total": "sum_hundredths"})
