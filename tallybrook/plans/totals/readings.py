"""Per-sensor count and maximum: aggregation, storage, incremental updates and reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached, union_all
from tallybrook.operators.changelog import IS_ADD, net_retract_log
from tallybrook.operators.faults import filter_faulty, filter_valid
from tallybrook.operators.records import check_csv
from tallybrook.operators.running import totals
from tallybrook.plans.sensors import (
    READING_SCHEMA,
    STATS_ACCUMULATORS,
    STATS_SCHEMA,
    to_stats_increments,
    aggregate_sensor_stats,
)
from tallybrook.plans.topics.decoding import decode_readings
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tallybrook.sinks.named_table import CatalogTable
from tallybrook.sources.declarations import declare
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.storage import new_scratch_path
from tallybrook.streaming.job import Job, computed
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import merge_with_stored_aggregates
from tallybrook.streaming.seen import BitmapDeduplicator

# Stored maxima have two decimal places, so a difference of up to 0.005 is only rounding error.
_ROUNDING_TOLERANCE = 0.0051


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reading count and maximum temperature. See :func:`sensor_stats_sql` for the SQL version."""
    return aggregate_sensor_stats(read_table(spark, data_dir, "sensor_readings"))


def sensor_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`sensor_stats` with Spark SQL over a temporary view."""
    read_table(spark, data_dir, "sensor_readings").createOrReplaceTempView(
        "sensor_readings"
    )
    return spark.sql(
        "SELECT id, count(id) AS cnt, max(temperature) AS max_temp FROM sensor_readings GROUP BY id"
    )


def insert_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert readings with an id by position into a table with different column names, and read them back."""
    base_path = new_scratch_path(spark, "insert")
    ddl = "CREATE TABLE reading_archive (id STRING NOT NULL, tm BIGINT, temp DOUBLE) USING parquet"
    table = CatalogTable(spark, declare(spark, ddl, path=f"{base_path}/table"))
    readings = read_table(spark, data_dir, "sensor_readings")
    table.insert(
        readings.select("id", "ts", "temperature"), quarantine=f"{base_path}/quarantine"
    )
    return spark.table("reading_archive")


def fan_out_stats(job: Job, readings: DataFrame) -> tuple[KeyedTable, AppendLog]:
    """Publish per-sensor stats to a keyed table and a retract log, which are eventually consistent."""
    table = job.table("stats", STATS_SCHEMA, ["id"])
    log = job.log("changes", f"{IS_ADD} BOOLEAN, {STATS_SCHEMA}")
    publish_aggregate(
        job,
        aggregate_sensor_stats(readings),
        ["id"],
        upsert_to=[table],
        retract_to=[log],
    )
    return table, log


def sensor_stats_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final rows of both sinks of :func:`fan_out_stats`."""
    table, log = replay(spark, data_dir, "sensor_readings", fan_out_stats)
    dfs_by_sink = {"table": table.read(), "log": net_retract_log(log.read())}
    return union_all(
        df.select(F.lit(sink).alias("sink"), "*") for sink, df in dfs_by_sink.items()
    )


def merge_new_readings(job: Job, readings: DataFrame, stored: DataFrame) -> KeyedTable:
    """Merge a stream of readings into the ``stored`` stats, deduplicating redelivered rows.

    Processed ``seq`` values are tracked in a bitmap, so rows may arrive in any order.
    """
    table = job.table("stats", STATS_SCHEMA, ["id"])
    table.write(stored, "stored")
    readings = readings.select("seq", "id", "ts", "temperature")
    deduplicator = BitmapDeduplicator(job, "merged", "seq")
    quarantine = job.log("quarantine", readings.schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df) as cached_df:
            deduplicated_df = deduplicator.admit(cached_df, batch_id)
            quarantine.write(deduplicated_df.where("id IS NULL"), batch_id)
            with computed(
                totals(
                    to_stats_increments(deduplicated_df.where("id IS NOT NULL")),
                    table.keys,
                    STATS_ACCUMULATORS,
                )
            ) as increments:
                table.write(
                    merge_with_stored_aggregates(
                        table, increments, STATS_ACCUMULATORS, batch_id
                    ),
                    batch_id,
                )

    job.each_batch("merge", readings, process_batch, cache=False)
    return table


def sensor_stats_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stats with all recorded readings merged in."""
    start_job = partial(
        merge_new_readings, stored=read_table(spark, data_dir, "stored_sensor_stats")
    )
    return replay(spark, data_dir, "sensor_readings", start_job).read()


def backfill_then_stream(
    job: Job, history: DataFrame, messages: DataFrame
) -> KeyedTable:
    """Backfill the stats once from the CSV lines in ``history``, then update them from the live topic."""
    table = job.table("stats", STATS_SCHEMA, ["id"])
    flagged_df = check_csv(history, "line", READING_SCHEMA)
    job.log("quarantine", flagged_df.schema).write(filter_faulty(flagged_df), "history")
    table.write(aggregate_sensor_stats(filter_valid(flagged_df)), "history")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(aggregate_sensor_stats(batch_df)) as increments:
            table.write(
                merge_with_stored_aggregates(
                    table, increments, STATS_ACCUMULATORS, batch_id
                ),
                batch_id,
            )

    job.each_batch(
        "live",
        decode_readings(messages).select("id", "temperature"),
        process_batch,
        cache=False,
    )
    return table


def sensor_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor stats over the archived files and the recorded topic combined."""
    history = read_table(spark, data_dir, "sensor_lines")
    with Job(spark) as job:
        table = backfill_then_stream(
            job, history, stream_table(spark, data_dir, "sensor_messages")
        )
    return table.read()


def compute_stats_repairs(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` or ``delete`` for each mismatched id in ``stored``, with old and new values."""
    old_df = stored.selectExpr(
        "id", "true AS is_stored", "cnt AS old_cnt", "max_temp AS old_max_temp"
    )
    new_df = aggregate_sensor_stats(readings.where("id IS NOT NULL")).toDF(
        "id", "new_cnt", "new_max_temp"
    )
    old_max = F.col("old_max_temp")
    new_max = F.col("new_max_temp")
    max_matches = old_max.eqNullSafe(new_max) | (
        F.abs(old_max - new_max) < _ROUNDING_TOLERANCE
    )
    action = (
        F.when(F.col("is_stored").isNull(), "insert")
        .when(F.col("new_cnt").isNull(), "delete")
        .when((F.col("old_cnt") == F.col("new_cnt")) & max_matches, None)
        .otherwise("update")
    )
    diff_df = old_df.join(new_df, "id", "full").select(
        "id", action.alias("action"), "old_cnt", old_max, "new_cnt", new_max
    )
    return diff_df.where("action IS NOT NULL")


def stored_stats_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to reconcile the stored stats with the recorded readings."""
    return compute_stats_repairs(
        read_table(spark, data_dir, "stored_sensor_stats"),
        read_table(spark, data_dir, "sensor_readings"),
    )
