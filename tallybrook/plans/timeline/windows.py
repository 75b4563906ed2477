"""Per-sensor stats in tumbling and sliding windows, and user sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached
from tallybrook.functions.numbers import floor_to_multiple
from tallybrook.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    epoch_millis,
    hour_start,
    is_plausible_millis,
)
from tallybrook.operators.changelog import diff_as_upsert_log
from tallybrook.operators.faults import flag_faults
from tallybrook.operators.running import Accumulator
from tallybrook.operators.spans import merge_spans, aggregate_slot_spans
from tallybrook.plans.sensors import STATS_ACCUMULATORS, aggregate_sensor_stats
from tallybrook.plans.totals.people import get_valid_activity
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.streaming.job import Job
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import merge_with_stored_aggregates


def keep_arrival_windows(job: Job, readings: DataFrame) -> KeyedTable:
    """Maintain per-sensor stats in hourly arrival-time windows. No reading is dropped as late."""
    window_start = hour_start(F.col("arrived_at")).alias("window_start")
    return _upsert_windows(
        job, aggregate_sensor_stats(readings.where("id IS NOT NULL"), window_start)
    )


def sensor_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reading count and maximum temperature per hourly arrival-time window."""
    return replay(spark, data_dir, "sensor_readings", keep_arrival_windows).read()


def keep_event_windows(
    job: Job, readings: DataFrame, tolerance_ms: int = 10 * MINUTE_MS
) -> KeyedTable:
    """Maintain per-sensor stats in hourly event-time windows. Readings may arrive out of order.

    A reading whose ``ts`` differs from its arrival time by more than the tolerance is quarantined in
    ``set_aside``. Unlike a watermark, this check does not depend on batch boundaries. The windows are
    the job's only state, and each batch reads only the windows it updates.
    """
    ts = F.col("ts")
    arrival_ms = epoch_millis(F.col("arrived_at"))
    checks = {
        "missing_id": F.col("id").isNull(),
        "missing_ts": ts.isNull(),
        "late": ts < arrival_ms - tolerance_ms,
        "ahead": ts > arrival_ms + tolerance_ms,
    }
    window_start = floor_to_multiple(ts, HOUR_MS).alias("window_start")
    schema = aggregate_sensor_stats(readings, window_start).schema
    table = job.table(
        "windows", schema, ["id", "window_start"], found_by=["window_start"]
    )

    def process_batch(valid_df: DataFrame, batch_id: str) -> None:
        table.write(
            merge_with_stored_aggregates(
                table,
                aggregate_sensor_stats(valid_df, window_start),
                STATS_ACCUMULATORS,
                batch_id,
            ),
            batch_id,
        )

    job.each_batch(
        "windows",
        flag_faults(readings, checks),
        job.screening(process_batch, "set_aside"),
        cache=False,
    )
    return table


def sensor_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor stats for each hourly event-time window, excluding readings outside the tolerance."""
    return replay(spark, data_dir, "sensor_readings", keep_event_windows).read()


def keep_sliding_windows(
    job: Job, readings: DataFrame, slide_ms: int = 6 * HOUR_MS, slides: int = 4
) -> KeyedTable:
    """Maintain per-sensor stats in sliding ``ts`` windows of ``slides * slide_ms``, including all late readings."""
    latest_start = floor_to_multiple(F.col("ts"), slide_ms)
    window_starts = F.array(*[latest_start - i * slide_ms for i in range(slides)])
    valid_df = readings.where(
        F.col("id").isNotNull() & is_plausible_millis(F.col("ts"))
    )
    return _upsert_windows(
        job,
        aggregate_sensor_stats(
            valid_df.withColumn("window_start", F.explode(window_starts)),
            "window_start",
        ),
    )


def sensor_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor stats in 24-hour event-time windows that slide every six hours."""
    return replay(spark, data_dir, "sensor_readings", keep_sliding_windows).read()


def keep_sessions(
    job: Job, people: DataFrame, gap_ms: int = 30 * MINUTE_MS
) -> KeyedTable:
    """Maintain per-user sessions, which end after more than ``gap_ms`` of inactivity.

    Records may arrive out of order, and a late record can merge two sessions. Spark's session windows
    support that only by rewriting all sessions in every batch; this merges only the sessions within
    the gap of a new record.
    """
    user_keys = ["user_id"]
    aggregations = {"records": Accumulator.SUM}
    schema = "user_id STRING, first BIGINT, last BIGINT, records BIGINT"
    sessions = job.table("sessions", schema, ["user_id", "first"], found_by=user_keys)
    is_within_gap = F.expr(
        f"user_id = span_user AND first <= span_last + {gap_ms} AND last >= span_first - {gap_ms}"
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            aggregate_slot_spans(batch_df, user_keys, "ts", gap_ms, aggregations)
        ) as spans:
            span_bounds = spans.select(*user_keys, "first", "last").toDF(
                "span_user", "span_first", "span_last"
            )
            existing_df = sessions.read(
                before=batch_id, matching=spans.select(*user_keys)
            ).join(span_bounds, is_within_gap, "left_semi")
            merged_df = merge_spans(
                spans.unionByName(existing_df), user_keys, gap_ms, aggregations
            )
            sessions.write(
                diff_as_upsert_log(existing_df, merged_df, sessions.keys), batch_id
            )

    activity = get_valid_activity(people).select(
        "user_id", "ts", F.lit(1).alias("records")
    )
    job.each_batch("sessions", activity, process_batch, cache=False)
    return sessions


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the person records with a 30-minute inactivity gap."""
    sessions = replay(spark, data_dir, "person_records", keep_sessions)
    return sessions.read().withColumnsRenamed({"first": "first_ts", "last": "last_ts"})


def _upsert_windows(job: Job, window_stats: DataFrame) -> KeyedTable:
    table = job.table("windows", window_stats.schema, ["id", "window_start"])
    publish_aggregate(job, window_stats, table.keys, upsert_to=[table])
    return table
