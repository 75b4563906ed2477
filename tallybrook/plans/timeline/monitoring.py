"""Monitoring jobs for a stream of readings: deduplication, record highs, latest values and inactivity detection."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached
from tallybrook.functions.text import extract_site
from tallybrook.functions.times import MINUTE_MS, epoch_millis
from tallybrook.operators.changelog import latest_per_key
from tallybrook.operators.running import PREVIOUS, Accumulator
from tallybrook.operators.spans import (
    merge_spans,
    aggregate_slot_spans,
    with_inactivity_gaps,
)
from tallybrook.plans.sensors import (
    READING_SCHEMA,
    STATS_ACCUMULATORS,
    to_stats_increments,
    filter_readings_in_range,
)
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import (
    HighWaterMark,
    OrderedStream,
    raise_out_of_order_error,
)
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.ranking import maintain_top_n
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import emit_running_aggregates


def log_first_deliveries(job: Job, readings: OrderedStream) -> AppendLog:
    """Deduplicate readings with no state expiry, appending the first delivery of each. Requires ``seq`` order.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle them all to one task.
    An aggregation selects the first and combines duplicates before the shuffle.
    """
    log = job.log("readings", readings.schema)
    max_seq_state = job.state("newest", "seq BIGINT, seen_at TIMESTAMP", ["seq"])
    # The timestamp is fixed per micro-batch, even on replay, so it identifies the batch that first saw a reading.
    timestamped_df = readings.withColumn("seen_at", F.current_timestamp())
    deduplicated_df = timestamped_df.groupBy(
        "id", "ts", F.col("temperature").alias("compared_as")
    ).agg(
        *[
            F.min_by(name, "seq").alias(name)
            for name in ("seq", "temperature", "arrived_at", "seen_at")
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        prev_state = max_seq_state.read(before=batch_id)
        # Use epoch microseconds so that the local time zone does not affect the round trip through Python.
        seen_at = F.unix_micros("seen_at")
        prev_max_seq, prev_seen_at = _to_long_literals(
            prev_state.select("seq", seen_at).first() or (None, None)
        )
        # An earlier `seq` was already logged if the two batches share a timestamp; otherwise it is out of order.
        is_new = (
            F.when(prev_max_seq.isNull() | (F.col("seq") > prev_max_seq), True)
            .when(seen_at == prev_seen_at, False)
            .otherwise(raise_out_of_order_error(F.col("seq"), prev_max_seq))
        )
        observation = Observation()
        batch_df = batch_df.observe(observation, F.max("seq"), F.max(seen_at))
        if log.holds(batch_id):
            # A replayed batch has nothing to log, but Spark only advances its state if the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            log.write(batch_df.where(is_new), batch_id)
        batch_max_seq, batch_seen_at = _to_long_literals(observation.get.values())
        batch_state = job.spark.range(1, numPartitions=1).select(
            batch_max_seq, F.timestamp_micros(batch_seen_at)
        )
        max_seq_state.replace(
            latest_per_key(prev_state.union(batch_state), [], ["seq"]), batch_id
        )

    # Each batch is read once. Only a long-running job caches it, to coalesce its many small batches into few files.
    new_readings = deduplicated_df.where(F.col("seen_at") == F.current_timestamp())
    job.each_batch(
        "readings", new_readings, process_batch, "update", cache=job.keeps_going
    )
    return log


def readings_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded readings with duplicate deliveries removed."""
    return replay(
        spark, data_dir, "sensor_readings", log_first_deliveries, ordered=True
    ).read()


def log_record_highs(job: Job, readings: OrderedStream) -> AppendLog:
    """Append an alert for each sensor's first reading and each new maximum temperature, in ``seq`` order."""
    log = job.log("alerts", f"seq BIGINT, {READING_SCHEMA}, previous_max DOUBLE")

    def to_alerts(running_df: DataFrame) -> DataFrame:
        previous_max = F.col(PREVIOUS)["record"]
        return running_df.where(
            previous_max.isNull() | (F.col("temperature") > previous_max)
        ).withColumn("previous_max", previous_max)

    valid_df = _filter_valid_readings(readings).select(
        "seq", "id", "ts", "temperature", F.col("temperature").alias("record")
    )
    emit_running_aggregates(
        job, valid_df, ["id"], ["seq"], {"record": Accumulator.MAX}, log, to_alerts
    )
    return log


def sensor_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded readings that set a new maximum for their sensor, each with the previous maximum."""
    return replay(
        spark, data_dir, "sensor_readings", log_record_highs, ordered=True
    ).read()


def keep_latest_readings(
    job: Job, readings: DataFrame, tolerance_ms: int = 10 * MINUTE_MS
) -> KeyedTable:
    """Maintain a table of each sensor's latest reading by ``ts``.

    Readings timestamped more than ``tolerance_ms`` after their arrival are ignored, as they would never be replaced.
    """
    table = job.table(
        "latest", "id STRING, seq BIGINT, ts BIGINT, temperature DOUBLE", ["id"]
    )
    is_within_tolerance = (
        F.col("ts") <= epoch_millis(F.col("arrived_at")) + tolerance_ms
    )
    valid_df = readings.where(F.col("id").isNotNull() & is_within_tolerance)
    publish_aggregate(
        job,
        latest_per_key(valid_df.select(*table.schema.names), ["id"], ["ts", "seq"]),
        ["id"],
        upsert_to=[table],
    )
    return table


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest recorded reading by event time."""
    return replay(spark, data_dir, "sensor_readings", keep_latest_readings).read()


def rank_hottest_sensors(job: Job, readings: DataFrame, places: int = 3) -> KeyedTable:
    """Maintain the top ``places`` sensors at each site, ranked by maximum temperature."""
    max_temps = (
        _filter_valid_readings(readings)
        .groupBy("id")
        .agg(F.max("temperature").alias("max_temp"))
    )
    return maintain_top_n(
        job,
        max_temps.withColumn("site", extract_site(F.col("id"))),
        "site",
        "id",
        "max_temp",
        places,
    )


def hottest_sensors_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three hottest sensors in the recorded readings."""
    ranking = replay(spark, data_dir, "sensor_readings", rank_hottest_sensors)
    return ranking.read().select("site", "place", "id", "max_temp")


def keep_silences(job: Job, readings: OrderedStream, hours: float = 6) -> KeyedTable:
    """Maintain a table of the gaps in which a sensor was inactive for more than ``hours``. Requires arrival order.

    The current time is the latest arrival time across all readings. A gap is inserted as soon as it
    exceeds the timeout, and its ``silent_until`` is set when the sensor reports again.
    """
    idle_timeout = timedelta(hours=hours)
    schema = "id STRING, silent_from TIMESTAMP_NTZ, silent_until TIMESTAMP_NTZ"
    gaps_table = job.table("silences", schema, ["id", "silent_from"])
    last_seen_state = job.state("last_heard", "id STRING, last TIMESTAMP_NTZ", ["id"])
    high_water_mark = HighWaterMark(job, readings.schema["arrived_at"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        prev_state = last_seen_state.read(before=batch_id)
        with cached(
            aggregate_slot_spans(batch_df, ["id"], "arrived_at", idle_timeout, {})
        ) as spans:
            high_water_mark.advance(spans, batch_id)
            all_spans = spans.unionByName(prev_state.withColumn("first", F.col("last")))
            closed_gaps = (
                with_inactivity_gaps(all_spans, ["id"], idle_timeout)
                .select("id", "paused_since", "first")
                .dropna()
            )
            last_seen_df = all_spans.groupBy("id").agg(F.max("last").alias("last"))
            already_reported = _is_idle(prev_state, idle_timeout).eqNullSafe(True)
            new_open_gaps = last_seen_df.where(
                _is_idle(spans, idle_timeout) & ~already_reported
            ).select("id", "last", F.lit(None))
            gaps_table.write(
                closed_gaps.union(new_open_gaps)
                .toDF(*gaps_table.schema.names)
                .where("id IS NOT NULL"),
                batch_id,
            )
            last_seen_state.write(
                spans.groupBy("id").agg(F.max("last").alias("last")), batch_id
            )

    job.each_batch(
        "silences", readings.select("id", "arrived_at"), process_batch, cache=False
    )
    return gaps_table


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and closed gaps of more than six hours in each sensor's recorded arrivals."""
    return replay(
        spark, data_dir, "sensor_readings", keep_silences, ordered=True
    ).read()


def keep_active_stats(
    job: Job, readings: OrderedStream, hours: float = 6
) -> KeyedTable:
    """Maintain per-sensor statistics, evicting sensors idle for more than ``hours``. Requires arrival order.

    The table is the job's only per-sensor state, so state size grows with the active sensors rather than with history.
    """
    idle_timeout = timedelta(hours=hours)
    schema = "id STRING, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, cnt BIGINT, max_temp DOUBLE"
    active_table = job.table("active", schema, ["id"])
    high_water_mark = HighWaterMark(job, readings.schema["arrived_at"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with (
            cached(
                aggregate_slot_spans(
                    batch_df, ["id"], "arrived_at", idle_timeout, STATS_ACCUMULATORS
                )
            ) as spans,
            cached(
                merge_spans(
                    spans.unionByName(active_table.read(before=batch_id)),
                    ["id"],
                    idle_timeout,
                    STATS_ACCUMULATORS,
                )
            ) as sessions,
        ):
            high_water_mark.advance(spans, batch_id)
            active_table.replace(
                sessions.where(
                    F.col("id").isNotNull() & ~_is_idle(sessions, idle_timeout)
                ),
                batch_id,
            )

    job.each_batch(
        "active",
        to_stats_increments(readings, "arrived_at"),
        process_batch,
        cache=False,
    )
    return active_table


def sensor_stats_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics since the last idle timeout for each sensor still active at the end of the recording."""
    active_table = replay(
        spark, data_dir, "sensor_readings", keep_active_stats, ordered=True
    )
    return active_table.read().select(
        "id", F.col("first").alias("active_since"), "cnt", "max_temp"
    )


def _to_long_literals(values: Iterable[int | None]) -> list[Column]:
    return [F.lit(value).cast("long") for value in values]


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return filter_readings_in_range(readings, -math.inf, math.inf)


def _is_idle(spans: DataFrame, idle_timeout: timedelta) -> Column:
    """Return whether a row's ``last`` is more than ``idle_timeout`` before the maximum ``last`` in ``spans``."""
    return spans.agg(F.max("last")).scalar() - F.col("last") > F.lit(idle_timeout)
