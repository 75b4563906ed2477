"""Consumers for an upsert topic of user counts. Keys are Avro strings; values are ``user_id,ct`` or null."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import with_columns_evaluated_once
from tallybrook.functions.avro import parse_avro_string
from tallybrook.operators.changelog import IS_ADD, latest_per_key, emit_retract_changes
from tallybrook.operators.faults import FAULT, flag_faults, filter_valid
from tallybrook.operators.records import check_csv
from tallybrook.operators.running import PREVIOUS, Accumulator
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tallybrook.sources.tables import table_path
from tallybrook.sources.topics import POSITION_COLUMNS, read_topic
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import emit_running_aggregates


def check_user_counts(messages: DataFrame) -> DataFrame:
    """Parse ``user_id`` from the key and ``ct`` from the value (null for a tombstone), and add a ``fault`` column."""
    has_value = F.col("msg_value").isNotNull()
    keyed_df = with_columns_evaluated_once(
        messages, {"user_id": parse_avro_string(F.col("msg_key"))}
    )
    parsed_df = check_csv(keyed_df, "msg_value", "unused STRING, ct BIGINT").drop(
        "unused"
    )
    parsed_df = parsed_df.withColumn(FAULT, F.when(has_value, F.col(FAULT)))
    return flag_faults(
        parsed_df,
        {
            "missing_ct": has_value & F.col("ct").isNull(),
            "bad_key": F.col("user_id").isNull(),
        },
    )


def fold_user_counts(job: Job, messages: DataFrame) -> KeyedTable:
    """Materialize the topic as a keyed table. Messages may arrive in any order; invalid ones are quarantined."""
    table = job.table("counts", "user_id STRING, ct BIGINT", ["user_id"])
    upserts = job.screen(check_user_counts(messages)).select(
        *POSITION_COLUMNS, "user_id", "ct"
    )
    latest_df = latest_per_key(upserts, table.keys, POSITION_COLUMNS).withColumn(
        IS_ADD, F.col("ct").isNotNull()
    )
    publish_aggregate(
        job, latest_df.drop(*POSITION_COLUMNS), table.keys, upsert_to=[table]
    )
    return table


def upsert_topic_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded upsert topic and return each user's final count, excluding deleted users."""
    return replay(spark, data_dir, "user_count_messages", fold_user_counts).read()


def log_user_count_changes(job: Job, messages: OrderedStream) -> AppendLog:
    """Convert the topic to a retract log. Each user's messages must arrive in partition and offset order."""
    log = job.log(
        "changes",
        f"partition_no BIGINT, msg_offset BIGINT, {IS_ADD} BOOLEAN, user_id STRING, ct BIGINT",
    )

    def to_count_struct(count: Column) -> Column:
        return F.when(count.isNotNull(), F.struct(count.alias("ct")))

    def to_changelog(running_df: DataFrame) -> DataFrame:
        return emit_retract_changes(
            running_df,
            [*POSITION_COLUMNS, "user_id"],
            to_count_struct(F.col(PREVIOUS)["ct"]),
            to_count_struct(F.col("ct")),
        )

    upserts = filter_valid(check_user_counts(messages)).select(
        *POSITION_COLUMNS, "user_id", "ct"
    )
    emit_running_aggregates(
        job,
        upserts,
        ["user_id"],
        POSITION_COLUMNS,
        {"ct": Accumulator.LAST},
        log,
        to_changelog,
    )
    return log


def upsert_topic_to_retract_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded upsert topic as a log that retracts each old count before it is updated or deleted."""
    return replay(
        spark, data_dir, "user_count_messages", log_user_count_changes, ordered=True
    ).read()


def compact_topic(
    job: Job,
    input_topic: str,
    output_folder: str,
    brokers: str | None = None,
    delete_hours: float = 24,
) -> AppendLog:
    """Compact any upsert topic into a folder, keeping each key's latest message at its original partition and offset.

    Messages are not decoded. A tombstone is retained until it is ``delete_hours`` older than the topic's latest
    message, so that consumers have time to read it. Messages without a key are quarantined.
    """
    messages = read_topic(job.spark, input_topic, brokers)
    job.log("quarantine", messages.schema).write(
        messages.where("msg_key IS NULL"), "compaction"
    )
    latest_df = latest_per_key(
        messages.where("msg_key IS NOT NULL"), ["msg_key"], POSITION_COLUMNS
    )
    age = messages.agg(F.max("appended_at")).scalar() - F.col("appended_at")
    compacted_log = AppendLog(job.spark, output_folder, messages.schema)
    compacted_log.write(
        latest_df.where(
            F.isnotnull("msg_value") | (age <= F.lit(timedelta(hours=delete_hours)))
        ),
        "compaction",
    )
    return compacted_log


def upsert_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the recorded upsert topic and return the retained messages with hex-encoded keys and values."""
    with Job(spark) as job:
        compacted_log = compact_topic(
            job, table_path(data_dir, "user_count_messages"), job.path("topic")
        )
    hex_cols = F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")
    return read_topic(spark, compacted_log.path).select(
        *POSITION_COLUMNS, "appended_at", *hex_cols
    )
