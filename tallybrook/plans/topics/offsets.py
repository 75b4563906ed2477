"""Offset ranges, consumer lag, and resuming from a consumer group's committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached, union_all
from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.offsets import (
    committed_positions,
    consumer_lag,
    offset_ranges,
    find_offset_rewinds,
    unread_messages,
)
from tallybrook.operators.running import Accumulator
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.sources.topics import POSITION_COLUMNS
from tallybrook.streaming.job import Job
from tallybrook.streaming.running import merge_with_stored_aggregates


def topic_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest offset of every non-empty partition."""
    return offset_ranges(
        _read_topic_tables(
            spark, data_dir, "sensor_messages", "person_messages", "user_count_messages"
        )
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unread message count and oldest unread timestamp per consumer group and partition."""
    messages = _read_topic_tables(spark, data_dir, "sensor_messages", "person_messages")
    return consumer_lag(messages, read_table(spark, data_dir, "offset_commits"))


def consumer_group_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits that rewind a group's offset, with the number of messages it will reprocess."""
    topics = "sensor_messages", "person_messages"
    commits = read_table(spark, data_dir, "offset_commits").where(
        F.col("topic").isin(*topics)
    )
    return find_offset_rewinds(
        _read_topic_tables(spark, data_dir, *topics), commits
    ).select(
        "commit_no",
        "group_id",
        "topic",
        "partition_no",
        "committed_at",
        "previous_offset",
        "next_offset",
        "read_twice",
    )


def resume_consumer(
    job: Job, messages: DataFrame, start: DataFrame
) -> tuple[AppendLog, KeyedTable]:
    """Store the messages at or after each partition's ``next_offset`` in ``start``, then advance the offsets.

    Returns the message log and the consumer positions, from which another job can resume.
    """
    message_log = job.log("messages", messages.schema)
    positions = job.table(
        "positions", "partition_no BIGINT, next_offset BIGINT", ["partition_no"]
    )
    # Store the starting offsets separately from the current positions, because files may deliver offsets out of order.
    start_state = job.state("start", positions.schema, positions.keys)
    start_state.write(start, "start")
    starting_offsets = LookupTable.of(start_state.read())
    positions.write(starting_offsets.table, "start")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(unread_messages(batch_df, starting_offsets)) as unread_df:
            message_log.write(unread_df, batch_id)
            next_offsets = unread_df.select(
                "partition_no", (F.col("msg_offset") + 1).alias("next_offset")
            )
            positions.write(
                merge_with_stored_aggregates(
                    positions, next_offsets, {"next_offset": Accumulator.MAX}, batch_id
                ),
                batch_id,
            )

    job.each_batch("messages", messages, process_batch, cache=False)
    return message_log, positions


def resume_consumer_group(
    job: Job, messages: DataFrame, commits: DataFrame, group_id: str, topic_name: str
) -> tuple[AppendLog, KeyedTable]:
    """Consume a stopped consumer group's unread messages, starting from its latest committed offsets."""
    group_commits = commits.where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic_name)
    )
    return resume_consumer(job, messages, committed_positions(group_commits))


def sensor_topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor messages that the ``stats`` consumer group has not read, with hex-encoded values."""
    messages = stream_table(spark, data_dir, "sensor_messages")
    commits = read_table(spark, data_dir, "offset_commits")
    with Job(spark) as job:
        message_log, _ = resume_consumer_group(
            job, messages, commits, "stats", "sensor_messages"
        )
    return message_log.read().select(
        *POSITION_COLUMNS, "appended_at", F.hex("msg_value").alias("value_hex")
    )


def _read_topic_tables(
    spark: SparkSession, data_dir: str, *topic_names: str
) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in topic_names
    )
