"""Topic offsets: partition offset ranges, committed offsets and consumer group lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.changelog import latest_per_key
from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.running import PREVIOUS, Accumulator, running
from tallybrook.storage import materialize

_PARTITION_KEYS = ["topic", "partition_no"]
_POSITION_KEYS = ["group_id", *_PARTITION_KEYS]
_BLOCK_BITS = 16


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``earliest`` offset, ``latest`` (log end) offset and message count per topic partition."""
    return messages.groupBy(*_PARTITION_KEYS).agg(
        F.min("msg_offset").alias("earliest"),
        (F.max("msg_offset") + 1).alias("latest"),
        F.count("*").alias("messages"),
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the ``next_offset`` of each group's latest commit per partition, even if it rewinds or is null."""
    commit_log = commits.select(*_POSITION_KEYS, "next_offset", "commit_no")
    return latest_per_key(commit_log, _POSITION_KEYS, ["commit_no"]).drop("commit_no")


def unread_messages(messages: DataFrame, positions: LookupTable) -> DataFrame:
    """Return the messages at or after their partition's ``next_offset``, or all of them if it has none."""
    joined = positions.join(messages, ["partition_no"], "left")
    return joined.where(_is_unread(F.col("msg_offset"))).select(*messages.columns)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each group's committed offset and lag for every partition of the topics it consumes.

    Messages are pre-aggregated into offset blocks, and groups are joined to those blocks. Only the
    block containing a committed offset is compared message by message, which avoids joining every
    message to every group.
    """
    messages = messages.select(
        *_PARTITION_KEYS, "msg_offset", "appended_at", _offset_block("msg_offset")
    )
    blocks = messages.groupBy(
        *_PARTITION_KEYS, F.col("block").alias("summed_block")
    ).agg(F.count("*").alias("messages"), F.min("appended_at").alias("appended_at"))
    positions = LookupTable.materialized(
        committed_positions(commits).select("*", _offset_block("next_offset"))
    )
    subscriptions = LookupTable.of(
        positions.table.select("group_id", "topic").distinct()
    )

    is_unread_block = F.col("next_offset").isNull() | (
        F.col("summed_block") > F.col("block")
    )
    full_block_lag = positions.join(
        subscriptions.join(blocks, ["topic"]), _POSITION_KEYS, "left"
    ).select(
        *_POSITION_KEYS,
        "next_offset",
        F.when(is_unread_block, F.col("messages")).otherwise(0).alias("messages"),
        F.when(is_unread_block, F.col("appended_at")).alias("appended_at"),
    )
    partial_block_lag = (
        positions.join(messages, [*_PARTITION_KEYS, "block"])
        .where(_is_unread(F.col("msg_offset")))
        .select(
            *_POSITION_KEYS, "next_offset", F.lit(1).alias("messages"), "appended_at"
        )
    )
    return (
        full_block_lag.unionByName(partial_block_lag)
        .groupBy(*_POSITION_KEYS, "next_offset")
        .agg(
            F.sum("messages").alias("unread"),
            F.min("appended_at").alias("oldest_unread_at"),
        )
    )


def find_offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return commits that rewind a group from ``previous_offset``, with the redelivery count in ``read_twice``.

    A null ``next_offset`` resets to the earliest message. Rows sharing a commit number must be exact duplicates.
    """
    history = running(
        materialize(commits.distinct()),
        _POSITION_KEYS,
        ["commit_no"],
        {"next_offset": Accumulator.LAST},
    )
    transitions = history.withColumn(
        "previous_offset", F.col(PREVIOUS)["next_offset"]
    ).drop(PREVIOUS)
    rewinds = materialize(
        transitions.where(
            "coalesce(next_offset < previous_offset, previous_offset IS NOT NULL)"
        )
    )
    endpoints = rewinds.select(
        *_PARTITION_KEYS,
        F.explode(F.array("previous_offset", "next_offset")).alias("msg_offset"),
    )
    ranks = LookupTable.materialized(
        _count_messages_before(messages, endpoints.dropna().distinct())
    )
    for offset_col in ("previous_offset", "next_offset"):
        rewinds = ranks.named(
            *_PARTITION_KEYS, offset_col, f"before_{offset_col}"
        ).join(rewinds, [*_PARTITION_KEYS, offset_col], "left")
    redelivery_count = F.col("before_previous_offset") - F.coalesce(
        "before_next_offset", F.lit(0)
    )
    return rewinds.select(
        *commits.columns, "previous_offset", redelivery_count.alias("read_twice")
    )


def _count_messages_before(messages: DataFrame, target_offsets: DataFrame) -> DataFrame:
    """Count the messages preceding each ``msg_offset`` in ``target_offsets`` within its partition.

    Blocks that contain no target offset are pre-aggregated to a single row before the running count.
    """
    target_blocks = LookupTable.of(
        target_offsets.select(
            *_PARTITION_KEYS, _offset_block("msg_offset"), F.lit(True).alias("has_mark")
        ).distinct()
    )
    joined = target_blocks.join(
        messages.select(*target_offsets.columns, _offset_block("msg_offset")),
        [*_PARTITION_KEYS, "block"],
        "left",
    )
    offset = F.when(F.col("has_mark"), F.col("msg_offset")).otherwise(
        F.shiftleft("block", _BLOCK_BITS)
    )
    counts = joined.groupBy(*_PARTITION_KEYS, offset.alias("msg_offset")).agg(
        F.count("*").alias("size")
    )
    increments = materialize(
        counts.union(target_offsets.withColumn("size", F.lit(0))).withColumn(
            "before", F.col("size")
        )
    )
    running_counts = running(
        increments, _PARTITION_KEYS, ["msg_offset", "size"], {"before": Accumulator.SUM}
    )
    return running_counts.where("size = 0").select(*target_offsets.columns, "before")


def _is_unread(offset: Column) -> Column:
    return F.col("next_offset").isNull() | (offset >= F.col("next_offset"))


def _offset_block(offset_col: str) -> Column:
    return F.shiftright(offset_col, _BLOCK_BITS).alias("block")
