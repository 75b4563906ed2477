"""Per-record variants of the aggregation jobs, which log and print changes per record instead of per micro-batch.

Records are processed in source order: files by age and then by line, socket input in arrival order,
and topics by partition and offset among the messages received since the last batch. With ``quiet``
set, a job writes to the log without printing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached
from tallybrook.operators.changelog import IS_ADD, changed_steps, retract_steps
from tallybrook.operators.faults import FAULT
from tallybrook.operators.running import Accumulator, Accumulators
from tallybrook.plans.files.loading import checked_lines
from tallybrook.plans.sensors import (
    STATS_ACCUMULATORS,
    STATS_SCHEMA,
    to_stats_increments,
)
from tallybrook.plans.topics.decoding import decode_people, decode_readings
from tallybrook.plans.totals.people import USER_AGGREGATIONS, to_user_stat_increments
from tallybrook.plans.words.counting import open_line_stream, split_words
from tallybrook.sinks.console import ConsoleSink
from tallybrook.sinks.log import AppendLog
from tallybrook.sources.files import BLOCK_ORDER_COLUMNS
from tallybrook.sources.topics import POSITION_COLUMNS
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import READ_ORDER_COLUMN, emit_running_aggregates

_TOPIC_CHANGE_SCHEMA = f"partition_no BIGINT, msg_offset BIGINT, {IS_ADD} BOOLEAN"


def trace_words(
    job: Job,
    input_folder: str | None = None,
    host: str | None = None,
    port: int | None = None,
) -> AppendLog:
    """Print the updated running count for each word read from a socket or a folder."""
    lines = open_line_stream(job.spark, input_folder, host, port, limited=False)
    block_order_cols = BLOCK_ORDER_COLUMNS if input_folder else ()
    occurrences = split_words(lines).select(
        *block_order_cols, "word", F.lit(1).alias("total")
    )
    trace_sink = _TraceSink(
        job, "res", "word STRING, total BIGINT", [*block_order_cols, READ_ORDER_COLUMN]
    )
    return trace_sink.start(
        occurrences, "word", {"total": Accumulator.SUM}, changed_steps
    )


def trace_sensor_files(
    job: Job, input_folder: str, fail_on_bad_line: bool = False
) -> AppendLog:
    """Print the change to a sensor's count and maximum for each line of the sensor files."""
    readings = checked_lines(job.spark, input_folder, fail_on_bad_line, limited=False)
    trace_sink = _TraceSink(
        job,
        "res",
        f"{IS_ADD} BOOLEAN, {STATS_SCHEMA}",
        [*BLOCK_ORDER_COLUMNS, READ_ORDER_COLUMN],
    )
    return trace_sink.start(
        to_stats_increments(readings, *BLOCK_ORDER_COLUMNS, "line", FAULT),
        "id",
        STATS_ACCUMULATORS,
    )


def trace_sensor_topic(
    job: Job, messages: OrderedStream, quiet: bool = False
) -> AppendLog:
    """Print the change to a sensor's count and maximum for each sensor message."""
    trace_sink = _TraceSink(
        job, "res", f"{_TOPIC_CHANGE_SCHEMA}, {STATS_SCHEMA}", POSITION_COLUMNS, quiet
    )
    return trace_sink.start(
        to_stats_increments(decode_readings(messages), *POSITION_COLUMNS),
        "id",
        STATS_ACCUMULATORS,
    )


def sensor_topic_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded sensor topic and return the per-message retract log of each sensor's statistics."""
    return replay(
        spark,
        data_dir,
        "sensor_messages",
        partial(trace_sensor_topic, quiet=True),
        ordered=True,
    ).read()


def trace_user_stats(
    job: Job, messages: OrderedStream, quiet: bool = False
) -> AppendLog:
    """Print the change to a user's name count and latest timestamp for each person message."""
    trace_sink = _TraceSink(
        job,
        "t1",
        f"{_TOPIC_CHANGE_SCHEMA}, user_id STRING, cnt BIGINT, max_ts BIGINT",
        POSITION_COLUMNS,
        quiet,
    )
    return trace_sink.start(
        to_user_stat_increments(decode_people(messages), *POSITION_COLUMNS),
        "user_id",
        USER_AGGREGATIONS,
    )


def trace_user_counts(
    job: Job, messages: OrderedStream, pattern: str = "uid_%", quiet: bool = False
) -> AppendLog:
    """Print the change to a user's count for each person message whose user id is LIKE ``pattern``."""
    matching_df = decode_people(messages).where(F.col("user_id").like(pattern))
    trace_sink = _TraceSink(
        job,
        "agg",
        f"{_TOPIC_CHANGE_SCHEMA}, user_id STRING, ct BIGINT",
        POSITION_COLUMNS,
        quiet,
    )
    return trace_sink.start(
        matching_df.select(*POSITION_COLUMNS, "user_id", F.lit(1).alias("ct")),
        "user_id",
        {"ct": Accumulator.SUM},
    )


def matching_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded person topic and return the per-message retract log of the matching users' counts."""
    return replay(
        spark,
        data_dir,
        "person_messages",
        partial(trace_user_counts, quiet=True),
        ordered=True,
    ).read()


@dataclass(frozen=True)
class _TraceSink:
    """A sink that logs each record's change rows and prints them in record order."""

    job: Job
    label: str
    schema: str
    order: Sequence[str]
    quiet: bool = False

    def start(
        self,
        df: DataFrame,
        key: str,
        folds: Accumulators,
        emit_fn: Callable[[DataFrame], DataFrame] = retract_steps,
    ) -> AppendLog:
        sink = self._log() if self.quiet else self
        emit_running_aggregates(
            self.job,
            df,
            [key],
            self.order,
            folds,
            sink,
            emit_fn,
            rising=(),
            screen=FAULT in df.columns,
        )
        return self._log()

    def write(self, df: DataFrame, batch_id: str) -> None:
        with cached(df) as changes:
            self._log().write(changes, batch_id)
            retractions_first = [IS_ADD] if IS_ADD in changes.columns else []
            display_cols = [
                name for name in self._log().schema.names if name not in self.order
            ]
            ConsoleSink(self.label).write(
                changes.orderBy(*self.order, *retractions_first).select(*display_cols),
                batch_id,
            )

    def _log(self) -> AppendLog:
        return self.job.log("changes", self.schema)
