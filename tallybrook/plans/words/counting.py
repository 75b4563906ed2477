"""Final, running and chained word counts. See :func:`tallybrook.functions.text.words` for tokenization rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import columns_except
from tallybrook.functions.text import words
from tallybrook.operators.changelog import IS_ADD
from tallybrook.operators.running import Accumulator
from tallybrook.sinks.console import ConsoleSink
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tallybrook.sources.files import stream_lines, stream_socket
from tallybrook.sources.tables import read_table_repartitioned, read_table
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import (
    merge_with_stored_aggregates,
    emit_running_aggregates,
)


def open_line_stream(
    spark: SparkSession,
    input_folder: str | None,
    host: str | None,
    port: int | None,
    limited: bool = True,
) -> DataFrame:
    """Open a stream of lines from a directory or a socket. Exactly one source must be given."""
    if input_folder and not host:
        return stream_lines(spark, input_folder, limited=limited)
    if host and port and not input_folder:
        return stream_socket(spark, host, port)
    raise ValueError("Give either an input folder, or a host and a port.")


def split_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per ``word``, with its 1-based position in ``word_no``."""
    passthrough_cols = columns_except(lines, ["line"])
    exploded_df = lines.select(
        *passthrough_cols, F.posexplode(words(F.col("line"))).alias("position", "word")
    )
    return exploded_df.select(
        *passthrough_cols, (F.col("position") + 1).cast("long").alias("word_no"), "word"
    )


def word_totals(lines: DataFrame) -> DataFrame:
    return split_words(lines).groupBy("word").agg(F.count("*").alias("total"))


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the recorded lines, with its line's ``seq`` and its position."""
    return split_words(
        read_table(spark, data_dir, "socket_lines").select("seq", "line")
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    return word_totals(documents.select(F.explode(F.split("text", "\n")).alias("line")))


def count_words(
    job: Job,
    input_folder: str | None = None,
    host: str | None = None,
    port: int | None = None,
) -> KeyedTable:
    """Count the words from a socket or a directory of text files, and print the counts as they are updated."""
    return keep_word_totals(job, open_line_stream(job.spark, input_folder, host, port))


def keep_word_totals(job: Job, lines: DataFrame) -> KeyedTable:
    """Upsert word counts into a table and print the updated counts to the console."""
    table = job.table("totals", "word STRING, total BIGINT", ["word"])
    publish_aggregate(
        job, word_totals(lines), ["word"], upsert_to=[table, ConsoleSink("res")]
    )
    return table


def socket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded lines through the streaming word count and return the final counts."""
    return replay(spark, data_dir, "socket_lines", keep_word_totals).read()


def log_running_totals(job: Job, lines: OrderedStream) -> AppendLog:
    """Append a word's running count to a log for each occurrence. Lines must arrive in ``seq`` order."""
    log = job.log("totals", "seq BIGINT, word_no BIGINT, word STRING, total BIGINT")
    occurrences = split_words(lines.select("seq", "line")).withColumn("total", F.lit(1))
    emit_running_aggregates(
        job,
        occurrences,
        ["word"],
        ["seq", "word_no"],
        {"total": Accumulator.SUM},
        log,
        rising=["seq"],
    )
    return log


def word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count at each word occurrence in the recorded lines."""
    return replay(
        spark, data_dir, "socket_lines", log_running_totals, ordered=True
    ).read()


@dataclass(frozen=True)
class _WordFrequencySink:
    """Sink for the word count retract log: decrements the bucket of a word's old count and increments the new one."""

    table: KeyedTable

    def write(self, df: DataFrame, batch_id: str) -> None:
        deltas = df.select(
            "total", F.when(F.col(IS_ADD), 1).otherwise(-1).alias("words")
        )
        counts = merge_with_stored_aggregates(
            self.table, deltas, {"words": Accumulator.SUM}, batch_id
        )
        self.table.write(counts.withColumn(IS_ADD, F.col("words") > 0), batch_id)


def keep_frequency_spectrum(job: Job, lines: DataFrame) -> KeyedTable:
    """Maintain a histogram of word counts: the number of distinct words that currently have each count."""
    histogram = job.table("spectrum", "total BIGINT, words BIGINT", ["total"])
    publish_aggregate(
        job, word_totals(lines), ["word"], retract_to=[_WordFrequencySink(histogram)]
    )
    return histogram


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct words with each final count in the recorded lines."""
    return replay(spark, data_dir, "socket_lines", keep_frequency_spectrum).read()
