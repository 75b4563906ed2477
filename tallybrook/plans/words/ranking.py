"""The most frequent words in a stream: exact daily top-N, and approximate heavy hitters with bounded state."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import cached
from tallybrook.operators.frequent import merge_counters
from tallybrook.plans.words.counting import split_words
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.streaming.job import Job
from tallybrook.streaming.ranking import maintain_top_n
from tallybrook.streaming.replay import replay


def rank_daily_words(job: Job, lines: DataFrame, places: int = 10) -> KeyedTable:
    """Maintain the top ``places`` words for each arrival day, including arbitrarily late lines."""
    arrival_day = F.col("arrived_at").cast("date").alias("arrival_day")
    daily_counts = (
        _split_non_empty_words(lines)
        .groupBy(arrival_day, "word")
        .agg(F.count("*").alias("total"))
    )
    return maintain_top_n(job, daily_counts, "arrival_day", "word", "total", places)


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most frequent words in the recorded lines."""
    ranking = replay(spark, data_dir, "socket_lines", rank_daily_words)
    return ranking.read().select("arrival_day", "place", "word", "total")


@dataclass(frozen=True)
class FrequentWordsSketch:
    """Counters from :func:`track_frequent_words`, read as the words with an estimated share of at least ``threshold``."""

    counters: KeyedTable
    threshold: float

    def read(self) -> DataFrame:
        frequent_df = self.counters.read().where(
            F.col("estimate") >= self.threshold * F.col("seen")
        )
        return frequent_df.withColumnRenamed("seen", "all_words")


def track_frequent_words(
    job: Job, lines: DataFrame, share: float = 0.002, error: float = 0.0005
) -> FrequentWordsSketch:
    """Find every word that makes up at least ``share`` of all words, with about ``1 / error`` counters as state.

    Estimates never overcount, and undercount by at most ``error`` times the total number of words.
    """
    if not 0 < error < share:
        raise ValueError("The error must lie between 0 and the share.")
    counters = job.table(
        "counters", "word STRING, estimate BIGINT, seen BIGINT", ["word"]
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            _split_non_empty_words(batch_df)
            .groupBy("word")
            .agg(F.count("*").alias("estimate"))
        ) as batch_counts:
            counters.replace(
                merge_counters(
                    counters.read(before=batch_id),
                    batch_counts,
                    "word",
                    math.ceil(1 / error),
                ),
                batch_id,
            )

    job.each_batch("counters", lines.select("line"), process_batch, cache=False)
    return FrequentWordsSketch(counters, share - error)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up about 0.2% or more of the words in the recorded lines, with estimated counts."""
    return replay(spark, data_dir, "socket_lines", track_frequent_words).read()


def _split_non_empty_words(lines: DataFrame) -> DataFrame:
    return split_words(lines).where(F.col("word") != "")
