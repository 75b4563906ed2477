"""Replay a recorded table through a streaming job from start to finish."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources.archive import restore_lines
from tallybrook.sources.tables import read_table_repartitioned, stream_table
from tallybrook.storage import scratch_folder
from tallybrook.streaming.job import Job

Output = TypeVar("Output")


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Callable[[Job, DataFrame], Output],
    ordered: bool = False,
) -> Output:
    """Stream ``table`` through ``start_job(job, stream_df)`` and return its result once the job has finished.

    Set ``ordered`` for jobs that require an :data:`~tallybrook.streaming.order.OrderedStream`.
    """
    with Job(spark) as job:
        return start_job(job, stream_table(spark, data_dir, table, limited=not ordered))


def replay_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Callable[[Job, str], Output],
) -> Output:
    """Restore the text files archived in ``table`` and run ``start_job(job, input_dir)`` over them to completion."""
    with scratch_folder(spark, table) as scratch_dir:
        input_dir = restore_lines(
            read_table_repartitioned(spark, data_dir, table), scratch_dir
        )
        with Job(spark) as job:
            return start_job(job, input_dir)
