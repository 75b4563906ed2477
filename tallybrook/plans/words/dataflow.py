"""A keyed running sum over a stream of lines, with user-defined functions for every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.operators.dataflow import Dataflow, python_step
from tallybrook.operators.running import Accumulator
from tallybrook.sinks.log import AppendLog
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream
from tallybrook.streaming.replay import replay
from tallybrook.streaming.running import emit_running_aggregates


def run_dataflow(job: Job, lines: OrderedStream, dataflow: Dataflow) -> AppendLog:
    """Log each item of ``dataflow`` with the running ``total`` for its key. Lines must arrive in ``seq`` order.

    The steps must be deterministic, because Spark reruns them when it recovers from a failure.
    """
    items = dataflow.items(lines)
    total_type = items.select(F.sum("amount")).schema[0].dataType
    items = items.withColumn("total", F.col("amount").cast(total_type))
    log = job.log("totals", items.schema)
    emit_running_aggregates(
        job,
        items,
        ["key"],
        ["seq", "item_no"],
        {"total": Accumulator.SUM},
        log,
        rising=["seq"],
    )
    return log


def user_function_dataflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sum of word lengths per first letter, using Python's ``casefold`` and ``split``."""
    dataflow = Dataflow(
        prepare=python_step(lambda line: line.casefold(), "string"),
        expand=python_step(lambda line: line.split(), "array<string>"),
        key=lambda word: F.left(word, F.lit(1)),
        amount=F.length,
    )
    log = replay(
        spark,
        data_dir,
        "socket_lines",
        lambda job, lines: run_dataflow(job, lines, dataflow),
        ordered=True,
    )
    return log.read()
