"""Console sink that prints rows as they are published."""

from __future__ import annotations

import fcntl
import sys
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallybrook.frames import columns_except
from tallybrook.operators.changelog import IS_ADD
from tallybrook.sinks.log import AppendLog

CONSOLE_CONF_KEY = "spark.tallybrook.console"
TRANSCRIPT_SCHEMA = "line STRING"


@dataclass(frozen=True)
class ConsoleSink:
    """Sink that prints ``label> (a,b)`` for each row, or ``label> (true,(a,b))`` for each changelog row.

    By default, each task prints its rows to its executor's stderr, which is the terminal in local mode. Set
    ``spark.tallybrook.console`` to ``driver`` to stream all rows in order to the driver's stdout, or to ``off``
    to disable printing. A replayed batch is printed again, but is written to ``transcript`` only once.
    """

    label: str = ""
    transcript: AppendLog | None = None

    def write(self, df: DataFrame, batch_id: str) -> None:
        values = [
            F.coalesce(F.col(name).cast("string"), F.lit("null"))
            for name in columns_except(df, [IS_ADD])
        ]
        text = F.format_string("(%s)", F.concat_ws(",", *values))
        if IS_ADD in df.columns:
            text = F.format_string("(%s,%s)", IS_ADD, text)
        lines_df = df.select(
            F.concat(F.lit(f"{self.label}> " if self.label else ""), text).alias("line")
        )
        if self.transcript:
            self.transcript.write(lines_df, batch_id)
        match df.sparkSession.conf.get(CONSOLE_CONF_KEY, "tasks"):
            case "tasks":
                _print_on_executors(lines_df)
            case "driver":
                for (line,) in lines_df.toLocalIterator():
                    print(line, flush=True)
            case mode if mode != "off":
                raise ValueError(
                    f"{CONSOLE_CONF_KEY} must be tasks, driver or off, not {mode!r}."
                )


def _print_on_executors(lines_df: DataFrame) -> None:
    # Nested functions are pickled by value, so executors do not need this library installed.
    def set_stdout_lock(operation: int) -> None:
        with suppress(OSError):
            fcntl.lockf(sys.stdout, operation)

    def print_partition(partition: Iterable[Row]) -> None:
        for chunk in batched(partition, 1000):
            # Tasks on the same executor share one pipe, so lock it to prevent interleaved output.
            set_stdout_lock(fcntl.LOCK_EX)
            with open(sys.stdout.fileno(), "wb", closefd=False) as output:
                output.write("".join(f"{line}\n" for (line,) in chunk).encode())
            set_stdout_lock(fcntl.LOCK_UN)

    lines_df.foreachPartition(print_partition)
