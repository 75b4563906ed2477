"""Capture output printed by Spark tasks. The test session redirects executor stderr to a log file."""

from __future__ import annotations

import time
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class ExecutorOutput:
    def __init__(self, spark: SparkSession, log: Path):
        self._spark, self._log = spark, log
        self._start = len(self._whole())

    def lines(self, label: str) -> list[str]:
        """Return the lines prefixed with `label` that were logged since this instance was created."""
        return [
            line
            for line in self._whole()[self._start :].split("\n")
            if line.startswith(f"{label}> ")
        ]

    def _whole(self) -> str:
        # Output reaches the log in order, but shortly after its task ends. Print a marker and poll
        # for it to make sure all earlier output has been written.
        marker = uuid.uuid4().hex
        deadline = time.monotonic() + 60
        self._spark.range(1, numPartitions=1).foreach(
            lambda _: print(marker, flush=True)
        )
        while f"{marker}\n" not in (
            text := self._log.read_bytes().decode(errors="replace")
        ):
            assert time.monotonic() < deadline
            time.sleep(0.02)
        return text
