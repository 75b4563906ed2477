"""Idempotent micro-batch sinks: writing the same batch twice has the same effect as writing it once."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. ``batch_id`` identifies it and is stable across replays."""
