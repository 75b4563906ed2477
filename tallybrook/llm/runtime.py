"""Helpers for running Python functions on executors and materialising intermediate results."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.ragged import Ragged
from tallybrook.operators.lookup import LookupTable
from tallybrook.session import temporary_settings
from tallybrook.storage import HadoopDirectory, materialize, scratch_folder, shared_root

Batches = Iterable[pa.RecordBatch]

# Upstream shuffle files are no longer needed once a result is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # A package imported from an archive was already distributed with --py-files.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(
            HadoopDirectory(spark, shared_root(spark)).write(
                zip_name, buffer.getvalue()
            )
        )
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that each hold at most ``size`` values, excluding their last row."""
    starts = np.unique(offsets[:-1] // size, return_index=True)[1]
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slice_batches(
    batches: Batches, column: str = "text", size: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes in ``column`` to bound memory usage."""
    for batch in batches:
        for start, end in runs(Ragged.of_binary(batch[column]).offsets, size):
            yield batch[start:end]


@dataclass(frozen=True)
class Workspace:
    """Materialises tables in ``folder``, or under the shared storage root if they must outlive an operator."""

    folder: str | None = None

    def table(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize(df, self.folder, compression)

    def lookup(self, df: DataFrame) -> LookupTable:
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return LookupTable.materialized(df, self.folder)


RESULTS_WORKSPACE = Workspace()


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted on exit."""
    with scratch_folder(spark, label) as folder:
        yield Workspace(folder)
