"""Streaming job that manages its queries and the directory it resumes from."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybrook.frames import Schema, cached
from tallybrook.operators.faults import filter_faulty, filter_valid
from tallybrook.session import (
    JIT_FRIENDLY_CODEGEN_CONF,
    is_local_mode,
    temporary_settings,
)
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog, ParquetTable
from tallybrook.storage import HadoopDirectory, new_scratch_path

BatchHandler = Callable[[DataFrame, str], None]

# Defaults for a job's queries. Values set on the session take precedence.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **JIT_FRIENDLY_CODEGEN_CONF,
}
# On a mounted file system, Hadoop's default rename spawns several subprocesses per checkpoint file.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_MIN_ROWS_PER_TASK = 10_000


class UpdatingResultError(ValueError):
    """Raised when an updating result is written to an append-only sink."""


class Job:
    """Context manager for streaming queries. Exiting ``with Job(spark, folder) as job:`` waits for them to finish.

    ``folder`` holds checkpoints, state, quarantined rows and output tables. A job started with the
    same ``folder`` resumes where the previous run stopped. If omitted, a new directory is used under
    ``spark.checkpoint.dir``. Queries process the available input and terminate, unless ``every`` sets
    a processing-time trigger interval such as ``"10 seconds"``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, every: str | None = None
    ):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "job")).rstrip("/")
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def __enter__(self) -> Job:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            self.stop()

    @property
    def keeps_going(self) -> bool:
        """Whether queries run on a processing-time trigger instead of terminating once they have caught up."""
        return "processingTime" in self._trigger

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        pending = list(self.queries)
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def log(self, name: str, schema: Schema) -> AppendLog:
        return AppendLog(self.spark, self.path(name), schema)

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, found_by)

    def state(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a keyed table for the job's internal state."""
        return self.table(f"state/{name}", schema, keys, found_by)

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        cache: bool = True,
    ) -> None:
        """Call ``handler(df, batch_id)`` for each micro-batch of ``stream_df``.

        ``batch_id`` is unique per checkpoint and micro-batch, so sinks can detect a replay without mistaking
        a new job's first batch for one. By default, the micro-batch is materialized in the cache first. A handler
        that reads it once can disable ``cache``, but on a stateful stream it must then consume every row, even
        during a replay.
        """
        query_id: Future[str] = Future()
        # Spark disables AQE for stateful streams, but the handler runs ordinary batch queries.
        handler_conf = {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)}

        def process_batch(micro_batch: DataFrame, epoch_id: int) -> None:
            with (
                (
                    computed(micro_batch) if cache else nullcontext(micro_batch)
                ) as batch_df,
                temporary_settings(batch_df.sparkSession, handler_conf),
            ):
                handler(batch_df, f"{query_id.result()}-{epoch_id}")

        query_id.set_result(
            self._start(
                name, stream_df.writeStream.foreachBatch(process_batch), mode
            ).id
        )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Append ``stream_df`` to the Parquet directory ``name`` with exactly-once semantics."""
        output = ParquetTable(self.spark, self.path(name), stream_df.schema)
        writer = stream_df.writeStream.format("parquet").option("path", output.path)
        self._start(
            name,
            writer.partitionBy(*partition_by) if partition_by else writer,
            "append",
        )
        return output

    def screen(self, flagged_df: DataFrame, name: str = "quarantine") -> DataFrame:
        """Return the stream's rows with no ``fault``, and start a second query that quarantines the rest in ``name``.

        Use this for streams that feed Spark's stateful operators. Otherwise, :meth:`screening` avoids the second read.
        """
        self.append(name, filter_faulty(flagged_df))
        return filter_valid(flagged_df)

    def screening(
        self, handler: BatchHandler, name: str = "quarantine"
    ) -> BatchHandler:
        """Wrap ``handler`` to parse each batch once, quarantine rows with a ``fault`` in ``name`` and pass on the rest."""

        def process_with_quarantine(flagged_df: DataFrame, batch_id: str) -> None:
            with cached(flagged_df) as cached_df:
                self.log(name, cached_df.schema).write(
                    filter_faulty(cached_df), batch_id
                )
                handler(filter_valid(cached_df), batch_id)

        return process_with_quarantine

    def _start(self, name: str, writer: DataStreamWriter, mode: str) -> StreamingQuery:
        writer = writer.outputMode(mode).trigger(**self._trigger)
        try:
            # A query copies the session config on start, so the settings can be restored right afterwards.
            with temporary_settings(self.spark, self._unset_defaults(mode)):
                query = writer.option(
                    "checkpointLocation", self.path(f"checkpoints/{name}")
                ).start()
        except AnalysisException as error:
            if mode == "append" and (error.getCondition() or "").startswith(
                "STREAMING_OUTPUT_MODE"
            ):
                raise UpdatingResultError(
                    f"{name} can only be appended to, but the result updates rows."
                ) from error
            raise
        self.queries.append(query)
        return query

    def _unset_defaults(self, mode: str) -> dict[str, str]:
        # The checkpoint permanently fixes the number of state partitions, and they are never coalesced.
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = num_cores if is_local_mode(self.spark) else max(num_cores, 200)
        defaults = {
            **_STREAMING_DEFAULTS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        if mode != "append":
            # No-data micro-batches can only emit rows in append mode.
            defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        if HadoopDirectory(self.spark, self.folder).is_mounted():
            defaults.update(_MOUNTED_FS_DEFAULTS)
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


@contextmanager
def computed(micro_batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize the batch. Small batches are coalesced to avoid a tiny file per state partition."""
    with cached(micro_batch) as cached_df:
        yield cached_df.coalesce(cached_df.count() // _MIN_ROWS_PER_TASK + 1)
