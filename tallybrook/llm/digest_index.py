"""Incremental exact deduplication against all previously ingested documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.documents import filter_kept_documents, with_document_key
from tallybrook.llm.runtime import RESULTS_WORKSPACE, workspace
from tallybrook.session import get_shuffle_partitions, temporary_settings
from tallybrook.storage import HadoopDirectory

_BUCKET_DIR_PREFIX = "buckets-"
_ENTRY_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"
# Without this setting, Spark re-sorts a bucket even when it consists of a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class DigestIndex:
    """Index of the SHA-256 digests of all ingested texts, stored as Parquet files bucketed and sorted by digest.

    Each new batch is shuffled into the same buckets and sort-merge joined, so the index itself is never shuffled.
    ``num_buckets`` applies only to a new index and defaults to the number of shuffle partitions; use :meth:`compacted`
    to change it later. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int | None = None):
        self.spark = spark
        existing_bucket_counts = [
            int(name.removeprefix(_BUCKET_DIR_PREFIX))
            for name in HadoopDirectory(spark, path).names()
            if name.startswith(_BUCKET_DIR_PREFIX)
        ]
        self.buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else num_buckets or get_shuffle_partitions(spark)
        )
        self._folder = HadoopDirectory(
            spark, f"{path}/{_BUCKET_DIR_PREFIX}{self.buckets}"
        )
        self._folder.create()

    def admit(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the new texts in ``docs`` to the index and return a deduplication decision for every row.

        Returns ``doc_id``, ``keep_id`` (the canonical document for the text), ``group_size`` (the number of rows in
        this batch with that text), ``kept`` and ``text_sha256``. Texts indexed by an earlier batch are not kept again.
        For a new text, exactly one row is kept: the one with the largest id, even if that row is duplicated. Texts are
        compared without normalization, a null text is treated as empty, and a null id sorts first.

        The operation is idempotent: retrying with the same ``batch`` name, e.g. after a failure, gives the same result.
        """
        return self._admit(docs, batch).select(
            "document.doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index ``docs`` and return the rows that :meth:`admit` keeps, with all their columns."""
        return filter_kept_documents(docs, self._admit(docs, batch))

    def compacted(self, path: str, num_buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy of the index to the new directory ``path``, with one sorted file per bucket.

        Every batch adds a file to each bucket, and the join must re-sort the index unless each bucket has only one.
        """
        if HadoopDirectory(self.spark, path).names():
            raise FileExistsError(f"{path} is not empty.")
        new_index = DigestIndex(self.spark, path, num_buckets or self.buckets)
        with new_index.as_table() as table_name:
            new_index._append(
                self.spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder.path),
                table_name,
            )
        return new_index

    def _append(self, entries_df: DataFrame, table_name: str) -> None:
        entries_df.repartition(self.buckets, "digest").write.insertInto(table_name)

    def _admit(self, docs: DataFrame, batch: str) -> DataFrame:
        digest = F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256)).alias("digest")
        digests_df = RESULTS_WORKSPACE.table(
            with_document_key(docs).select(
                "document", digest, F.monotonically_increasing_id().alias("row_no")
            )
        )
        last_row = F.max(F.struct("document.doc_id", "row_no")).alias("last")
        with workspace(self.spark, "digests") as scratch, self.as_table() as table_name:
            # Materialize, or the optimizer may push the join below the aggregation and send a hot key to one task.
            groups_df = scratch.table(
                digests_df.groupBy("digest").agg(
                    last_row, F.count("*").alias("group_size")
                )
            )
            new_groups_df = groups_df.join(
                self.spark.table(table_name).hint("merge"), "digest", "left_anti"
            )
            self._append(
                new_groups_df.select("digest", "last.doc_id", F.lit(batch)), table_name
            )
            canonical_lookup = RESULTS_WORKSPACE.lookup(
                groups_df.join(self.spark.table(table_name).hint("merge"), "digest")
            )
        is_kept = (F.col("batch") == batch) & (F.col("row_no") == F.col("last.row_no"))
        return canonical_lookup.join(digests_df, ["digest"]).withColumn("kept", is_kept)

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name, since bucketing requires a catalog table."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'
        """)
        try:
            with temporary_settings(self.spark, _SORTED_BUCKET_SCAN_CONF):
                yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
