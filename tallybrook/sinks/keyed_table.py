"""Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import (
    Schema,
    conform_to_schema,
    empty,
    semi_join_null_safe,
    strip_constraints,
)
from tallybrook.operators.changelog import IS_ADD, as_upserts, materialize_changelog
from tallybrook.sinks.commits import Commit, CommitDirectory
from tallybrook.storage import HadoopDirectory

_VERSION, _BUCKET = "_version", "_bucket"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_MAX_SKIPPED_SNAPSHOTS = 16
_NUM_BUCKETS = 1 << 16
# A longer IN list prunes almost no row groups, so its planning cost outweighs the savings.
_MAX_LISTED_BUCKETS = 1 << 12
# Parquet prunes row groups for an IN list of any length, but prunes pages only for lists of up to ten values.
_SHORT_LIST, _MAX_SHORT_LISTS = 10, 20
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 22,
    "parquet.page.row.count.limit": 1000,
}


class KeyedTable:
    """Merge-on-read table with one row per key, stored as a snapshot plus the upsert logs of later batches.

    Each batch writes only its changes. Every ``snapshot_every`` batches, the changes are compacted into
    a new snapshot, unless that would rewrite a large table for only a few small changes.
    A batch can read the table as it was before that batch, so a replay produces the same result as
    the first attempt. This makes the table suitable for storing streaming state.

    Files are sorted by a hash bucket of the ``found_by`` columns, which default to all key columns. A lookup
    of a few keys pushes a bucket filter down to the scan, which skips all other row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.schema = strip_constraints(schema)
        self.keys = list(keys)
        self._found_by = list(found_by or keys)
        self._snapshot_every = snapshot_every
        self._file_schema = (
            strip_constraints(schema)
            .add(IS_ADD, "boolean")
            .add(_VERSION, "long")
            .add(_BUCKET, "integer")
        )
        self._folder = CommitDirectory(spark, path)
        self._own_commits: list[Commit] = []

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were prior to the batch ID ``before``.

        ``matching`` filters the rows by key before any shuffle. It holds key columns and must include ``found_by``.
        """
        commits = self._live_commits(before)
        log_df = self._read_files(commits)
        if matching is not None and commits:
            log_df = semi_join_null_safe(
                log_df.where(self._in_buckets_of(matching)), matching
            )
        merged_df = (
            materialize_changelog(log_df, self.keys, [_VERSION])
            if len(commits) > 1
            else log_df
        )
        return merged_df.select(*self.schema.names)

    def written_by(self, batch_id: str, keys: DataFrame) -> DataFrame:
        """Return the rows just upserted by ``batch_id``, reading only that batch's files where possible.

        ``keys`` is evaluated only if a snapshot has merged those rows with older ones.
        """
        last_commit = self._live_commits(before=None)[-1]
        if last_commit.batch == batch_id and (
            last_commit.kind == _CHANGES or self.is_unwritten(before=batch_id)
        ):
            return (
                self._read_files([last_commit]).where(IS_ADD).select(*self.schema.names)
            )
        return self.read(matching=keys)

    def is_unwritten(self, before: str | None = None) -> bool:
        """Return whether the table has no commits, or none prior to the batch ID ``before``. Reads no rows."""
        return not self._live_commits(before)

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Apply the changes in ``df``, at most one per key. Without an ``is_add`` column, all rows are upserts."""
        changes_df = as_upserts(df)
        commits = self._live_commits(before=batch_id)
        if not commits:
            self.replace(changes_df.where(IS_ADD), batch_id)
        elif not self._is_snapshot_due(commits):
            self._commit(changes_df, batch_id, _CHANGES)
        else:
            log_df = self._read_files(commits).unionByName(
                self._versioned(changes_df, commits[-1].number + 1)
            )
            self.replace(materialize_changelog(log_df, self.keys, [_VERSION]), batch_id)

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the table with ``df``."""
        superseded = self._live_commits(before=batch_id)
        self._commit(as_upserts(df), batch_id, _SNAPSHOT)
        # A replay of this batch still reads the superseded commits, but older ones are no longer needed.
        # Only delete commits written by this instance; directories from earlier runs are retained.
        while (
            superseded
            and self._own_commits
            and self._own_commits[0].number < superseded[0].number
        ):
            self._folder.remove(self._own_commits.pop(0).name)

    def obsolete_paths(self) -> list[str]:
        """Return commit directories from earlier runs that no read or replay needs, so the owner can expire them."""
        commits = self._folder.commits()
        required = self._live_commits(before=commits[-1].batch) if commits else []
        return [
            self._folder.path_of(commit)
            for commit in commits
            if required and commit.number < required[0].number
        ]

    def _bucket(self) -> Column:
        columns = [
            F.col(name).cast(self.schema[name].dataType) for name in self._found_by
        ]
        return F.pmod(F.xxhash64(*columns), F.lit(_NUM_BUCKETS))

    def _in_buckets_of(self, keys: DataFrame) -> Column:
        buckets = keys.select(self._bucket()).distinct().take(_MAX_LISTED_BUCKETS + 1)
        if len(buckets) > _MAX_LISTED_BUCKETS:
            return F.lit(True)
        chunks = (
            batched(buckets, _SHORT_LIST)
            if len(buckets) <= _SHORT_LIST * _MAX_SHORT_LISTS
            else [buckets]
        )
        # Build the IN lists as SQL text, which takes one Py4J call instead of one per bucket.
        predicates = [
            f"{_BUCKET} IN ({', '.join(str(bucket) for (bucket,) in chunk)})"
            for chunk in chunks
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def _is_snapshot_due(self, commits: Sequence[Commit]) -> bool:
        num_intervals, remainder = divmod(len(commits) - 1, self._snapshot_every)
        if remainder or not num_intervals:
            return False
        snapshot_size, *change_sizes = (
            HadoopDirectory(self.spark, self._folder.path_of(commit)).size()
            for commit in commits
        )
        return (
            2 * sum(change_sizes) >= snapshot_size
            or num_intervals >= _MAX_SKIPPED_SNAPSHOTS
        )

    def _commit(self, changes_df: DataFrame, batch_id: str, kind: str) -> None:
        if commit := self._folder.next_commit(batch_id, kind):
            df = self._versioned(changes_df, commit.number)
            # Many batches read a snapshot, so it is worth a shuffle to colocate each bucket in one file.
            clustered_df = (
                df.hint("rebalance", _BUCKET) if kind == _SNAPSHOT else df
            ).sortWithinPartitions(_BUCKET)
            self._folder.add(
                commit, clustered_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet
            )
            self._own_commits.append(commit)

    def _versioned(self, changes_df: DataFrame, version: int) -> DataFrame:
        return conform_to_schema(
            changes_df.withColumns({_VERSION: F.lit(version), _BUCKET: self._bucket()}),
            self._file_schema,
        )

    def _live_commits(self, before: str | None) -> list[Commit]:
        commits = self._folder.commits(before)
        snapshot_indexes = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[snapshot_indexes[-1] :] if snapshot_indexes else []

    def _read_files(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return empty(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(
            *map(self._folder.path_of, commits)
        )
