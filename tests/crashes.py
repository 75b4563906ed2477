"""Fault injection for streaming jobs: crash them at critical points and restart them from their checkpoints."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tallybrook.sinks.commits import CommitDirectory
from tallybrook.streaming.job import Job

_CRASH_MESSAGE = "crash injected by the test"


def crash_and_restart_jobs(monkeypatch: pytest.MonkeyPatch) -> set[tuple[str, str]]:
    """Fail every query's second micro-batch twice: after its first write, then after its last.

    In the first micro-batch, the cache is cleared after every write instead, to simulate
    executor loss. Returns the set in which the injected crashes are recorded.
    """
    injected_crashes = set()
    original_add = CommitDirectory.add
    original_each_batch = Job.each_batch
    original_start = Job._start
    original_wait = Job.wait

    def crash_once(batch: str, crash_point: str) -> None:
        if batch.endswith("-1") and (batch, crash_point) not in injected_crashes:
            injected_crashes.add((batch, crash_point))
            raise RuntimeError(_CRASH_MESSAGE)

    def add_then_crash(commit_dir, commit, write):
        original_add(commit_dir, commit, write)
        if commit.batch.endswith("-0"):
            commit_dir.spark.catalog.clearCache()
        crash_once(commit.batch, "after the first write")

    def each_batch_then_crash(job, name, stream, process_batch, *args, **kwargs):
        def process_then_crash(batch_df, batch):
            process_batch(batch_df, batch)
            crash_once(batch, "after the last write")

        original_each_batch(job, name, stream, process_then_crash, *args, **kwargs)

    def start_restartable_query(job, *args):
        query = original_start(job, *args)
        query.restart = lambda: job._start(*args)
        return query

    def wait_and_restart(job):
        while True:
            try:
                return original_wait(job)
            except StreamingQueryException as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
            for query in [
                query
                for query in job.queries
                if _CRASH_MESSAGE in str(query.exception())
            ]:
                query.stop()
                job.queries.remove(query)
                query.restart()

    monkeypatch.setattr(CommitDirectory, "add", add_then_crash)
    monkeypatch.setattr(Job, "each_batch", each_batch_then_crash)
    monkeypatch.setattr(Job, "_start", start_restartable_query)
    monkeypatch.setattr(Job, "wait", wait_and_restart)
    return injected_crashes
