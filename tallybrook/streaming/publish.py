"""Publish a streaming result to multiple sinks while reading the input only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallybrook.frames import cached
from tallybrook.operators.changelog import diff_as_retract_log, diff_as_upsert_log
from tallybrook.operators.running import Accumulators, totals
from tallybrook.sinks import Sink
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.streaming.job import Job, computed


def publish_appends(
    job: Job, rows: DataFrame, sinks: Sequence[Sink], name: str = "result"
) -> None:
    """Write an append-only stream to every sink. An updating result is rejected."""
    job.each_batch(name, rows, partial(_write_to_sinks, sinks))


def publish_aggregate(
    job: Job,
    result_df: DataFrame,
    keys: Sequence[str],
    upsert_to: Sequence[Sink] = (),
    retract_to: Sequence[Sink] = (),
    name: str = "result",
    emit_deletes: bool = False,
) -> KeyedTable:
    """Publish a streaming aggregate, with one row per key, as upserts and as a retract log.

    Spark emits the new row for each key updated in a micro-batch, but not the previous row. To build
    the retract log, published rows are stored in a state table, which is returned. Keys whose row is
    unchanged produce no retract log entries. If the job stops after writing to only some sinks, the
    batch is replayed to all of them.

    Set ``emit_deletes`` for results that filter or limit the aggregate. Each batch then diffs the
    complete result against the published rows and deletes those that are no longer present.
    """
    state_table = job.state(name, result_df.schema, keys)

    def process_batch(rows: DataFrame, batch: str) -> None:
        if not retract_to and not emit_deletes:
            _write_to_sinks(upsert_to, rows, batch)
            return
        previous_df = state_table.read(
            before=batch, matching=None if emit_deletes else rows.select(*keys)
        )
        upserts_df = (
            diff_as_upsert_log(previous_df, rows, keys) if emit_deletes else rows
        )
        _write_to_sinks(upsert_to, upserts_df, batch)
        with cached(diff_as_retract_log(previous_df, rows, keys)) as changes_df:
            _write_to_sinks(retract_to, changes_df, batch)
        state_table.write(upserts_df, batch)

    job.each_batch(
        name, result_df, process_batch, "complete" if emit_deletes else "update"
    )
    return state_table


def publish_totals(
    job: Job,
    flagged_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    accumulators: Accumulators,
    upsert_to: Sequence[Sink] = (),
    retract_to: Sequence[Sink] = (),
    name: str = "result",
) -> None:
    """Publish sums and maxima like :func:`publish_aggregate`, parsing a stream with a ``fault`` column only once.

    Each batch quarantines its invalid rows, applies ``aggregate`` to the rest and merges the result into the
    published rows. Columns not in ``accumulators`` form the key.
    """
    schema = aggregate(flagged_df).schema
    keys = [column for column in schema.names if column not in accumulators]
    state_table = job.state(name, schema, keys)

    def process_batch(rows: DataFrame, batch: str) -> None:
        with computed(aggregate(rows)) as increments_df:
            previous_df = state_table.read(
                before=batch, matching=increments_df.select(*keys)
            )
            with cached(
                totals(increments_df.unionByName(previous_df), keys, accumulators)
            ) as updated_df:
                _write_to_sinks(upsert_to, updated_df, batch)
                _write_to_sinks(
                    retract_to,
                    diff_as_retract_log(previous_df, updated_df, keys),
                    batch,
                )
                state_table.write(updated_df, batch)

    job.each_batch(name, flagged_df, job.screening(process_batch), cache=False)


def _write_to_sinks(sinks: Sequence[Sink], rows: DataFrame, batch: str) -> None:
    for sink in sinks:
        sink.write(rows, batch)
