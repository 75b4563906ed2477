"""Retract log that emits one update per key and period instead of one per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallybrook.frames import cached, strip_constraints
from tallybrook.operators.changelog import IS_ADD, retract_steps
from tallybrook.operators.running import Accumulators, totals
from tallybrook.streaming.job import Job
from tallybrook.streaming.running import RunningState


class PeriodicChangelog:
    """Emits each key's change for a period once a later period starts, so output is independent of batch boundaries.

    The job fails if a row's key has already been emitted for the same or a later period. Subtotals for
    the latest period are buffered in a state table until the period ends or :meth:`close` is called.
    """

    def __init__(
        self,
        job: Job,
        stream_df: DataFrame,
        keys: Sequence[str],
        period_col: str,
        folds: Accumulators,
        name: str = "changes",
    ):
        self._job = job
        self._stream = stream_df
        self._name = name
        self._period, self._folds = period_col, folds
        self._groups = [*keys, period_col]
        subtotals_df = totals(stream_df, self._groups, folds)
        fields = strip_constraints(subtotals_df.schema).fields
        fields.insert(len(self._groups), StructField(IS_ADD, BooleanType()))
        self._log = job.log(name, StructType(fields))
        self._logged = RunningState(
            job,
            f"{name}_logged",
            subtotals_df,
            keys,
            [period_col],
            folds,
            rising=[period_col],
        )
        self._waiting = job.state(f"{name}_waiting", subtotals_df.schema, self._groups)

    def start(self) -> PeriodicChangelog:
        self._job.each_batch(self._name, self._stream, self._step, cache=False)
        return self

    def close(self) -> None:
        """Flush the latest period. Call only after the input has ended permanently and the job has stopped."""
        batch_id = "end-of-input"
        pending_df = self._waiting.read(before=batch_id)
        self._emit(pending_df, batch_id)
        self._waiting.replace(pending_df.limit(0), batch_id)

    def read(self) -> DataFrame:
        return self._log.read()

    def _step(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            totals(
                batch_df.unionByName(self._waiting.read(before=batch_id)),
                self._groups,
                self._folds,
            )
        ) as subtotals_df:
            is_closed = (
                F.col(self._period) < subtotals_df.agg(F.max(self._period)).scalar()
            )
            self._emit(subtotals_df.where(is_closed), batch_id)
            self._waiting.replace(subtotals_df.where(~is_closed), batch_id)

    def _emit(self, subtotals_df: DataFrame, batch_id: str) -> None:
        self._log.write(
            retract_steps(self._logged.advance(subtotals_df, batch_id)), batch_id
        )
