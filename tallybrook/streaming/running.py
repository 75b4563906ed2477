"""Per-key running aggregates, persisted across micro-batches in a state table.

``applyInPandasWithState`` would send all of a hot key's rows to one Python task. Here each batch is a
regular query seeded with the stored aggregates, so it stays in the JVM and splits hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.frames import cached
from tallybrook.operators.running import Accumulators, running, totals
from tallybrook.sinks import Sink
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.streaming.job import Job
from tallybrook.streaming.order import OrderedStream, raise_out_of_order_error

# The order in which a task reads its rows. Deterministic across retries, provided there is no upstream shuffle.
READ_ORDER_COLUMN = "_as_read"

_PLACE, _REACHED = "_place", "_reached"


def merge_with_stored_aggregates(
    table: KeyedTable, df: DataFrame, folds: Accumulators, batch: str
) -> DataFrame:
    """Aggregate ``df`` by key and merge in the sums and maxima stored for those keys before ``batch``."""
    increments_df = totals(df, table.keys, folds)
    stored_df = table.read(before=batch, matching=increments_df.select(*table.keys))
    return totals(increments_df.unionByName(stored_df), table.keys, folds)


class RunningState:
    """Per-key running aggregates and a high-water mark on the ``rising`` columns, which later batches must exceed."""

    def __init__(
        self,
        job: Job,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        folds: Accumulators,
        rising: Sequence[str],
    ):
        self._keys = keys
        self._order = order_by
        self._folds = folds
        self._place = (
            F.struct(*rising)
            if len(rising) > 1
            else F.col(*rising) if rising else F.lit(None).cast("long")
        )
        self._table = job.state(
            name, self._closing(df, F.max(self._place)).schema, keys
        )

    def advance(self, df: DataFrame, batch: str) -> DataFrame:
        """Apply :func:`running` to one micro-batch, starting from the stored state, and write the updated state."""
        state_df = self._table.read(
            before=batch, matching=df.select(*self._keys).distinct()
        )
        combined_df = df.withColumn(_PLACE, self._place).unionByName(
            state_df, allowMissingColumns=True
        )
        batch_min = F.min(_PLACE)
        previous_max = F.max(_REACHED)
        high_water_mark = F.when(
            batch_min <= previous_max, raise_out_of_order_error(batch_min, previous_max)
        ).otherwise(F.max(_PLACE))
        self._table.write(self._closing(combined_df, high_water_mark), batch)
        return running(df, self._keys, self._order, self._folds, state_df)

    def _closing(self, df: DataFrame, high_water_mark: Column) -> DataFrame:
        aggregates = [
            accumulator.total(name, self._order).alias(name)
            for name, accumulator in self._folds.items()
        ]
        return df.groupBy(*self._keys).agg(*aggregates, high_water_mark.alias(_REACHED))


def emit_running_aggregates(
    job: Job,
    stream: OrderedStream,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Accumulators,
    sink: Sink,
    select_output: Callable[[DataFrame], DataFrame] = lambda df: df,
    name: str = "running",
    rising: Sequence[str] | None = None,
    screen: bool = False,
) -> None:
    """Apply :func:`running` to a stream and append ``select_output`` of each batch's result to ``sink``.

    Rows may arrive in any order within a micro-batch. The job fails unless each key's ``rising`` columns (by default
    all of ``order_by``) strictly increase from batch to batch. If ``rising`` is empty, batches are applied in arrival
    order; for sources without sequence numbers, ``order_by`` may then end in ``READ_ORDER_COLUMN``.
    """
    state = RunningState(
        job,
        name,
        _with_read_order(stream),
        keys,
        order_by,
        folds,
        order_by if rising is None else rising,
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(
            _with_read_order(batch_df) if READ_ORDER_COLUMN in order_by else batch_df
        ) as cached_df:
            sink.write(select_output(state.advance(cached_df, batch)), batch)

    job.each_batch(
        name,
        stream,
        job.screening(process_batch) if screen else process_batch,
        cache=False,
    )


def _with_read_order(df: DataFrame) -> DataFrame:
    return df.withColumn(READ_ORDER_COLUMN, F.monotonically_increasing_id())
