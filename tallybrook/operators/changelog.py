"""Conversions between tables and changelogs.

Both changelog formats have a boolean ``is_add`` column:

* In a **retract log**, true adds a row and false retracts that exact row. An update is a
  retraction followed by an add.
* In an **upsert log**, true upserts the row for a key and false deletes it, regardless of its values.

All comparisons are null-safe and treat NaN as equal to NaN. Null is a valid key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.frames import columns_except
from tallybrook.operators.running import PREVIOUS, Accumulator, running

IS_ADD = "is_add"


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark plain rows as upserts. An existing upsert log is returned unchanged."""
    return df if IS_ADD in df.columns else df.withColumn(IS_ADD, F.lit(True))


def changed_steps(steps: DataFrame) -> DataFrame:
    """Filter the output of :func:`running` to each key's first row and the rows that change its aggregates."""
    return steps.where(~F.col(PREVIOUS).eqNullSafe(_aggregate_struct(steps))).drop(
        PREVIOUS
    )


def retract_steps(steps: DataFrame) -> DataFrame:
    """Convert the output of :func:`running` to a retract log, skipping rows that leave the aggregates unchanged."""
    agg_cols = steps.schema[PREVIOUS].dataType.names
    return emit_retract_changes(
        steps,
        columns_except(steps, [PREVIOUS, *agg_cols]),
        F.col(PREVIOUS),
        _aggregate_struct(steps),
    )


def emit_retract_changes(
    df: DataFrame, passthrough_cols: Sequence[str], before: Column, after: Column
) -> DataFrame:
    """Retract ``before`` and then add ``after`` wherever the two structs differ. A null struct emits no row."""
    change_pair = F.array(
        F.struct(F.lit(False).alias(IS_ADD), before.alias("_row")),
        F.struct(F.lit(True).alias(IS_ADD), after.alias("_row")),
    )
    changes = df.where(~before.eqNullSafe(after)).select(
        *passthrough_cols, F.inline(change_pair)
    )
    return changes.where(F.col("_row").isNotNull()).select(
        *passthrough_cols, IS_ADD, "_row.*"
    )


def diff_as_retract_log(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the retract log that transforms the keyed table ``old_df`` into ``new_df``."""
    return emit_retract_changes(
        _join_snapshots(old_df, new_df, keys), [], F.col("_old"), F.col("_new")
    )


def diff_as_upsert_log(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that transform the keyed table ``old_df`` into ``new_df``."""
    changed = _join_snapshots(old_df, new_df, keys).where(
        ~F.col("_old").eqNullSafe(F.col("_new"))
    )
    latest = changed.select(
        F.coalesce("_new", "_old").alias("_row"),
        F.col("_new").isNotNull().alias(IS_ADD),
    )
    return latest.select("_row.*", IS_ADD)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``. Tied rows must be exact duplicates.

    This uses an aggregation, so hot keys are reduced before the shuffle and streaming input is supported.
    """
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    return df.groupBy(*keys).agg(
        *[F.max_by(name, sort_key).alias(name) for name in columns_except(df, keys)]
    )


def materialize_changelog(
    changelog: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Build the current table from a retract or upsert log, keeping the keys whose latest change is an add."""
    return latest_per_key(changelog, keys, order_cols).where(IS_ADD).drop(IS_ADD)


def net_retract_log(changelog: DataFrame) -> DataFrame:
    """Return each row of a retract log once per add that was not retracted. No ordering is required."""
    net_count = F.sum(F.when(F.col(IS_ADD), 1).otherwise(-1))
    remaining = (
        changelog.groupBy(*columns_except(changelog, [IS_ADD]))
        .agg(net_count.alias("_copies"))
        .where("_copies > 0")
    )
    return remaining.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    ).drop("_copies")


def retracts_to_upserts(
    changelog: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Compact a retract log, ordered by the unique integer column ``seq_col``, into an upsert log.

    A retraction is dropped if the key's next change is an add. Otherwise it becomes a delete with null values.
    """
    # The bitwise complement reverses integer order without the risk of overflow.
    reversed_log = changelog.withColumn("_countdown", F.bitwise_not(seq_col))
    steps = running(reversed_log, keys, ["_countdown"], {IS_ADD: Accumulator.LAST})
    next_is_add = F.col(PREVIOUS)[IS_ADD].eqNullSafe(True)
    values = [
        F.when(F.col(IS_ADD), F.col(name)).alias(name)
        for name in columns_except(changelog, [*keys, seq_col, IS_ADD])
    ]
    return steps.where(F.col(IS_ADD) | ~next_is_add).select(
        seq_col, IS_ADD, *keys, *values
    )


def validate_retract_log(
    changelog: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Return the changes that violate the rule that adds and matching retractions alternate for each key.

    The result has ``seq_col``, the keys, ``previous_<seq_col>`` and a ``fault`` of ``double_add``,
    ``nothing_to_withdraw`` or ``wrong_values``.
    """
    changes = changelog.withColumn(
        "_change", F.struct(*columns_except(changelog, keys))
    )
    steps = running(changes, keys, [seq_col], {"_change": Accumulator.LAST})
    previous = F.col(PREVIOUS)["_change"]
    follows_add = previous[IS_ADD].eqNullSafe(True)
    values_match = F.lit(True)
    for name in columns_except(changelog, [*keys, seq_col, IS_ADD]):
        values_match &= previous[name].eqNullSafe(F.col(name))
    fault = (
        F.when(F.col(IS_ADD), F.when(follows_add, "double_add"))
        .when(~follows_add, "nothing_to_withdraw")
        .when(~values_match, "wrong_values")
    )
    report = steps.select(
        seq_col,
        *keys,
        previous[seq_col].alias(f"previous_{seq_col}"),
        fault.alias("fault"),
    )
    return report.where(F.col("fault").isNotNull())


def _aggregate_struct(steps: DataFrame) -> Column:
    return F.struct(*steps.schema[PREVIOUS].dataType.names)


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_key = F.struct(*keys).alias("_key")
    row = F.struct(*new_df.columns)
    return new_df.select(join_key, row.alias("_new")).join(
        old_df.select(join_key, row.alias("_old")), "_key", "full"
    )
