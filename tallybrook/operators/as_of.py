"""As-of join: match each row to the version of its key that was valid at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.frames import columns_except
from tallybrook.operators.running import Accumulator, running


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with the key's latest row in ``versions`` at or before the row's time, or null.

    Both sides must have ``time_col`` and ``tiebreak_cols``, which are non-null and order equal times. The sides are
    unioned into one sequence per key, which avoids a many-to-many join and lets a hot key be split by time.
    """
    order_cols = [time_col, *tiebreak_cols]
    version = F.struct(*order_cols, *columns_except(versions, [*keys, *order_cols]))
    events = versions.select(
        *keys, *order_cols, F.lit(0).alias("_side"), version.alias("version")
    )
    events = events.unionByName(
        df.withColumn("_side", F.lit(1)), allowMissingColumns=True
    )
    merged = running(
        events, keys, [time_col, "_side", *tiebreak_cols], {"version": Accumulator.MAX}
    )
    return merged.where("_side = 1").select(*df.columns, "version")
