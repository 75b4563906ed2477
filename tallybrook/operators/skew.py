"""Detect hot keys, which have too many rows for a single task.

Detection uses a fixed-size sample. The sample only affects partitioning; every row is processed,
and results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybrook.session import get_shuffle_partitions

MIN_SLICE_ROWS_CONF = "spark.tallybrook.minSliceRows"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_HASH, _CUT_COUNT = "_key_hash", "_cut_count"


def get_slice_count(spark: SparkSession) -> int:
    """Return how many slices a dataset needs for hash partitioning to fill the shuffle partitions evenly."""
    return _SLICES_PER_PARTITION * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than fit in one slice, and their range boundaries on ``order``.

    ``cuts`` has one row per hot key, with its hash and a sorted boundary array for each ordering column.
    It holds at most roughly :func:`get_slice_count` boundaries, regardless of data size or key size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: pa.Table
    schema: StructType

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> HotKeys | None:
        """Count and sample ``df`` to detect hot keys. Return None if there are none."""
        spark = df.sparkSession
        row_count = df.count()
        rows_per_slice = max(
            row_count // get_slice_count(spark),
            int(spark.conf.get(MIN_SLICE_ROWS_CONF, "20000")),
        )
        if row_count <= rows_per_slice:
            return None
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        row_number = F.row_number().over(
            Window.partitionBy(_HASH).orderBy(_HASH, *order_by)
        )
        sorted_boundaries = F.sort_array(F.collect_list(F.struct(*order_by)))
        boundaries_df = (
            df.select(*keys, *order_by)
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .select(F.xxhash64(*keys).alias(_HASH), *order_by)
            .withColumn("_ends_slice", row_number % samples_per_slice == 0)
            .where("_ends_slice")
            .groupBy(_HASH)
            .agg(
                F.count("*").alias(_CUT_COUNT),
                *[
                    sorted_boundaries[name].alias(_boundaries_column_name(name))
                    for name in order_by
                ],
            )
        )
        boundaries = boundaries_df.toArrow()
        return (
            cls(keys, order_by, boundaries, boundaries_df.schema)
            if boundaries.num_rows
            else None
        )

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(self.cuts[_HASH].to_pylist())

    def with_slice(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add each row's slice index: the number of its key's boundaries before it, found by binary search."""
        boundaries_df = F.broadcast(
            df.sparkSession.createDataFrame(self.cuts, self.schema)
        )
        sliced_df = df.join(
            boundaries_df, F.xxhash64(*self.keys) == F.col(_HASH), "left"
        ).withColumn(slice_col, F.lit(0))
        for bit in reversed(range(max(self.cuts[_CUT_COUNT].to_pylist()).bit_length())):
            candidate = F.col(slice_col) + 2**bit
            sliced_df = sliced_df.withColumn(
                slice_col,
                F.when(self._is_beyond(candidate - 1), candidate).otherwise(
                    F.col(slice_col)
                ),
            )
        return sliced_df.select(*df.columns, slice_col)

    def _is_beyond(self, boundary_index: Column) -> Column:
        is_greater = F.lit(False)
        for column in reversed(self.order):
            boundary = F.get(_boundaries_column_name(column), boundary_index)
            is_greater = (F.col(column) > boundary) | (
                (F.col(column) == boundary) & is_greater
            )
        return is_greater


def _boundaries_column_name(column: str) -> str:
    return f"_cuts_{column}"
