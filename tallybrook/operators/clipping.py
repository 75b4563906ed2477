"""Iterative outlier removal per key (sigma clipping)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.skew import HotKeys
from tallybrook.storage import materialize, scratch_folder


@dataclass(frozen=True)
class SigmaClipping:
    """Each pass discards values further from the mean than ``deviations`` standard deviations plus ``slack``."""

    deviations: float = 3.0
    slack: float = 1e-6
    passes: int = 10

    def summarize(self, df: DataFrame, key: str, value_col: str) -> DataFrame:
        """Return per-key ``kept`` and ``discarded`` counts, the kept ``maximum``, and the ``passes`` with outliers.

        Values are pre-aggregated into counts. For most keys, all passes then run as window functions after a
        single shuffle. Hot keys, with too many distinct values for one task, use one aggregation per pass instead.
        """
        counts = materialize(
            df.groupBy(key, F.col(value_col).alias("value")).agg(
                F.count("*").alias("copies")
            )
        )
        hot_keys = HotKeys.find(counts, [key])
        if hot_keys:
            marked = self._mark_in_windows(counts.where(~hot_keys.is_hot), key)
            marked = marked.unionByName(
                self._mark_by_aggregation(counts.where(hot_keys.is_hot), key)
            )
        else:
            marked = self._mark_in_windows(counts, key)
        is_inlier = F.col("discarded_in").isNull()
        return marked.groupBy(key).agg(
            F.sum(F.when(is_inlier, F.col("copies")).otherwise(0)).alias("kept"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("discarded"),
            F.max(F.when(is_inlier, F.col("value"))).alias("maximum"),
            F.coalesce(F.max("discarded_in"), F.lit(0)).alias("passes"),
        )

    def _mark_in_windows(self, counts: DataFrame, key: str) -> DataFrame:
        key_window = Window.partitionBy(key)
        weight = F.when(F.col("discarded_in").isNull(), F.col("copies"))

        def inlier_mean(expr: Column) -> Column:
            return F.try_divide(
                F.sum(weight * expr).over(key_window), F.sum(weight).over(key_window)
            )

        distance = F.abs(F.col("value") - inlier_mean(F.col("value")))
        is_outlier = F.col("distance") > self._reach(
            inlier_mean(F.col("distance") ** 2)
        )
        marked = counts.withColumn("discarded_in", F.lit(None).cast("int"))
        for pass_number in range(1, self.passes + 1):
            marked = marked.withColumn("distance", distance)
            marked = marked.withColumn(
                "discarded_in",
                F.coalesce("discarded_in", F.when(is_outlier, pass_number)),
            )
        return marked.drop("distance")

    def _mark_by_aggregation(self, counts: DataFrame, key: str) -> DataFrame:
        """Mark outliers, materializing only each key's means and thresholds between passes, never its values."""
        # Wrap the key in a struct to make the joins null-safe.
        counts = counts.withColumn(key, F.struct(key))

        def mark_outliers(limits: DataFrame) -> DataFrame:
            outlier_flags = F.transform(
                "limits",
                lambda limit: F.abs(F.col("value") - limit["mean"]) > limit["reach"],
            )
            first_pass = F.nullif(F.array_position(outlier_flags, True), F.lit(0)).cast(
                "int"
            )
            return (
                LookupTable.of(limits)
                .join(counts, [key])
                .withColumn("discarded_in", first_pass)
            )

        def with_inlier_mean(limits: DataFrame, name: str, expr: Column) -> DataFrame:
            inliers = mark_outliers(limits).where(F.col("discarded_in").isNull())
            means = inliers.groupBy(key).agg(
                (F.sum(F.col("copies") * expr) / F.sum("copies")).alias(name)
            )
            return limits.join(means, key, "left")

        empty_limits = F.array().cast("array<struct<mean: double, reach: double>>")
        with scratch_folder(counts.sparkSession, "clipping") as scratch_dir:
            limits = materialize(
                counts.select(key).distinct().withColumn("limits", empty_limits),
                scratch_dir,
            )
            for _ in range(self.passes):
                mean_df = materialize(
                    with_inlier_mean(limits, "mean", F.col("value")), scratch_dir
                )
                variance_df = materialize(
                    with_inlier_mean(
                        mean_df, "variance", (F.col("value") - F.col("mean")) ** 2
                    ),
                    scratch_dir,
                )
                limit = F.struct("mean", self._reach(F.col("variance")).alias("reach"))
                limits = variance_df.select(
                    key, F.array_append("limits", limit).alias("limits")
                )
                if (
                    mark_outliers(limits)
                    .where(F.col("discarded_in") == F.array_size("limits"))
                    .isEmpty()
                ):
                    break
            limits = materialize(limits)
        return mark_outliers(limits).drop("limits").withColumn(key, F.col(key)[key])

    def _reach(self, variance: Column) -> Column:
        return self.deviations * F.sqrt(variance) + self.slack
