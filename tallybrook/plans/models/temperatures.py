"""Per-sensor temperature models: percentiles, sigma-clipped maxima, clustering, drift and daily-cycle forecasts."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybrook.functions.times import hour_start
from tallybrook.operators.clipping import SigmaClipping
from tallybrook.operators.clustering import fit_centres, nearest_centre
from tallybrook.operators.regression import fit_trends, forecast_daily_cycle
from tallybrook.plans.sensors import MAX_STORABLE_TEMPERATURE, filter_readings_in_range
from tallybrook.sinks.console import ConsoleSink
from tallybrook.sources.tables import read_table
from tallybrook.storage import materialize

# The measurable range of a probe, in degrees Celsius. Most fault codes fall outside it.
PHYSICAL_RANGE = (-100, 200)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def sensor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's approximate median and upper percentiles, with its exact count and maximum."""
    finite_readings = _load_readings(
        spark, data_dir, -sys.float_info.max, sys.float_info.max
    )
    percentiles = F.percentile_approx(
        "temperature", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return finite_readings.groupBy("id").agg(
        F.count("*").alias("cnt"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
        F.max("temperature").alias("max_temp"),
    )


def sensor_clipped_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum after up to ten passes of removing outliers beyond three standard deviations."""
    readings = _load_readings(
        spark, data_dir, -MAX_STORABLE_TEMPERATURE, MAX_STORABLE_TEMPERATURE
    )
    clipped_stats = SigmaClipping().summarize(readings, "id", "temperature")
    return clipped_stats.withColumnsRenamed({"maximum": "max_temp", "passes": "rounds"})


def cluster_sensors(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster sensors by the mean and standard deviation of their temperatures, coldest cluster first."""
    features = materialize(
        readings.groupBy("id").agg(
            F.avg("temperature").alias("mean_temp"),
            F.stddev_pop("temperature").alias("spread"),
        )
    )
    centroids = fit_centres(features, "id", "mean_temp", "spread", num_clusters)
    nearest = nearest_centre(F.col("mean_temp"), F.col("spread"), centroids)
    return features.select(
        "*",
        nearest["cluster"].alias("cluster"),
        nearest["x"].alias("centre_mean"),
        nearest["y"].alias("centre_spread"),
    )


def sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into five clusters, such as freezers and boilers, based on the recorded readings."""
    return cluster_sensors(_load_readings(spark, data_dir, *PHYSICAL_RANGE))


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's temperature trend over arrival time. A steep slope suggests a drifting probe."""
    trends = fit_trends(
        _load_readings(spark, data_dir, *PHYSICAL_RANGE),
        "id",
        "arrived_at",
        "temperature",
    )
    return trends.withColumnRenamed("start", "start_temp")


def backtest_last_day(readings: DataFrame) -> DataFrame:
    """Hold out the last day and return its hourly means as ``actual``, with two forecasts trained on earlier days.

    ``predicted`` uses the sensor's trend and daily cycle; ``baseline`` is its mean over the training period.
    """
    hourly_df = materialize(
        readings.groupBy("id", hour_start(F.col("arrived_at")).alias("hour_start")).agg(
            F.count("*").alias("readings"), F.avg("temperature").alias("actual")
        )
    )
    day = F.col("hour_start").cast("date")
    hourly_df = hourly_df.withColumn(
        "is_training", day < hourly_df.agg(F.max(day)).scalar()
    )
    weight = F.when(F.col("is_training"), F.col("readings"))
    sensor_window = Window.partitionBy("id")
    hourly_df = hourly_df.withColumn(
        "baseline",
        F.sum(weight * F.col("actual")).over(sensor_window)
        / F.sum(weight).over(sensor_window),
    )
    forecasts = forecast_daily_cycle(
        hourly_df, "id", "hour_start", "actual", F.col("is_training")
    )
    holdout_df = forecasts.where("NOT is_training AND baseline IS NOT NULL")
    return holdout_df.select("id", "hour_start", "actual", "predicted", "baseline")


def forecast_errors(backtest_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline, overall or grouped by ``keys``."""
    return backtest_df.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def sensor_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's forecast and actual hourly means for the last recorded day, and print the overall errors."""
    backtest_df = materialize(
        backtest_last_day(_load_readings(spark, data_dir, *PHYSICAL_RANGE))
    )
    ConsoleSink("hours,model_error,baseline_error").write(
        forecast_errors(backtest_df), "backtest"
    )
    return backtest_df.drop("baseline")


def sensor_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's forecast errors for the last day. A large error indicates anomalous readings."""
    return forecast_errors(
        backtest_last_day(_load_readings(spark, data_dir, *PHYSICAL_RANGE)), "id"
    )


def _load_readings(
    spark: SparkSession, data_dir: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    return filter_readings_in_range(
        read_table(spark, data_dir, "sensor_readings"), lower_bound, upper_bound
    )
