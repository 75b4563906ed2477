"""Per-key regressions, solved from aggregates to avoid collecting a key's raw rows in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.numbers import floor_to_multiple
from tallybrook.functions.times import DAY_MS, epoch_micros

_DAY_MICROS = DAY_MS * 1000

# Ridge penalties for the trend and seasonal terms. They shrink a fit on only a few hours toward the mean.
_RIDGE_PENALTIES = {"days": 1.5, "sine": 0.3, "cosine": 0.3}


def fit_trends(df: DataFrame, key_col: str, time_col: str, value_col: str) -> DataFrame:
    """Fit a least-squares line of ``value_col`` over time for each key with at least two distinct timestamps.

    Returns ``cnt``, ``slope_per_day`` and ``start``, the fitted value at the key's first timestamp. Rows
    are aggregated per day, with time measured from midnight, and the daily aggregates are then merged.
    This takes one scan and avoids squaring epoch times, which would lose precision for short intervals.
    """
    micros = epoch_micros(F.col(time_col))
    points = df.select(key_col, micros.alias("micros"), F.col(value_col).alias("y"))
    time_of_day = F.pmod("micros", F.lit(_DAY_MICROS))
    daily_stats = points.groupBy(
        key_col, floor_to_multiple(F.col("micros"), _DAY_MICROS).alias("midnight")
    ).agg(
        F.count("*").alias("n"),
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
        F.avg(time_of_day).alias("x"),
        F.avg("y").alias("y"),
        F.regr_sxx("y", time_of_day).alias("sxx"),
        F.regr_sxy("y", time_of_day).alias("sxy"),
    )
    key_window = Window.partitionBy(key_col)
    n = F.col("n")
    daily_stats = daily_stats.withColumn(
        "x", F.col("midnight") - F.min("first").over(key_window) + F.col("x")
    )
    daily_stats = daily_stats.withColumns(
        {
            f"mean_{axis}": F.sum(n * F.col(axis)).over(key_window)
            / F.sum(n).over(key_window)
            for axis in "xy"
        }
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    slope = F.try_divide(
        F.sum(F.col("sxy") + n * dx * dy), F.sum(F.col("sxx") + n * dx * dx)
    )
    trends = daily_stats.groupBy(key_col).agg(
        (F.min("first") < F.max("last")).alias("is_defined"),
        F.sum(n).alias("cnt"),
        (slope * _DAY_MICROS).alias("slope_per_day"),
        (F.first("mean_y") - slope * F.first("mean_x")).alias("start"),
    )
    return trends.where("is_defined").drop("is_defined")


def forecast_daily_cycle(
    hourly_df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    is_training: Column,
) -> DataFrame:
    """Add a ``predicted`` column from a ridge regression with level, trend and daily seasonality.

    Expects one row per key and hour. The model is fitted to each key's training rows, excluding outliers
    more than two interquartile ranges beyond the quartiles. A key without training rows gets null.
    """
    key_window = Window.partitionBy(key_col)
    y = F.col(value_col)
    angle = F.hour(time_col) * (2 * math.pi / 24)
    features = {
        "days": epoch_micros(F.col(time_col)) / _DAY_MICROS,
        "sine": F.sin(angle),
        "cosine": F.cos(angle),
    }
    quartiles = F.percentile(F.when(is_training, y), [0.25, 0.75]).over(key_window)
    df = hourly_df.withColumns({**features, "quartiles": quartiles})

    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    is_training_inlier = is_training & y.between(q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1))
    df = df.withColumn("used", is_training_inlier)
    df = df.withColumns(
        {
            "level": F.avg(F.when(F.col("used"), y)).over(key_window),
            **{
                x: F.col(x) - F.avg(F.when(F.col("used"), F.col(x))).over(key_window)
                for x in features
            },
        }
    )

    feature_names = list(features)
    terms = [*map(F.col, feature_names), y - F.col("level")]
    product_sums = {
        f"sum_{i}{j}": F.sum(F.when(F.col("used"), terms[i] * terms[j])).over(
            key_window
        )
        for i in range(3)
        for j in range(i, 4)
    }
    df = df.withColumns(product_sums)
    gram = [
        [
            F.col(f"sum_{min(i, j)}{max(i, j)}")
            + (_RIDGE_PENALTIES[feature_names[i]] if i == j else 0)
            for j in range(3)
        ]
        for i in range(3)
    ]
    weights = _solve_symmetric_3x3(gram, [F.col(f"sum_{i}3") for i in range(3)])
    predicted = sum(
        (weight * F.col(x) for weight, x in zip(weights, features, strict=True)),
        F.col("level"),
    )
    return df.select(*hourly_df.columns, predicted.alias("predicted"))


def _solve_symmetric_3x3(
    matrix: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a symmetric system of three linear equations using Cramer's rule."""

    def determinant(
        a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
    ) -> Column:
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    matrix_det = determinant(*matrix)
    return [
        determinant(*matrix[:i], rhs, *matrix[i + 1 :]) / matrix_det for i in range(3)
    ]
