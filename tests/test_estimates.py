"""Check that approximate and model-based jobs stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybrook.plans.models import accounts, temperatures
from tallybrook.plans.sensors import filter_readings_in_range
from tallybrook.plans.totals import people
from tallybrook.plans.totals.duckdb_sql import EXACT_ACTIVE_USERS
from tallybrook.plans.words import dataflow, ranking
from tallybrook.plans.words.duckdb_sql import WORD_TOTALS
from tallybrook.sources.tables import read_table
from tests.awkward import write_tables
from tests.helpers import assert_rows, create_df, query, collect_rows


def temperatures_by_id(data_dir, min_temperature, max_temperature):
    by_id = defaultdict(list)
    for sensor_id, value in query(
        data_dir,
        "SELECT id, temperature FROM sensor_readings WHERE isfinite(temperature)",
    ):
        if sensor_id is not None and min_temperature <= value <= max_temperature:
            by_id[sensor_id].append(value)
    return by_id


def assert_active_users(spark, data_dir):
    exact = {day: counts for day, *counts in query(data_dir, EXACT_ACTIVE_USERS)}
    estimates = collect_rows(people.daily_active_users_approx(spark, data_dir))
    assert Counter(day for day, _, _ in estimates) == Counter(exact.keys())
    for day, record_count, user_count in estimates:
        assert [record_count, user_count] == [
            exact[day][0],
            pytest.approx(exact[day][1], rel=0.05),
        ]


def assert_valid_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[1], row[0]))
    points, labels, centroids = (
        np.array([row[index] for row in rows])
        for index in (slice(1, 3), 3, slice(4, 6))
    )
    assert set(labels) <= set(range(5))
    centroid_distances = np.linalg.norm(points - centroids, axis=1)
    for label in set(labels):
        assert np.allclose(
            centroids[labels == label],
            points[labels == label].mean(axis=0),
            rtol=0,
            atol=1e-3,
        )
        assert (
            centroid_distances
            <= np.linalg.norm(points - centroids[labels == label][0], axis=1) + 1e-9
        ).all()
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
        if len(bucket)
    )
    assert (centroid_distances**2).sum() <= 1.05 * baseline_sse + 1e-18


def test_frequent_words_within_error_bounds(spark, data_dir):
    exact_counts = {word: count for word, count in query(data_dir, WORD_TOTALS) if word}
    total_words = sum(exact_counts.values())
    result = collect_rows(ranking.frequent_words_approx(spark, data_dir))
    assert {row[0] for row in result} >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total_words
    }
    for word, estimate, reported_total in result:
        assert reported_total == total_words
        assert exact_counts[word] >= 0.001 * total_words
        assert 0 <= exact_counts[word] - estimate <= 0.0005 * total_words


def test_active_users_within_error_bounds(spark, data_dir):
    assert_active_users(spark, data_dir)


def test_active_users_above_sketch_capacity(spark, tmp_path):
    records = [
        (f"u{30_000 * day + n}", None, 86_400_000 * day)
        for day in range(2)
        for n in range(60_000)
    ]
    assert_active_users(spark, write_tables(tmp_path, {"person_records": records}))


def test_percentiles_within_rank_error_bounds(spark, data_dir):
    by_id = temperatures_by_id(data_dir, -math.inf, math.inf)
    result = collect_rows(temperatures.sensor_percentiles_approx(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(by_id)
    for sensor_id, count, *estimates, maximum in result:
        values = sorted(by_id[sensor_id])
        assert (count, maximum) == (len(values), values[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_sensor_clusters_are_valid(spark, data_dir):
    by_id = temperatures_by_id(data_dir, -100, 200)
    result = collect_rows(temperatures.sensor_clusters(spark, data_dir))
    expected = {
        sensor_id: pytest.approx((np.mean(values), np.std(values)), abs=1e-6)
        for sensor_id, values in by_id.items()
    }
    assert {row[0]: row[1:3] for row in result} == expected
    if result:
        assert_valid_clusters(result)


@pytest.mark.parametrize(
    "points",
    [
        [(1, 0)],
        [(3, 1)] * 9,
        [(0, 0), (1, 0), (2, 0), (100, 0)],
        [(5, n) for n in range(20)],
        [(0, 0)] * 4 + [(0, 9)] * 4 + [(0, 30)] * 4 + [(50, 0)] * 4 + [(50, 30)] * 4,
    ],
    ids=["one", "all equal", "fewer than five", "equal means", "tied means"],
)
def test_clustering_handles_degenerate_points(spark, points):
    rows = [
        (f"s{n:02}", float(mean + sign * stddev))
        for n, (mean, stddev) in enumerate(points)
        for sign in (1, -1)
    ]
    assert_valid_clusters(
        collect_rows(
            temperatures.cluster_sensors(
                create_df(spark, "id STRING, temperature DOUBLE", rows)
            )
        )
    )


def test_forecast_covers_holdout_day(spark, data_dir):
    hourly_means_sql = """
        WITH used AS (SELECT *, CAST(arrived_at AS DATE) = max(CAST(arrived_at AS DATE)) OVER () AS held_out
                      FROM sensor_readings WHERE NOT isnan(temperature) AND temperature BETWEEN -100 AND 200
                      AND id IS NOT NULL)
        SELECT id, date_trunc('hour', arrived_at), avg(temperature) FROM used
        WHERE held_out AND id IN (SELECT id FROM used WHERE NOT held_out) GROUP BY ALL
    """
    result = collect_rows(temperatures.sensor_hourly_forecast(spark, data_dir))
    expected = {
        (sensor_id, hour): pytest.approx(mean, abs=1e-6)
        for sensor_id, hour, mean in query(data_dir, hourly_means_sql)
    }
    assert {
        (sensor_id, hour): actual for sensor_id, hour, actual, _ in result
    } == expected
    assert all(math.isfinite(predicted) for *_, predicted in result)


def test_forecast_outperforms_mean_baseline_on_holdout_day(spark, recorded):
    errors = collect_rows(temperatures.sensor_forecast_errors(spark, recorded))
    model_error, baseline_error = (
        sum(row[1] * row[index] for row in errors) for index in (2, 3)
    )
    assert model_error < 0.3 * baseline_error


def test_forecast_has_no_data_leakage_from_holdout_day(spark, recorded):
    readings_df = filter_readings_in_range(
        read_table(spark, recorded, "sensor_readings"), -100, 200
    )
    day = F.col("arrived_at").cast("date")
    last_day = readings_df.agg(F.max(day)).first()[0]
    perturbed_df = readings_df.withColumn(
        "temperature", F.when(day == last_day, 150.0).otherwise(F.col("temperature"))
    )
    original_forecast, perturbed_forecast = (
        temperatures.backtest_last_day(df).drop("actual")
        for df in (readings_df, perturbed_df)
    )
    assert_rows(perturbed_forecast, collect_rows(original_forecast))


def test_linked_accounts_match_reference_connected_components(spark, data_dir):
    records = query(
        data_dir,
        "SELECT DISTINCT user_id, user_name FROM person_records WHERE user_id IS NOT NULL",
    )
    components = {user: {user} for user, _ in records}
    first_user_by_name = {}
    for user, name in records:
        if name:
            merged = (
                components[user] | components[first_user_by_name.setdefault(name, user)]
            )
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (user, min(component, key=str.encode), len(component))
        for user, component in components.items()
    ]
    assert_rows(accounts.linked_user_accounts(spark, data_dir), expected)


def test_user_function_dataflow_matches_python_reference(
    spark, data_dir, arrive_in_parts
):
    arrive_in_parts(["seq"])
    totals, expected = Counter(), []
    for seq, line in query(data_dir, "SELECT seq, line FROM socket_lines ORDER BY seq"):
        for position, word in enumerate(line.casefold().split(), start=1):
            totals[word[0]] += len(word)
            expected.append((seq, position, word, word[0], len(word), totals[word[0]]))
    assert_rows(dataflow.user_function_dataflow(spark, data_dir), expected)
