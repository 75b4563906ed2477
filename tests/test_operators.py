"""Test the generic operators against reference implementations, on skewed data and edge cases."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallybrook.operators.as_of import join_as_of
from tallybrook.operators.changelog import (
    validate_retract_log,
    materialize_changelog,
    retract_steps,
    diff_as_retract_log,
    net_retract_log,
    diff_as_upsert_log,
)
from tallybrook.operators.clipping import SigmaClipping
from tallybrook.operators.components import connected_components
from tallybrook.operators.frequent import merge_counters
from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.running import Accumulator, running
from tallybrook.operators.skew import MIN_SLICE_ROWS_CONF, HotKeys, get_slice_count
from tallybrook.operators.spans import merge_spans, aggregate_slot_spans
from tallybrook.plans.sensors import STATS_ACCUMULATORS, to_stats_increments
from tallybrook.session import temporary_settings
from tests.helpers import assert_rows, create_df, get_query_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have a null key."""
    return spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 500).alias("key"), "id"
    )


@pytest.mark.parametrize("slice_rows", [1, 1_000_000])
def test_running_aggregates_match_reference_implementation(spark, slice_rows):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", "a", "b"]),
            part,
            offset,
            *[rng.choice([None, -4, 1, 9])] * 3,
        )
        for part in (-1, 7)
        for offset in range(200)
    ]
    initial_state = {"hot": (100, None, 5), "b": (None, 50, None), "absent": (1, 1, 1)}
    state, expected = dict(initial_state), []
    for key, part, offset, value, _, _ in rows:
        previous = state.get(key)
        sums, maxima = (
            [n for n in (previous[i] if previous else None, value) if n is not None]
            for i in (0, 1)
        )
        state[key] = (sum(sums) if sums else None, max(maxima, default=None), value)
        expected.append((key, part, offset, *state[key], previous))

    rng.shuffle(rows)
    value_schema = "total BIGINT, highest BIGINT, latest BIGINT"
    with temporary_settings(
        spark,
        {MIN_SLICE_ROWS_CONF: str(slice_rows), "spark.sql.shuffle.partitions": "8"},
    ):
        running_df = running(
            create_df(
                spark, f"key STRING, part BIGINT, offset BIGINT, {value_schema}", rows
            ),
            ["key"],
            ["part", "offset"],
            {
                "total": Accumulator.SUM,
                "highest": Accumulator.MAX,
                "latest": Accumulator.LAST,
            },
            create_df(
                spark,
                f"key STRING, {value_schema}",
                [(key, *row) for key, row in initial_state.items()],
            ),
        )
        assert running_df.orderBy("part", "offset").collect() == expected


def test_hot_key_is_split_into_balanced_slices(spark, as_if_big, skewed):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        hot_keys = HotKeys.find(skewed, ["key"], ["id"])
        target_slice_rows = 30_000 / get_slice_count(spark)
    assert_rows(skewed.where(hot_keys.is_hot).select("key").distinct(), [(None,)])
    max_slice_rows = (
        hot_keys.with_slice(skewed, "slice")
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 2 * target_slice_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_big, skewed, how):
    df = skewed.fillna(7)
    lookup_df = create_df(
        spark,
        "key BIGINT, label STRING",
        [(7, "a"), (7, "b"), (8, None), (None, "c"), (-1, "d")],
    )
    joined_df = LookupTable.of(lookup_df).join(df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_lookup_is_broadcast_only_if_uncompressed_size_fits(spark, skewed):
    compressible_df = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 200_000).alias("text")
    )
    assert "Broadcast" not in get_query_plan(
        LookupTable.materialized(compressible_df).join(skewed, ["key"], "left")
    )
    assert "Broadcast" in get_query_plan(
        LookupTable.materialized(compressible_df.drop("text")).join(
            skewed, ["key"], "left"
        )
    )


def test_builds_and_materializes_retract_log_from_readings(spark):
    readings = [
        (1, "a", -3.0),
        (2, None, None),
        (3, "a", -5.0),
        (4, None, None),
        (5, None, math.nan),
        (6, None, 1.0),
    ]
    increments_df = to_stats_increments(
        create_df(spark, "seq BIGINT, id STRING, temperature DOUBLE", readings), "seq"
    )
    changelog_df = retract_steps(
        running(increments_df, ["id"], ["seq"], STATS_ACCUMULATORS)
    )
    assert_rows(
        changelog_df,
        [
            (1, "a", True, 1, -3.0),
            (2, None, True, 0, None),
            (3, "a", False, 1, -3.0),
            (3, "a", True, 2, -3.0),
            (5, None, False, 0, None),
            (5, None, True, 0, math.nan),
        ],
    )
    expected_state = [("a", 2, -3.0), (None, 0, math.nan)]
    assert_rows(net_retract_log(changelog_df.drop("seq")), expected_state)
    assert_rows(
        materialize_changelog(changelog_df, ["id"], ["seq", "is_add"]).drop("seq"),
        expected_state,
    )
    resequenced_df = changelog_df.withColumn(
        "seq", 2 * F.col("seq") + F.col("is_add").cast("long")
    )
    assert validate_retract_log(resequenced_df, ["id"], "seq").isEmpty()


def test_diffs_tables_as_retract_and_upsert_logs(spark):
    old_df = create_df(
        spark,
        "k STRING, v DOUBLE",
        [(None, 1.0), ("same", math.nan), ("null", None), ("gone", 2.0)],
    )
    new_df = create_df(
        spark,
        "k STRING, v DOUBLE",
        [(None, None), ("same", math.nan), ("null", None), ("new", 3.0)],
    )
    expected_retract_log = [
        (False, None, 1.0),
        (True, None, None),
        (False, "gone", 2.0),
        (True, "new", 3.0),
    ]
    assert_rows(diff_as_retract_log(old_df, new_df, ["k"]), expected_retract_log)
    assert_rows(
        diff_as_upsert_log(old_df, new_df, ["k"]),
        [(None, None, True), ("gone", 2.0, False), ("new", 3.0, True)],
    )


def test_spans_merge_within_inclusive_gap(spark):
    events_df = create_df(
        spark,
        "k STRING, t BIGINT, n BIGINT",
        [("a", t, 1) for t in (-11, -1, 9, 9, 20, 21, 55, 95)],
    )
    stored_df = create_df(
        spark, "k STRING, first BIGINT, last BIGINT, n BIGINT", [("a", 40, 90, 7)]
    )
    accumulators = {"n": Accumulator.SUM}
    merged_df = merge_spans(
        aggregate_slot_spans(events_df, ["k"], "t", 10, accumulators).unionByName(
            stored_df
        ),
        ["k"],
        10,
        accumulators,
    )
    assert_rows(merged_df, [("a", -11, 9, 4), ("a", 20, 21, 2), ("a", 40, 95, 9)])


def test_connected_components_of_chains_stars_and_cycles(spark, as_if_big):
    node_ids = random.Random(5).sample(range(10_000), 700)
    chain = node_ids[:300]
    star = node_ids[300:690]
    cycle = node_ids[690:697]
    pair = node_ids[697:699]
    edges = [*zip(chain, chain[1:], strict=False), *[(star[0], leaf) for leaf in star]]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        tuple(pair),
        tuple(pair[::-1]),
        (node_ids[-1], node_ids[-1]),
    ]
    components_df = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    grouped_df = components_df.groupBy("component").agg(F.collect_set("node"))
    nodes_by_component = {
        component: set(nodes) for component, nodes in grouped_df.collect()
    }
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(cycle),
        set(chain),
        set(star),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("slice_rows", [1, 1_000_000])
def test_sigma_clipping_matches_reference_implementation(spark, slice_rows):
    samples = {
        "endless": [float(n % 150) for n in range(300)]
        + [20.0**n for n in range(3, 19)],
        "far from zero": [99_999_999.99] * 30 + [99_999_999.98],
        "single": [1.0],
        None: [0.0] * 20 + [-50.0],
    }
    expected = []
    for key, inliers in samples.items():
        passes = 0
        for _ in range(10):
            mean, max_deviation = (
                statistics.mean(inliers),
                3 * statistics.pstdev(inliers) + 1e-6,
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= max_deviation
            ]
            passes, inliers = passes + (next_inliers != inliers), next_inliers
        expected.append(
            (key, len(inliers), len(samples[key]) - len(inliers), max(inliers), passes)
        )
    assert expected[0][-1] == 10

    df = create_df(
        spark,
        "k STRING, v DOUBLE",
        [(key, value) for key, values in samples.items() for value in values],
    )
    with temporary_settings(
        spark,
        {MIN_SLICE_ROWS_CONF: str(slice_rows), "spark.sql.shuffle.partitions": "64"},
    ):
        assert_rows(SigmaClipping().summarize(df, "k", "v"), expected)


def test_merged_counters_stay_within_size_and_error_bounds(spark):
    rng = random.Random(2)
    summary, exact_counts = [], {}
    for _ in range(5):
        batch_counts = {
            f"w{rng.randrange(60)}": rng.choice([1, 1, 2, 30]) for _ in range(40)
        }
        for word, count in batch_counts.items():
            exact_counts[word] = exact_counts.get(word, 0) + count
        stored_df = create_df(spark, "w STRING, estimate BIGINT, seen BIGINT", summary)
        summary = collect_rows(
            merge_counters(
                stored_df,
                create_df(spark, "w STRING, estimate BIGINT", batch_counts.items()),
                "w",
                9,
            )
        )
    estimates = {word: estimate for word, estimate, _ in summary}
    total_count = sum(exact_counts.values())
    assert len(summary) <= 10
    assert {row[2] for row in summary} == {total_count}
    assert all(
        0 <= count - estimates.get(word, 0) <= total_count / 10
        for word, count in exact_counts.items()
    )


def test_as_of_join_splits_hot_key_within_session_time_zone_dst_gap(spark, as_if_big):
    def make_timestamp(second):
        return datetime(2025, 3, 9, 2) + timedelta(seconds=second)

    schema = "key STRING, at TIMESTAMP_NTZ, number BIGINT"
    events_df = create_df(
        spark,
        schema,
        [("hot", make_timestamp(second), 0) for second in range(300)]
        + [(None, make_timestamp(50), 0)],
    )
    versions_df = create_df(
        spark,
        schema,
        [
            ("hot", make_timestamp(second), second + tiebreaker)
            for second in range(10, 300, 10)
            for tiebreaker in (0, 1)
        ],
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        joined_df = join_as_of(
            events_df, versions_df, ["key"], "at", ["number"]
        ).select("at", "version.number")
        expected = [
            (make_timestamp(second), second // 10 * 10 + 1 if second >= 10 else None)
            for second in range(300)
        ]
        assert_rows(joined_df, [*expected, (make_timestamp(50), None)])
