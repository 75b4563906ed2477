"""Test the physical plan properties that determine how batch queries scale, and the README's query coverage."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tallybrook.plans import discover_queries
from tallybrook.plans.changelogs import producing
from tallybrook.plans.changelogs.upsert_topics import check_user_counts
from tallybrook.plans.models import temperatures
from tallybrook.plans.topics import encoding, offsets
from tallybrook.plans.totals import readings
from tallybrook.plans.words import counting
from tallybrook.session import temporary_settings
from tallybrook.sources.tables import read_table
from tests.helpers import get_query_plan

README = (Path(__file__).parents[1] / "README.md").read_text()


def valid_user_counts(spark, data_dir):
    return (
        check_user_counts(read_table(spark, data_dir, "user_count_messages"))
        .where("fault IS NULL")
        .select("ct")
    )


@pytest.mark.parametrize(
    ("run", "columns"),
    [
        (readings.sensor_stats, {"id", "temperature"}),
        (producing.sensor_upsert_changelog, {"seq", "id", "temperature"}),
        (offsets.topic_offset_range, {"partition_no", "msg_offset"}),
        (counting.document_word_count, {"text"}),
    ],
)
def test_scans_prune_unused_columns(spark, recorded, run, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(run(spark, recorded))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "run",
    [
        producing.sensor_upsert_changelog,
        offsets.consumer_group_lag,
        temperatures.sensor_drift_fit,
        encoding.person_avro_messages,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, recorded, as_if_big, run
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_query_plan(run(spark, recorded)),
    )


@pytest.mark.parametrize("run", [readings.sensor_stats])
def test_partial_aggregation_precedes_single_shuffle(spark, recorded, run):
    plan = get_query_plan(run(spark, recorded), "simple")
    assert plan.count("Exchange") == 1
    assert "partial_" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "run",
    [
        encoding.person_avro_messages,
        valid_user_counts,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(spark, recorded, run):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(run(spark, recorded), "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_job_rerun_reuses_generated_code(spark, recorded):
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    counting.socket_word_count(spark, recorded)
    count_before = compilation_metric.getCount()
    counting.socket_word_count(spark, recorded)
    assert compilation_metric.getCount() - count_before <= 2


def test_readme_lists_every_query():
    assert [name for name in discover_queries() if f"`{name}`" not in README] == []
