"""Check that jobs with exact results match the DuckDB reference queries."""

from __future__ import annotations

import json

import pytest

from tallybrook.plans.changelogs import duckdb_sql as changelog_sql
from tallybrook.plans.changelogs import producing, tracing, upsert_topics
from tallybrook.plans.models import duckdb_sql as model_sql
from tallybrook.plans.models import temperatures
from tallybrook.plans.timeline import monitoring
from tallybrook.plans.topics import encoding, offsets
from tallybrook.plans.topics import duckdb_sql as topic_sql
from tallybrook.plans.totals import people, readings
from tallybrook.plans.words import counting
from tallybrook.sources.topics import POSITION_COLUMNS
from tallybrook.streaming.replay import replay
from tests.helpers import assert_matches_sql, query, collect_rows

BY_SEQ = ("seq",)
BY_ARRIVAL = ("arrived_at", "seq")
SORT_ORDERS = {
    counting.word_running_totals: BY_SEQ,
    producing.sensor_retract_changelog: BY_SEQ,
    producing.sensor_hourly_changelog: BY_ARRIVAL,
    producing.site_rolling_sum: BY_SEQ,
    tracing.sensor_topic_changelog: POSITION_COLUMNS,
    tracing.matching_user_changelog: POSITION_COLUMNS,
    upsert_topics.upsert_topic_to_retract_log: POSITION_COLUMNS,
    monitoring.readings_first_delivery: BY_SEQ,
    monitoring.sensor_record_highs: BY_SEQ,
    monitoring.sensor_silences: BY_ARRIVAL,
    monitoring.sensor_stats_idle_expiry: BY_ARRIVAL,
}


def test_json_documents_contain_all_fields(spark, data_dir):
    result_df = encoding.reading_json_documents(spark, data_dir)
    assert_matches_sql(result_df.drop("doc"), data_dir, topic_sql.JSON_DOCUMENT_MEMBERS)
    for _, document, *field_values in collect_rows(result_df):
        assert "\n" not in document
        assert json.loads(document) == dict(
            zip(["id", "ts", "temperature"], field_values, strict=True)
        )


def test_user_stats_changelog_matches_batch_recomputation(
    spark, awkward, arrive_in_parts
):
    arrive_in_parts(POSITION_COLUMNS)
    changelog = replay(
        spark, awkward, "person_messages", tracing.trace_user_stats, ordered=True
    )
    assert_matches_sql(changelog.read(), awkward, changelog_sql.USER_RETRACT_LOG)


def test_sensor_drift_fit_matches_duckdb(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(temperatures.sensor_drift_fit(spark, data_dir))
    }
    expected = {
        row[0]: pytest.approx(row[1:], rel=1e-9, abs=1e-9)
        for row in query(data_dir, model_sql.DRIFT_TRENDS)
    }
    assert actual == expected
