"""Test that each sink applies upserts and deletes by exact key and that batch replays are idempotent."""

from __future__ import annotations

import io
import json
import math
import subprocess
import sys
import urllib.error
import urllib.request

import pytest
from tallybrook.plans.sensors import STATS_SCHEMA, create_embedded_target
from tallybrook.session import temporary_settings
from tallybrook.sinks.console import CONSOLE_CONF_KEY, ConsoleSink
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import AppendLog
from tests.helpers import assert_rows, create_df, collect_rows

CHANGELOG_SCHEMA = f"{STATS_SCHEMA}, is_add BOOLEAN"


def test_append_log_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    log.write(spark.range(1), "first")
    with pytest.raises(Exception, match="lost"):
        log.write(
            spark.range(1, 3).selectExpr("if(id < 2, id, raise_error('lost')) AS id"),
            "next",
        )
    assert_rows(spark.read.parquet(log.path).select("id"), [(0,)])
    for _ in range(2):
        log.write(spark.range(1, 3), "next")
    assert_rows(log.read(), [(0,), (1,), (2,)])
    assert_rows(log.read(before="next"), [(0,)])


def test_keyed_table_compacts_and_removes_only_its_own_old_commits(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"], snapshot_every=2
        )

    open_table().write(create_df(spark, "k BIGINT, v BIGINT", [(None, -1)]), "earlier")
    table, expected = open_table(), {None: -1}
    for step in range(12):
        previous_state = dict(expected)
        changes = [(step % 4, step, True), ((step + 2) % 4, None, False)]
        expected[step % 4] = step
        expected.pop((step + 2) % 4, None)
        table.write(
            create_df(spark, "k BIGINT, v BIGINT, is_add BOOLEAN", changes),
            f"step-{step}",
        )
        assert_rows(table.read(before=f"step-{step}"), previous_state.items())
    assert_rows(open_table().read(), expected.items())
    assert_rows(
        table.read(matching=create_df(spark, "k BIGINT", [(None,), (3,), (3,), (1,)])),
        [(None, -1), (3, 11)],
    )
    commit_names = [path.name for path in tmp_path.iterdir()]
    assert len(commit_names) <= 7
    assert any(name.endswith("_earlier") for name in commit_names)
    assert [path.rpartition("_")[2] for path in open_table().obsolete_paths()] == [
        "earlier"
    ]


def test_written_by_returns_only_batch_rows_even_from_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"], snapshot_every=1
    )
    for step, batch_rows in enumerate(
        [[(1, 0), (2, 0)], [(None, 1)], [(2, 2), (None, 2)], []]
    ):
        batch_df = create_df(spark, "k BIGINT, v BIGINT", batch_rows)
        table.write(batch_df, f"step-{step}")
        assert_rows(table.written_by(f"step-{step}", batch_df.select("k")), batch_rows)
    assert [
        path.name.rpartition("_")[2] for path in sorted(tmp_path.glob("*_snapshot_*"))
    ] == ["step-0", "step-2"]


@pytest.mark.parametrize("wanted", [3, 20])
def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"])
    table.write(spark.range(500_000).selectExpr("id AS k", "-id AS v"), "all")
    keys = [(key,) for key in range(0, 500_000, 500_000 // wanted)]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(matching=create_df(spark, "k BIGINT", keys))
        assert sorted(matched_df.collect()) == [(key, -key) for (key,) in keys]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(keys) <= scan.metrics().apply("numOutputRows").value() <= 50_000


def test_large_table_is_compacted_only_after_large_changes(spark, tmp_path):
    def make_batch(row_count):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id AS k", f"xxhash64(id, {row_count}) AS v"
        )

    table = KeyedTable(
        spark, str(tmp_path), "k BIGINT, v BIGINT", ["k"], snapshot_every=1
    )
    for step, row_count in enumerate([20_000, 1, 2, 3, 19_000, 4]):
        table.write(make_batch(row_count), f"step-{step}")
    assert [
        path.name.rpartition("_")[2] for path in sorted(tmp_path.glob("*_snapshot_*"))
    ] == ["step-0", "step-5"]
    assert_rows(
        table.read(),
        dict(
            collect_rows(make_batch(20_000))
            + collect_rows(make_batch(19_000))
            + collect_rows(make_batch(4))
        ).items(),
    )


def test_database_sink_deduplicates_staged_rows(spark):
    target = create_embedded_target(create_df(spark, STATS_SCHEMA, [("a", 1, 1.0)]))
    rows = [("a", 2, None), ("b", 3, 3.0), ("b ", 3, 3.0)]
    target.write(create_df(spark, STATS_SCHEMA, rows * 2), "retried")
    assert_rows(target.read(), rows)


def test_database_sink_accepts_long_keys_that_fit_target_table(spark):
    rows = [("k" * 600, 1, 1.0)]
    assert_rows(
        create_embedded_target(create_df(spark, STATS_SCHEMA, rows)).read(), rows
    )


@pytest.fixture
def index_server(monkeypatch):
    """Mock ``urlopen`` to record requests and respond with the queued status codes, then with 200."""
    requests, statuses = [], []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, request.data))
        status = statuses.pop(0) if statuses else 200
        if status >= 500:
            raise urllib.error.HTTPError(
                request.full_url, status, "unavailable", {}, None
            )
        item_result = {
            "status": status,
            **({"error": "refused"} if status >= 400 else {}),
        }
        return io.BytesIO(json.dumps({"items": [{"index": item_result}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requests, statuses


@pytest.mark.parametrize("place", ["tasks", "driver", "off"])
def test_console_sink_prints_labeled_changes(spark, capsys, executor_output, place):
    changes_df = create_df(
        spark,
        CHANGELOG_SCHEMA,
        [("a", 1, None, False), ("é", 2, 1.5, True), (None, 0, 2.0, True)],
    )
    with temporary_settings(spark, {CONSOLE_CONF_KEY: place}):
        ConsoleSink("res").write(changes_df.coalesce(1), "first")
    expected_lines = [
        "res> (false,(a,1,null))",
        "res> (true,(é,2,1.5))",
        "res> (true,(null,0,2.0))",
    ]
    assert capsys.readouterr().out.splitlines() == (
        expected_lines if place == "driver" else []
    )
    assert executor_output.lines("res") == (expected_lines if place == "tasks" else [])
