"""Test job side outputs: printed lines and quarantined records."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tallybrook.plans.models.temperatures import sensor_hourly_forecast
from tallybrook.plans.totals import readings
from tallybrook.plans.words.counting import count_words
from tallybrook.sources.topics import MESSAGE_SCHEMA
from tallybrook.streaming.job import Job
from tests.helpers import append_parquet_file, collect_rows

STORABLE_CHANGES = "SELECT * FROM stats_changes WHERE length(id) <= 64 AND coalesce(abs(max_temp) <= 99999999.99, true)"


@pytest.fixture
def scratch(monkeypatch, tmp_path):
    """Redirect job storage and side outputs to a temporary directory and return its path."""
    monkeypatch.setattr("tallybrook.storage.shared_root", lambda spark: str(tmp_path))
    return tmp_path


def apply_printed_changes(lines: list[str]) -> set[str]:
    """Replay a printed upsert or retract log and return the resulting rows."""
    latest_by_key, net_counts = {}, Counter()
    for line in lines:
        if change := re.fullmatch(r"\w+> \((true|false),\((.*)\)\)", line):
            net_counts[change[2]] += 1 if change[1] == "true" else -1
            assert net_counts[change[2]] in (0, 1)
        else:
            row = re.fullmatch(r"\w+> \((.*)\)", line)[1]
            latest_by_key[row.partition(",")[0]] = row
    return {*latest_by_key.values(), *+net_counts}


@pytest.mark.parametrize(
    ("start", "label", "reads_topic", "has_target"),
    [
        (count_words, "res", False, False),
    ],
)
def test_replaying_printed_changes_matches_result(
    spark, tmp_path, executor_output, start, label, reads_topic, has_target
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id, keys in enumerate([range(150), range(100, 220)]):
        records = [
            f"uid_{key}" if start is count_words else f"uid_{key},{batch_id},{key % 7}"
            for key in keys
        ]
        if reads_topic:
            append_parquet_file(
                input_dir,
                MESSAGE_SCHEMA,
                [
                    (0, 0, datetime(2025, 3, 3), None, record.encode())
                    for record in records
                ],
            )
        else:
            (input_dir / f"{batch_id}.csv").write_text("\n".join(records))
        with Job(spark, str(tmp_path / "job")) as job:
            result = start(
                job, str(input_dir), *[str(tmp_path / "target")] * has_target
            )
    rows = {",".join(map(str, row)) for row in collect_rows(result.read())}
    assert (
        len(rows) == 220 and apply_printed_changes(executor_output.lines(label)) == rows
    )


def test_forecast_prints_error_metrics(spark, recorded, executor_output):
    forecast_df = sensor_hourly_forecast(spark, recorded)
    [line] = executor_output.lines("hours,model_error,baseline_error")
    hours, model_error, baseline_error = map(
        float, line.partition("> ")[2].strip("()").split(",")
    )
    expected = forecast_df.agg(
        F.count("*"), F.avg(F.abs(F.col("predicted") - F.col("actual")))
    ).first()
    assert (hours, model_error) == pytest.approx(tuple(expected)) and baseline_error > 0
