"""End-to-end tests that start, stop and resume jobs on live input directories and check their side outputs."""

from __future__ import annotations

import math
import os
import time
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallybrook import storage
from tallybrook.cli import main
from tallybrook.operators.changelog import net_retract_log
from tallybrook.plans.changelogs.producing import log_hourly_changes, log_sensor_changes
from tallybrook.plans.changelogs.tracing import trace_sensor_files, trace_words
from tallybrook.plans.changelogs.upsert_topics import compact_topic
from tallybrook.plans.sensors import STATS_SCHEMA
from tallybrook.plans.timeline import windows
from tallybrook.plans.timeline.monitoring import (
    keep_active_stats,
    keep_silences,
    log_first_deliveries,
)
from tallybrook.plans.timeline.windows import keep_event_windows, keep_sessions
from tallybrook.plans.topics.offsets import resume_consumer
from tallybrook.plans.totals.people import forward_matching_people
from tallybrook.plans.totals.readings import fan_out_stats, merge_new_readings
from tallybrook.plans.words.counting import count_words
from tallybrook.session import temporary_settings
from tallybrook.sources.files import FILES_PER_BATCH_KEY, stream_files, stream_socket
from tallybrook.sources.tables import SCHEMAS
from tallybrook.sources.topics import MESSAGE_SCHEMA, stream_topic
from tallybrook.streaming.job import Job, UpdatingResultError
from tallybrook.streaming.replay import replay_files
from tallybrook.streaming.seen import BitmapDeduplicator
from tests.helpers import (
    assert_rows,
    with_read_counter,
    append_parquet_file,
    create_df,
    collect_rows,
)

MIDNIGHT = datetime(1970, 1, 2)


def at(hours):
    return MIDNIGHT + timedelta(hours=hours)


class JobHarness:
    """Writes input files and runs a job, reusing the same job directory across runs."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.inbox.mkdir()

    def run(self, start, *args, **kwargs):
        with Job(self.spark, str(self.folder)) as self.job:
            return start(self.job, *args, **kwargs)

    def run_on_text(self, text, start, *args, **kwargs):
        (self.inbox / f"{len(list(self.inbox.iterdir()))}.csv").write_bytes(
            text.encode()
        )
        return self.run(start, str(self.inbox), *args, **kwargs)

    def run_on_rows(self, table, rows, start, *args):
        append_parquet_file(self.inbox, SCHEMAS[table], rows)
        return self.run(
            start,
            stream_files(self.spark, str(self.inbox), "parquet", SCHEMAS[table]),
            *args,
        )

    def side_output(self, name):
        return self.spark.read.parquet(str(self.folder / name))

    def spark_jobs(self):
        """Return the last run's Spark job count. Each scan feeding a shuffle, broadcast or cache counts as one job."""
        sc = self.spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sum(
            len(sc.statusTracker().getJobIdsForGroup(query.runId))
            for query in self.job.queries
        )


@pytest.fixture
def operator(spark, tmp_path):
    return JobHarness(spark, tmp_path)


def test_word_count_resumes_and_prints_running_totals(operator, terminal):
    operator.run_on_text("a b a\r\n\n", count_words)
    terminal.readouterr()
    totals = operator.run_on_text("a", count_words)
    assert terminal.readouterr().out == "res> (a,3)\n"
    assert_rows(totals.read(), [("a", 3), ("b", 1), ("", 1)])


def test_word_count_rejects_multiple_sources(spark, operator):
    assert stream_socket(spark, "lines.invalid", 7777).dtypes == [("line", "string")]
    with pytest.raises(ValueError, match="either"):
        operator.run(count_words, "folder", host="lines.invalid", port=7777)


def test_trace_words_processes_files_in_modification_time_order(
    spark, operator, as_if_big, terminal
):
    words = [f"w{n * n % 7}" for n in range(600)]
    for age_seconds, filename, file_words in (
        (2, "b.txt", words[:200]),
        (1, "a.txt", words[200:]),
    ):
        (operator.inbox / filename).write_text(
            "\n".join(
                " ".join(file_words[i : i + 5]) for i in range(0, len(file_words), 5)
            )
        )
        os.utime(
            operator.inbox / filename,
            (time.time() - age_seconds, time.time() - age_seconds),
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        operator.run(trace_words, str(operator.inbox))
    expected = [
        f"res> ({word},{words[: i + 1].count(word)})" for i, word in enumerate(words)
    ]
    assert terminal.readouterr().out.splitlines() == expected


def test_trace_sensor_files_prints_changes_per_line(operator, terminal):
    operator.run_on_text("a,9,-2\nb,1,1\na,1,3\n", trace_sensor_files)
    operator.run_on_text("a,5,0\n", trace_sensor_files)
    changes = [
        "true,(a,1,-2.0)",
        "true,(b,1,1.0)",
        "false,(a,1,-2.0)",
        "true,(a,2,3.0)",
    ]
    changes += ["false,(a,2,3.0)", "true,(a,3,3.0)"]
    assert terminal.readouterr().out.splitlines() == [
        f"res> ({change})" for change in changes
    ]


def test_new_file_with_old_modification_time_is_processed(operator):
    operator.run_on_text("a", count_words)
    (operator.inbox / "old.txt").write_text("a")
    os.utime(operator.inbox / "old.txt", (1, 1))
    assert_rows(operator.run(count_words, str(operator.inbox)).read(), [("a", 2)])


def test_sinks_stay_consistent_after_crash_between_writes(operator, crashes):
    operator.run_on_rows(
        "sensor_readings", [(1, "a", 0, 1.0), (2, "b", 0, 1.0)], fan_out_stats
    )
    assert operator.job.queries[0].lastProgress["numInputRows"] == 2
    table, changelog = operator.run_on_rows(
        "sensor_readings", [(3, "a", 0, 2.0)], fan_out_stats
    )
    assert len(crashes) == 2
    assert_rows(
        changelog.read(),
        [
            (True, "a", 1, 1.0),
            (True, "b", 1, 1.0),
            (False, "a", 1, 1.0),
            (True, "a", 2, 2.0),
        ],
    )
    assert_rows(table.read(), collect_rows(net_retract_log(changelog.read())))


def test_merge_deduplicates_redelivered_readings(spark, operator):
    initial_stats_df = create_df(spark, STATS_SCHEMA, [("a", 10, 5.0)])
    readings = [(5, "a", 0, 7.0), (6, None, 0, 1.0)]
    for rows in (readings * 2, [(1, "a", 0, 1.0), *readings], []):
        table = operator.run_on_rows(
            "sensor_readings", rows, merge_new_readings, initial_stats_df
        )
    assert_rows(table.read(), [("a", 12, 7.0)])
    assert_rows(operator.side_output("quarantine").select("seq"), [(6,)])


def test_merge_scans_backlog_once_each_for_deduplication_quarantine_and_totals(
    spark, operator, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    original_admit = BitmapDeduplicator.admit
    monkeypatch.setattr(
        BitmapDeduplicator,
        "admit",
        lambda self, df, batch: original_admit(
            self, with_read_counter(df, read_counter), batch
        ),
    )
    initial_stats_df = create_df(spark, STATS_SCHEMA, [("a", 10, 5.0)])
    table = operator.run_on_rows(
        "sensor_readings", [(1, "a", 0, 7.0)], merge_new_readings, initial_stats_df
    )
    assert_rows(table.read(), [("a", 11, 7.0)])
    assert read_counter.value == 3


def test_edge_case_readings_are_merged_or_quarantined_exactly_once(
    spark, operator, as_if_big, crashes
):
    initial_stats_df = create_df(
        spark, STATS_SCHEMA, [("a", None, None), ("idle", None, None)]
    )
    null_id_rows = [(2, None, 7, 1.0), (3, None, None, None)]
    readings = [(-1, "a", None, None), (1 << 40, "", 0, math.nan), *null_id_rows]
    for rows in ([], readings * 2, [(4, "", 0, 9.0), (5, "A", 0, 2.0), *readings]):
        table = operator.run_on_rows(
            "sensor_readings", rows, merge_new_readings, initial_stats_df
        )
    assert_rows(
        table.read(),
        [("a", 1, None), ("idle", None, None), ("", 2, math.nan), ("A", 1, 2.0)],
    )
    assert_rows(operator.side_output("quarantine").drop("commit"), null_id_rows)
    assert len(crashes) == 2


def test_resuming_from_committed_offsets_redelivers_no_messages(
    spark, operator, tmp_path
):
    start_offsets_df = create_df(
        spark,
        "partition_no BIGINT, next_offset BIGINT",
        [(0, 4), (1, None), (2, 99), (7, 3)],
    )
    messages = [
        (partition, offset, MIDNIGHT) for partition in range(4) for offset in (3, 5)
    ]
    delivered, committed_offsets = operator.run_on_rows(
        "sensor_messages", messages, resume_consumer, start_offsets_df
    )
    assert_rows(
        delivered.read().select("partition_no", "msg_offset"),
        [(0, 5), (1, 3), (1, 5), (3, 3), (3, 5)],
    )
    assert_rows(committed_offsets.read(), [(0, 6), (1, 6), (2, 99), (3, 6), (7, 3)])
    with Job(spark, str(tmp_path / "successor")) as job:
        redelivered, _ = resume_consumer(
            job, stream_topic(spark, str(operator.inbox)), committed_offsets.read()
        )
    assert_rows(redelivered.read(), [])


def test_hourly_changelog_emits_when_window_closes(operator):
    changelog = operator.run_on_rows(
        "sensor_readings", [(1, "a", 0, 1.0, at(0.1))], log_hourly_changes
    )
    assert_rows(changelog.read(), [])
    second_batch = [(2, "a", 0, 2.0, at(0.9)), (3, "a", 0, 0.0, at(1))]
    changelog = operator.run_on_rows(
        "sensor_readings", second_batch, log_hourly_changes
    )
    first_hour_changes = [("a", at(0), True, 2, 2.0)]
    assert_rows(changelog.read(), first_hour_changes)
    for _ in range(2):
        changelog.close()
        assert_rows(
            changelog.read(),
            [
                *first_hour_changes,
                ("a", at(1), False, 2, 2.0),
                ("a", at(1), True, 3, 2.0),
            ],
        )


def test_ongoing_inactivity_gap_is_reported_with_null_end(operator):
    first_batch = [(1, "a", 0, 0.0, at(0)), (2, None, 0, 0.0, at(7))]
    gaps = operator.run_on_rows("sensor_readings", first_batch, keep_silences)
    assert_rows(gaps.read(), [("a", at(0), None)])
    operator.run_on_rows("sensor_readings", [(3, "a", 0, 0.0, at(8))], keep_silences)
    assert_rows(gaps.read(), [("a", at(0), at(8))])


def test_idle_sensor_state_expires(operator):
    expected_by_batch = {
        ((1, "a", 0, 9.0, at(0)), (2, "b", 0, 1.0, at(6))): [
            ("a", 1, 9.0),
            ("b", 1, 1.0),
        ],
        ((3, None, 0, 0.0, at(7)),): [("b", 1, 1.0)],
        ((4, "a", 0, 2.0, at(8)),): [("a", 1, 2.0), ("b", 1, 1.0)],
    }
    for rows, expected in expected_by_batch.items():
        active_stats = operator.run_on_rows("sensor_readings", rows, keep_active_stats)
        assert_rows(active_stats.read().drop("first", "last"), expected)


def test_late_record_merges_two_sessions(operator):
    operator.run_on_rows(
        "person_records", [("u", None, 0), ("u", None, 3_600_000)], keep_sessions
    )
    sessions = operator.run_on_rows(
        "person_records", [("u", None, 1_800_000)], keep_sessions
    )
    assert_rows(sessions.read(), [("u", 0, 3_600_000, 3)])


def test_event_windows_keep_all_readings_within_allowed_lateness(operator):
    arrived_at = at(1) + timedelta(minutes=10, milliseconds=-1)
    arrival_millis = 90_599_999
    operator.run_on_rows(
        "sensor_readings",
        [(1, "a", arrival_millis + 600_000, 1.0, arrived_at)],
        keep_event_windows,
    )
    for seq in (2, 4):
        rows = [
            (seq, "a", arrival_millis - 600_000, 2.0, arrived_at),
            (seq + 1, "a", arrival_millis - 600_001, 3.0, arrived_at),
        ]
        hourly_windows = operator.run_on_rows(
            "sensor_readings", rows, keep_event_windows
        )
    assert_rows(
        hourly_windows.read(), [("a", 86_400_000, 2, 2.0), ("a", 90_000_000, 1, 1.0)]
    )
    assert_rows(
        operator.side_output("set_aside").select("seq", "fault"),
        [(3, "late"), (5, "late")],
    )


def test_append_sink_rejects_updating_result(operator):
    with pytest.raises(UpdatingResultError):
        operator.run_on_rows(
            "person_records",
            [],
            lambda job, df: job.append("counts", df.groupBy("ts").count()),
        )


def test_job_with_trigger_interval_picks_up_new_files(spark, operator):
    with Job(spark, str(operator.folder), every="50 milliseconds") as job:
        totals = count_words(job, str(operator.inbox))
        for file_number in (1, 2):
            (operator.inbox / ".unfinished").write_text("word")
            (operator.inbox / ".unfinished").rename(
                operator.inbox / f"{file_number}.txt"
            )
            job.queries[0].processAllAvailable()
            job.queries[0].processAllAvailable()
            assert_rows(totals.read(), [("word", file_number)])
        job.stop()


def test_job_restores_spark_session_state(spark, operator):
    original_conf = spark.conf.getAll
    operator.run_on_text("a", count_words)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_interleaved_files_are_processed_in_order_regardless_of_batch_size(
    spark, operator
):
    for seq_numbers in ([2, 4], [1, 3]):
        append_parquet_file(
            operator.inbox,
            SCHEMAS["sensor_readings"],
            [(seq, "a", 0, float(seq)) for seq in seq_numbers],
        )
    with temporary_settings(spark, {FILES_PER_BATCH_KEY: "1"}):
        main(
            [
                "run",
                "log_record_highs",
                f"--readings={operator.inbox}",
                f"--folder={operator.folder}",
            ]
        )
    assert_rows(
        operator.side_output("alerts").select("seq", "previous_max"),
        [(1, None), (2, 1.0), (3, 2.0), (4, 3.0)],
    )


@pytest.mark.parametrize(
    "start",
    [
        log_sensor_changes,
        log_hourly_changes,
        log_first_deliveries,
        keep_silences,
        keep_active_stats,
    ],
)
def test_ordered_jobs_reject_out_of_order_rows(operator, start):
    output = operator.run_on_rows(
        "sensor_readings", [(2, "a", 2, 1.0, at(2)), (9, "a", 9, 1.0, at(9))], start
    )
    rows_before = collect_rows(output.read())
    with pytest.raises(StreamingQueryException, match="out of order"):
        operator.run_on_rows("sensor_readings", [(1, "a", 1, 5.0, at(1))], start)
    assert_rows(output.read(), rows_before)


def test_deduplicates_across_batches_with_same_processing_time(operator, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: F.timestamp_millis(F.lit(0)))
    for rows in ([(1, "a", 0, 1.0)], [(2, "a", 0, 1.0), (3, "b", 0, 1.0)]):
        log = operator.run_on_rows("sensor_readings", rows, log_first_deliveries)
    assert_rows(log.read().select("seq"), [(1,), (3,)])


def test_deduplication_scans_backlog_once_without_caching(spark, operator, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)
    cached_rdds = []
    original_each_batch = Job.each_batch

    def instrumented_each_batch(job, name, stream, step, *args, **kwargs):
        def instrumented_step(df, batch):
            step(with_read_counter(df, read_counter), batch)
            cached_rdds.extend(spark.sparkContext._jsc.getPersistentRDDs())

        original_each_batch(job, name, stream, instrumented_step, *args, **kwargs)

    monkeypatch.setattr(Job, "each_batch", instrumented_each_batch)
    operator.run_on_rows(
        "sensor_readings",
        [(seq, "a", seq, 1.0) for seq in range(5)],
        log_first_deliveries,
    )
    assert (read_counter.value, cached_rdds) == (5, [])


def test_deduplication_handles_edge_cases_across_replays_and_duplicate_only_batches(
    operator, crashes
):
    originals = [
        (1, None, None, None, at(1)),
        (2, "a", 0, math.nan, None),
        (3, "", 0, -0.0, at(3)),
    ]
    duplicates = [
        (4, None, None, None, at(4)),
        (5, "a", 0, math.nan, at(5)),
        (6, "", 0, 0.0, at(6)),
    ]
    new_reading = (7, "A", 0, math.nan, at(7))
    for rows in (
        [],
        originals * 2,
        duplicates,
        [new_reading, (None, "b", 0, 1.0, at(8))],
    ):
        log = operator.run_on_rows("sensor_readings", rows, log_first_deliveries)
    assert len(crashes) == 2
    assert_rows(log.read(), [*originals, new_reading])


def test_deduplication_with_trigger_interval_writes_one_file_per_small_batch(
    spark, operator
):
    schema = SCHEMAS["sensor_readings"]
    # The second batch contains only duplicates.
    for first_seq, batch_size in ((0, 50), (50, 50), (100, 60)):
        append_parquet_file(
            operator.inbox,
            schema,
            [(first_seq + ts, "a", ts, 1.0) for ts in range(batch_size)],
        )
        with Job(spark, str(operator.folder), every="50 milliseconds") as job:
            log = log_first_deliveries(
                job, stream_files(spark, str(operator.inbox), "parquet", schema)
            )
            job.queries[0].processAllAvailable()
            job.stop()
    assert (log.read().count(), len(log.read().inputFiles())) == (60, 3)


def test_late_record_recomputes_only_adjacent_sessions(operator, monkeypatch):
    operator.run_on_rows(
        "person_records",
        [("u", None, hour * 3_600_000) for hour in range(50)],
        keep_sessions,
    )
    input_counts = []
    original_merge_spans = windows.merge_spans
    monkeypatch.setattr(
        windows,
        "merge_spans",
        lambda *args: input_counts.append(args[0].count())
        or original_merge_spans(*args),
    )
    sessions = operator.run_on_rows(
        "person_records", [("u", None, 1_800_000)], keep_sessions
    )
    assert (input_counts, sessions.read().count()) == ([3], 49)


@pytest.mark.parametrize(
    ("start", "table", "row"),
    [
        (forward_matching_people, "person_records", ("uid_1", "ann", 1)),
    ],
)
def test_append_jobs_recover_from_crash_before_checkpoint_commit(
    operator, start, table, row
):
    operator.run_on_rows(table, [row], start)
    [commit_file] = operator.folder.glob("checkpoints/*/commits/0")
    commit_file.unlink()
    output = operator.run_on_rows(table, [row, row], start)
    assert [
        progress["batchId"] for progress in operator.job.queries[0].recentProgress
    ] == [0, 1]
    assert output.read().count() == 3


def test_compaction_retains_recent_tombstones_and_is_idempotent(
    spark, operator, tmp_path
):
    entries = [
        (0, b"a", b"old"),
        (0.9, b"a", None),
        (1, b"b", None),
        (25, b"", b""),
        (25, None, b"keyless"),
    ]
    append_parquet_file(
        operator.inbox,
        MESSAGE_SCHEMA,
        [
            (0, offset, at(hour), *message)
            for offset, (hour, *message) in enumerate(entries)
        ],
    )
    compacted = operator.run(compact_topic, str(operator.inbox), str(tmp_path / "once"))
    assert_rows(compacted.read().select("msg_offset"), [(2,), (3,)])
    assert_rows(operator.side_output("quarantine").select("msg_value"), [(b"keyless",)])
    assert_rows(
        compact_topic(Job(spark), compacted.path, str(tmp_path / "twice")).read(),
        collect_rows(compacted.read()),
    )


def test_job_directory_defaults_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or storage.shared_root(spark)
    assert Job(spark).folder.startswith(checkpoint_dir)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_replay_files_cleans_up_staged_files(spark, recorded):
    staging_dir = replay_files(
        spark, recorded, "sensor_lines", lambda job, input_dir: input_dir
    )
    assert storage.HadoopDirectory(spark, staging_dir).names() == []


def test_cli_runs_jobs_and_queries(spark, operator, tmp_path, recorded):
    append_parquet_file(
        operator.inbox, SCHEMAS["person_records"], [("a1", None, 1), ("b1", None, 2)]
    )
    options = [
        f"--people={operator.inbox}",
        "--pattern=a_",
        f"--folder={operator.folder}",
    ]
    main(["run", "forward_matching_people", *options])
    assert_rows(operator.side_output("people"), [("a1", None, 1)])
    main(
        [
            "query",
            "topic_offset_range",
            "--data-dir",
            recorded,
            "--output",
            str(tmp_path / "ranges"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "ranges")).count() > 0
