from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybrook.operators.skew import MIN_SLICE_ROWS_CONF
from tallybrook.session import build_session, temporary_settings
from tallybrook.sinks.console import CONSOLE_CONF_KEY
from tallybrook.sources.files import FILES_PER_BATCH_KEY
from tallybrook.sources.tables import stream_table, table_path
from tests.awkward import generate_edge_case_tables, write_tables
from tests.crashes import crash_and_restart_jobs
from tests.printing import ExecutorOutput

# Force small test inputs through the code paths meant for large data.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def executor_log(tmp_path_factory):
    return tmp_path_factory.mktemp("executor") / "stderr"


@pytest.fixture(scope="session")
def spark(tmp_path_factory, executor_log):
    conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tallybrook-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    java = session._jvm.java
    java.lang.System.setErr(
        java.io.PrintStream(java.io.FileOutputStream(str(executor_log)), True)
    )
    yield session
    session.stop()


@pytest.fixture
def executor_output(spark, executor_log):
    return ExecutorOutput(spark, executor_log)


@pytest.fixture
def terminal(spark, capsys):
    """Route console sink output to the driver and capture it."""
    with temporary_settings(spark, {CONSOLE_CONF_KEY: "driver"}):
        yield capsys


@pytest.fixture
def as_if_big(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def crashes(monkeypatch):
    return crash_and_restart_jobs(monkeypatch)


@pytest.fixture(scope="session")
def recorded():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def blank(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("blank"), {})


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def awkward(spark, awkward_folder, as_if_big, crashes):
    """Provide the edge-case dataset, with one file per micro-batch, injected crashes and a time zone with DST."""
    with temporary_settings(
        spark,
        {FILES_PER_BATCH_KEY: "1", "spark.sql.session.timeZone": "America/New_York"},
    ):
        yield awkward_folder


@pytest.fixture(params=["recorded", "awkward", "blank"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def arrive_in_parts(monkeypatch, tmp_path):
    """Return a function that makes replayed tables arrive as three consecutive files, sorted by the given columns."""

    def patch_stream_table(order_by):
        def stream_sorted_parts(spark, data_dir, table, limited):
            sorted_table = pq.read_table(table_path(data_dir, table)).sort_by(
                [(name, "ascending") for name in order_by]
            )
            table_dir = Path(table_path(tmp_path, table))
            rows_per_file = len(sorted_table) // 3 + 1
            table_dir.mkdir()
            for part in range(3):
                pq.write_table(
                    sorted_table.slice(part * rows_per_file, rows_per_file),
                    table_dir / f"{part}.parquet",
                )
                os.utime(table_dir / f"{part}.parquet", (part + 1, part + 1))
            return stream_table(spark, tmp_path, table)

        monkeypatch.setattr(
            "tallybrook.streaming.replay.stream_table", stream_sorted_parts
        )

    return patch_stream_table
