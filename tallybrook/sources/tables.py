"""Readers for recorded streams and exports, each stored in the data directory as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.session import get_size_conf_bytes
from tallybrook.sources.files import stream_files
from tallybrook.sources.topics import MESSAGE_SCHEMA
from tallybrook.storage import HadoopDirectory

SCHEMAS = {
    "sensor_readings": "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, arrived_at TIMESTAMP_NTZ",
    "sensor_lines": "file_name STRING, line_no BIGINT, line STRING",
    "sensor_messages": MESSAGE_SCHEMA,
    "person_messages": MESSAGE_SCHEMA,
    "user_count_messages": MESSAGE_SCHEMA,
    "person_records": "user_id STRING, user_name STRING, ts BIGINT",
    "socket_lines": "seq BIGINT, arrived_at TIMESTAMP_NTZ, line STRING",
    "stats_changes": "change_no BIGINT, is_add BOOLEAN, id STRING, cnt BIGINT, max_temp DOUBLE",
    "stored_sensor_stats": "id STRING, cnt BIGINT, max_temp DOUBLE",
    "offset_commits": """
        commit_no BIGINT, group_id STRING, topic STRING, partition_no BIGINT, next_offset BIGINT,
        committed_at TIMESTAMP_NTZ
    """,
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read the table across all cores for expensive per-row work. Only tables with few splits are shuffled."""
    df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = get_size_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes", "128m"
    )
    num_splits = max(
        len(df.inputFiles()),
        HadoopDirectory(spark, table_path(data_dir, table)).size() // split_bytes,
    )
    return df.repartition(num_cores) if 2 * num_splits <= num_cores else df


def stream_table(
    spark: SparkSession, data_dir: str, table: str, limited: bool = True
) -> DataFrame:
    """Stream the table's files in place. If ``limited`` is false, they are read as a single micro-batch."""
    return stream_files(
        spark, table_path(data_dir, table), "parquet", SCHEMAS[table], limited
    )
