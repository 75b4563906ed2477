"""Topic readers that use Kafka if brokers are given, or a Parquet file or directory of messages otherwise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallybrook.functions.times import to_utc_ntz
from tallybrook.sources.files import stream_files

MESSAGES_PER_BATCH_KEY = "spark.tallybrook.messagesPerBatch"

POSITION_COLUMNS = ("partition_no", "msg_offset")
MESSAGE_SCHEMA = """
    partition_no BIGINT, msg_offset BIGINT, appended_at TIMESTAMP_NTZ, msg_key BINARY, msg_value BINARY,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>
"""


def read_topic(
    spark: SparkSession,
    topic: str,
    brokers: str | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Read all messages currently in the topic."""
    if brokers:
        return _load_kafka(spark.read, build_kafka_options(topic, brokers, group_id))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic, recursiveFileLookup=True)


def stream_topic(
    spark: SparkSession,
    topic: str,
    brokers: str | None = None,
    group_id: str | None = None,
    limited: bool = True,
) -> DataFrame:
    """Stream the topic from its earliest offsets. If ``limited`` is false, each micro-batch reads all new messages."""
    if brokers:
        rate_limit = (
            {
                "maxOffsetsPerTrigger": spark.conf.get(
                    MESSAGES_PER_BATCH_KEY, "1000000000"
                )
            }
            if limited
            else {}
        )
        return _load_kafka(
            spark.readStream,
            {**build_kafka_options(topic, brokers, group_id), **rate_limit},
        )
    return stream_files(spark, topic, "parquet", MESSAGE_SCHEMA, limited)


def build_kafka_options(
    topic: str, brokers: str, group_id: str | None
) -> dict[str, str]:
    """Build Kafka reader options. ``group_id`` is a prefix because each query in a job must read every message."""
    options = {
        "kafka.bootstrap.servers": normalize_brokers(brokers),
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    return {**options, "groupIdPrefix": group_id} if group_id else options


def normalize_brokers(brokers: str) -> str:
    """Convert semicolon-separated broker addresses to the comma-separated format that Kafka expects."""
    return brokers.replace(";", ",")


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "headers",
    )


def _load_kafka(
    reader: DataFrameReader | DataStreamReader, options: Mapping[str, str]
) -> DataFrame:
    return from_kafka_columns(reader.format("kafka").options(**options).load())
