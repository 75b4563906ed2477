"""Serialization of typed records as CSV, JSON, Avro and raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.frames import parse_schema
from tallybrook.functions.avro import avro_record, avro_string
from tallybrook.functions.csv import format_csv_record
from tallybrook.functions.json import json_document
from tallybrook.operators.faults import (
    constraint_checks,
    filter_faulty,
    flag_faults,
    filter_valid,
)
from tallybrook.operators.messages import decode
from tallybrook.plans.sensors import READING_SCHEMA
from tallybrook.sinks.topics import Topic, TopicTable
from tallybrook.sources.tables import read_table
from tallybrook.storage import new_scratch_path

KEYED_PERSON_SCHEMA = "user_id STRING NOT NULL, user_name STRING, ts BIGINT"


def person_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each person record as a CSV message, preserving its text losslessly."""
    people = read_table(spark, data_dir, "person_records")
    return people.select(format_csv_record(people.schema).alias("message"))


def reading_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each reading as a JSON document and return it with the fields parsed back from it."""
    schema = parse_schema(READING_SCHEMA)
    documents = read_table(spark, data_dir, "sensor_readings").select(
        "seq", json_document(schema).alias("doc")
    )
    return decode(documents, "doc", schema, "json")


def encode_people_as_avro(people: DataFrame, quarantine_path: str) -> DataFrame:
    """Add an Avro ``msg_key`` and ``msg_value``. Records without a user id are written to ``quarantine_path``."""
    schema = parse_schema(KEYED_PERSON_SCHEMA)
    flagged_df = flag_faults(people, constraint_checks(schema))
    filter_faulty(flagged_df).write.parquet(quarantine_path)
    return filter_valid(flagged_df).withColumns(
        {"msg_key": avro_string(F.col("user_id")), "msg_value": avro_record(schema)}
    )


def person_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded Avro key and value of each person record that has a user id."""
    messages = encode_people_as_avro(
        read_table(spark, data_dir, "person_records"),
        new_scratch_path(spark, "quarantine"),
    )
    return messages.select(
        "user_id",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def raw_line_topic(topic: Topic) -> TopicTable:
    """Return a topic table with ``seq`` as a decimal string key and the raw bytes of ``line`` as the value."""
    return TopicTable(
        topic,
        "seq BIGINT, line STRING",
        ["seq"],
        value_format="raw",
        value_columns=["line"],
    )


def line_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded lines to a topic in raw format and read them back."""
    topic = Topic(spark, new_scratch_path(spark, "topic"))
    raw_line_topic(topic).write(read_table(spark, data_dir, "socket_lines"), "lines")
    return topic.read().select(
        F.col("msg_key").cast("string").cast("long").alias("seq"),
        F.hex("msg_value").alias("value_hex"),
        F.octet_length("msg_value").cast("long").alias("n_bytes"),
    )
