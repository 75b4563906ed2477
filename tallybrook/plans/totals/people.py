"""Filters and aggregations over typed person records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.times import millis_to_date, is_plausible_millis
from tallybrook.operators.running import Accumulator
from tallybrook.sinks.keyed_table import KeyedTable
from tallybrook.sinks.log import ParquetTable
from tallybrook.sources.tables import read_table
from tallybrook.streaming.job import Job
from tallybrook.streaming.publish import publish_aggregate
from tallybrook.streaming.replay import replay

USER_AGGREGATIONS = {"cnt": Accumulator.SUM, "max_ts": Accumulator.MAX}

# Each Theta sketch retains the 2^14 lowest user id hashes: 128 KB at most, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def aggregate_user_stats(people: DataFrame) -> DataFrame:
    """Compute each user's count of non-null names (``cnt``) and latest timestamp over all records (``max_ts``)."""
    return people.groupBy("user_id").agg(
        F.count("user_name").alias("cnt"), F.max("ts").alias("max_ts")
    )


def to_user_stat_increments(people: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each record to its ``cnt`` and ``max_ts`` increments, to be combined with ``USER_AGGREGATIONS``."""
    count_increment = F.col("user_name").isNotNull().cast("long")
    return people.select(
        *passthrough_cols,
        "user_id",
        count_increment.alias("cnt"),
        F.col("ts").alias("max_ts"),
    )


def person_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's count of records with a name, and latest timestamp."""
    return aggregate_user_stats(read_table(spark, data_dir, "person_records"))


def get_valid_activity(people: DataFrame) -> DataFrame:
    """Return the records that have a user id and a plausible timestamp."""
    return people.where(F.col("user_id").isNotNull() & is_plausible_millis(F.col("ts")))


def forward_matching_people(
    job: Job, people: DataFrame, pattern: str = "uid_%"
) -> ParquetTable:
    """Append the records whose user id matches the LIKE ``pattern``, where ``_`` matches any single character."""
    return job.append("people", people.where(F.col("user_id").like(pattern)))


def person_filter_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the person records through :func:`forward_matching_people` and return its output."""
    return replay(spark, data_dir, "person_records", forward_matching_people).read()


@dataclass(frozen=True)
class ActiveUserSketches:
    """Daily Theta sketches, read as one distinct-user estimate per day plus an overall row with a null day."""

    sketches: KeyedTable

    def read(self) -> DataFrame:
        daily_df = self.sketches.read()
        overall_df = daily_df.agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.theta_union_agg("sketch", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        rollup_df = daily_df.unionByName(overall_df, allowMissingColumns=True)
        return rollup_df.select(
            "activity_day", "records", F.theta_sketch_estimate("sketch").alias("users")
        )


def sketch_active_users(job: Job, people: DataFrame) -> ActiveUserSketches:
    """Maintain a daily record count and user sketch, whose estimate is unaffected by order and duplicates."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    daily_df = (
        get_valid_activity(people)
        .groupBy(millis_to_date(F.col("ts")).alias("activity_day"))
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )
    sketches = job.table("sketches", daily_df.schema, ["activity_day"])
    publish_aggregate(job, daily_df, sketches.keys, upsert_to=[sketches])
    return ActiveUserSketches(sketches)


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users in the person records, per day and overall."""
    return replay(spark, data_dir, "person_records", sketch_active_users).read()
