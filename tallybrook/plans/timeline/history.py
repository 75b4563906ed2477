"""Batch analysis of recorded streams: reading lateness and user name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.text import extract_site
from tallybrook.functions.times import epoch_millis, is_plausible_millis
from tallybrook.operators.changelog import changed_steps
from tallybrook.operators.percentiles import exact_percentiles
from tallybrook.operators.running import Accumulator, running
from tallybrook.plans.totals.people import get_valid_activity
from tallybrook.sources.tables import read_table
from tallybrook.storage import materialize


def compute_lateness_profile(readings: DataFrame) -> DataFrame:
    """Compute per-site counts of timestamped, ``untimed`` and ``early`` readings, and exact lateness percentiles.

    Lateness is the arrival time minus ``ts``.
    """
    lateness = F.when(
        is_plausible_millis(F.col("ts")),
        epoch_millis(F.col("arrived_at")) - F.col("ts"),
    )
    lateness_df = readings.where("id IS NOT NULL").select(
        extract_site(F.col("id")).alias("site"), lateness.alias("lateness")
    )
    counts = lateness_df.groupBy("site").agg(
        F.count("lateness").alias("cnt"),
        F.count_if(F.isnull("lateness")).alias("untimed"),
        F.count_if(F.col("lateness") < 0).alias("early"),
    )
    percentiles = {
        "p50_ms": 50,
        "p90_ms": 90,
        "p95_ms": 95,
        "p99_ms": 99,
        "max_ms": 100,
    }
    return counts.join(
        exact_percentiles(lateness_df, "site", "lateness", percentiles), "site", "left"
    )


def sensor_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-site lateness of the recorded readings, to help choose a watermark or tolerance."""
    return compute_lateness_profile(read_table(spark, data_dir, "sensor_readings"))


def build_name_history(people: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user names, numbered by ``version_no``. The current version has no ``valid_to``.

    Ties on timestamp resolve to the greatest name. Reverting to an earlier name starts a new version.
    """
    key_cols = ["user_id"]
    names = (
        get_valid_activity(people)
        .groupBy(*key_cols, "ts")
        .agg(F.max("user_name").alias("user_name"))
        .dropna()
    )
    changes = changed_steps(
        running(materialize(names), key_cols, ["ts"], {"user_name": Accumulator.LAST})
    )
    version_starts = materialize(
        changes.select(*key_cols, F.lit(1).alias("version_no"), "user_name", "ts")
    )
    versions = running(
        version_starts, key_cols, ["ts"], {"version_no": Accumulator.SUM}
    ).select(*version_starts.columns)
    version_ends = versions.select(
        *key_cols,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("ts").alias("valid_to"),
    )
    return versions.withColumnRenamed("ts", "valid_from").join(
        version_ends, [*key_cols, "version_no"], "left"
    )


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's names in the person records, with their validity periods."""
    return build_name_history(read_table(spark, data_dir, "person_records"))
