"""Detection of duplicate files that were redelivered under a different name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.operators.lookup import LookupTable
from tallybrook.operators.running import Accumulator, running
from tallybrook.sources.tables import read_table
from tallybrook.storage import materialize

# Fifteen hexadecimal digits fit in a signed 64-bit integer.
_DIGITS, _PARTS = 15, 4


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each ``file_name`` to the smallest name among the files with identical lines in ``line_no`` order.

    A file's fingerprint is the XOR of 240 bits of the SHA-256 of each line and its rank. It is sensitive to line
    order but can be aggregated in any order, so a large file never has to be collected in a single task.
    """
    ranked_df = running(
        lines.withColumn("rank", F.lit(1)),
        ["file_name"],
        ["line_no"],
        {"rank": Accumulator.SUM},
    )
    hashed_df = ranked_df.withColumn(
        "digest", F.sha2(F.concat_ws(":", "rank", "line"), 256)
    )
    digest_parts = [
        F.conv(F.substring("digest", 1 + _DIGITS * i, _DIGITS), 16, 10).cast("long")
        for i in range(_PARTS)
    ]
    content_aggs = {
        "line_count": F.count("*"),
        "fingerprint": F.array(*map(F.bit_xor, digest_parts)),
    }
    fingerprints = materialize(
        hashed_df.groupBy("file_name").agg(
            *[expr.alias(name) for name, expr in content_aggs.items()]
        )
    )
    originals = LookupTable.materialized(
        fingerprints.groupBy(*content_aggs).agg(
            F.min("file_name").alias("original_name")
        )
    )
    matched_df = originals.join(fingerprints, list(content_aggs)).select(
        "file_name", "line_count", "original_name"
    )
    return matched_df.withColumn(
        "is_resent", F.col("original_name") != F.col("file_name")
    )


def sensor_files_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each archived file that duplicates another, so that a load can skip it."""
    return find_duplicate_files(read_table(spark, data_dir, "sensor_lines"))
