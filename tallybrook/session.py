"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM never JIT-compiles methods over 8000 bytes, a size that whole-stage codegen can reach parsing a wide record.
JIT_FRIENDLY_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Generated classes are cached per class loader, and artifact isolation gives every streaming query its own loader.
# A single micro-batch can also need more than the 100 classes that Spark caches by default.
_CODEGEN_CACHE_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "tallybrook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session with the web UI disabled. The library also works in any other classic session."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **JIT_FRIENDLY_CODEGEN_CONF,
        **_CODEGEN_CACHE_CONF,
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_conf_bytes(spark: SparkSession, key: str, default: str) -> int:
    """Return a size setting such as ``64m`` in bytes, or -1 for negative values, which disable a feature."""
    raw_value = spark.conf.get(key, default).strip()
    if raw_value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        raw_value
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
