"""Line readers for text files and sockets, and a generic file stream reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.frames import Schema
from tallybrook.session import get_size_conf_bytes
from tallybrook.storage import HadoopDirectory

BYTES_PER_BATCH_KEY = "spark.tallybrook.bytesPerBatch"
FILES_PER_BATCH_KEY = "spark.tallybrook.filesPerBatch"

# Sort key for the blocks of a text file stream: file modification time, then file path, then block offset.
BLOCK_ORDER_COLUMNS = ("written_at", "file_name", "block_start")

_DEFAULT_BYTES_PER_CORE = 128 * 2**20


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the text files at ``path`` as ``file_name`` and ``line``. The default separators are LF, CRLF and CR."""
    text_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return text_df.select("_metadata.file_path", "value").toDF("file_name", "line")


def stream_lines(
    spark: SparkSession, path: str, line_sep: str | None = None, limited: bool = True
) -> DataFrame:
    """Stream lines like :func:`read_lines`, picking up new files and including the ``BLOCK_ORDER_COLUMNS``."""
    text_df = stream_files(
        spark, path, "text", "value STRING", limited, lineSep=line_sep
    )
    metadata_columns = [
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    ]
    return text_df.select(*metadata_columns, "value").toDF(*BLOCK_ORDER_COLUMNS, "line")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream each ``line`` sent by a server. Sockets are not replayable, so jobs reading them cannot be resumed."""
    # Use one partition per connection; spreading lines across partitions would lose their order.
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
        .toDF("line")
    )


def stream_files(
    spark: SparkSession,
    path: str,
    format_name: str,
    schema: Schema,
    limited: bool = True,
    **options: str | None,
) -> DataFrame:
    """Stream a file, or a directory recursively. If ``limited`` is false, each micro-batch reads all new files."""
    if HadoopDirectory(spark, path).is_file():
        # The file source accepts a directory or a glob but not a single file path, so convert it to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # By default, Spark ignores files that are moved in with a modification time more than a week old.
    reader_options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    reader_options.update(
        (key, value) for key, value in options.items() if value is not None
    )
    if limited and _get_files_per_batch(spark):
        reader_options["maxFilesPerTrigger"] = _get_files_per_batch(spark)
    elif limited:
        reader_options["maxBytesPerTrigger"] = _get_bytes_per_batch(spark)
    return (
        spark.readStream.format(format_name)
        .schema(schema)
        .options(**reader_options)
        .load(path)
    )


def _get_files_per_batch(spark: SparkSession) -> int:
    return int(spark.conf.get(FILES_PER_BATCH_KEY, "0"))


def _get_bytes_per_batch(spark: SparkSession) -> int:
    default = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return get_size_conf_bytes(spark, BYTES_PER_BATCH_KEY, str(default))
