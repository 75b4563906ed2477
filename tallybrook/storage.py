"""Directory utilities for the file system shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallybrook.session import is_local_mode


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybrook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    root, _, name = new_scratch_path(spark, label).rpartition("/")
    HadoopDirectory(spark, f"{root}/{name}").create()
    try:
        yield f"{root}/{name}"
    finally:
        HadoopDirectory(spark, root).remove(name)


def materialize(
    df: DataFrame, base_dir: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the result survives executor loss.

    For temporary data, pass a :func:`scratch_folder` as ``base_dir`` so the files are deleted with it.
    ``compression`` is a Parquet codec and defaults to the session's codec.
    """
    spark = df.sparkSession
    path = f"{base_dir or shared_root(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class HadoopDirectory:
    """Wrapper for the Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the path is on a local disk or network mount, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of this path, including subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._root))
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def write(self, name: str, content: bytes) -> str:
        """Create the file ``name``, which must not already exist, and return its URI."""
        path = self._files.makeQualified(self._new_path(self._root, name))
        with closing(self._files.create(path, False)) as stream:
            stream.write(content)
        return path.toString()

    def move(self, name: str, destination: str) -> None:
        """Rename the entry ``name`` to the full path ``destination``, which must not already exist."""
        target = self._new_path(destination)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._root, name), target
        ):
            raise OSError(f"Could not move {self.path}/{name} to {destination}.")

    def remove(self, name: str) -> None:
        self._files.delete(self._new_path(self._root, name), True)
