"""File utilities built on the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Falls back to the SparkContext's checkpoint directory, then to a directory in the SQL warehouse.
    A cluster whose warehouse is on a local disk must configure the directory explicitly.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        warehouse_dir = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(f"{warehouse_dir}/quayside-shared")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A temporary directory created under the shared directory. Deletes are restricted to this directory."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = qualify_path(spark, new_scratch_path(spark, prefix))
        fs, hadoop_path = _resolve_path(spark, self._path)
        fs.mkdirs(hadoop_path)

    @property
    def path(self) -> str:
        return self._path

    def remove(self, path: str) -> tuple[int, int]:
        """Delete the directory or a path inside it, and return the number of files and bytes deleted."""
        if not f"{qualify_path(self._spark, path)}/".startswith(f"{self._path}/"):
            raise ValueError(f"{path} is not in {self._path}")
        fs, hadoop_path = _resolve_path(self._spark, path)
        if not fs.exists(hadoop_path):
            return 0, 0
        summary = fs.getContentSummary(hadoop_path)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"could not remove {path}")
        return summary.getFileCount(), summary.getLength()


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory for a job's intermediate tables, and delete it on exit."""
    scratch_dir = ScratchDirectory(spark, prefix)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove(scratch_dir.path)
