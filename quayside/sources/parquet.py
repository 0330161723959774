"""Read and write compressed Parquet tables. Reads always use an explicit schema."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.types import StructType

from quayside.filesystem import exists, size_in_bytes
from quayside.functions.literals import create_empty_df
from quayside.model import DIMENSIONS
from quayside.runtime import shared_setting

log = logging.getLogger(__name__)

# Maximum input size of a streaming micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# Maximum number of open partition files per task, and the buffer size for each.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024

_NAME_COLUMNS = {
    name
    for columns in DIMENSIONS.values()
    for name in columns
    if name.endswith("_name")
}


class WriteReport(NamedTuple):
    """Number of rows written and the table size after the write."""

    path: str
    n_rows: int
    n_bytes: int


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by ``partition_by`` if any task has too many output partitions to write without a sort.

    Rebalancing bounds each task's input size and splits large partitions across tasks.
    The check scans the partition columns, so they should be cheap to read.
    """
    task_partitions = (
        rows.select(*partition_by).withColumn("task", spark_partition_id()).distinct()
    )
    tasks_over_limit = (
        task_partitions.groupBy("task").count().filter(col("count") >= MAX_OPEN_FILES)
    )
    return rows if tasks_over_limit.isEmpty() else rows.hint("rebalance", *partition_by)


@contextmanager
def table_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer that, within the context, writes each row directly to its partition's file.

    By default, each task first sorts by partition, which buffers its entire decoded input. With concurrent
    writers, a task only sorts its remaining rows on reaching ``MAX_OPEN_FILES`` partitions, spilling as needed.
    Pass input that may reach this limit through :func:`repartition_for_write` first.
    """
    if not partition_by:
        yield rows.write
        return
    with shared_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        yield rows.write.partitionBy(*partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    replace: Literal["table", "partitions"] | None = None,
) -> WriteReport:
    """Write a new table at ``path``. Set ``replace`` to overwrite the table or only the partitions in ``rows``.

    Statistics are disabled for name columns because they are expensive and rows are never sorted by them.
    """
    options = {
        "partitionOverwriteMode": "dynamic" if replace == "partitions" else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "parquet.size.statistics.enabled": False,
        **{
            f"parquet.column.statistics.enabled#{name}": False
            for name in rows.columns
            if name in _NAME_COLUMNS
        },
    }
    observation = Observation()
    with table_writer(
        rows.observe(observation, count("*").alias("n_rows")), partition_by
    ) as writer:
        writer.options(**options).parquet(
            path, "overwrite" if replace else "error", compression="snappy"
        )
    report = WriteReport(
        path, observation.get["n_rows"], size_in_bytes(rows.sparkSession, path)
    )
    log.info("%s: wrote %d rows, now %d bytes", *report)
    return report


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with all columns, including partition columns, in schema order."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read only the given partition ``folders`` of the table at ``path``, without listing the others."""
    if not folders:
        return create_empty_df(spark, schema)
    parsed_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(parsed_schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(*parsed_schema.names)
    )


def list_data_files(spark: SparkSession, table_paths: Iterable[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the tables' data files without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([path for path in table_paths if exists(spark, path)]).drop(
        "content"
    )


def last_write_time(spark: SparkSession, table_paths: Iterable[str]) -> Column:
    return list_data_files(spark, table_paths).agg(F.max("modificationTime")).scalar()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` in micro-batches of bounded size."""
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    # By default Spark skips files over a week older than the newest one, but late files must always be processed.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )
    return reader.schema(schema).parquet(folder)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new table and read it back."""
    write_table(rows, path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)
