"""Tables that support replacing one source file's rows without rewriting the rest.

Each run stages its rows under a new ``batch`` number, then commits by recording in a ledger which batch
contains each file. Readers only see rows that the ledger references. A run that stops between the
two writes has no visible effect, and the next run reuses its batch number and overwrites the staged data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit

from quayside.filesystem import glob, size_in_bytes
from quayside.model import FILE_KEY
from quayside.runtime import broadcast_if_small
from quayside.sources.parquet import WriteReport, read_partitions, write_table
from quayside.sources.versioned import KeyedTable

LOCATION_KEY = [*FILE_KEY, "batch"]
_LOCATION_SCHEMA = "folder_id bigint, file_name string, batch int"


class FileLedger:
    """Manages the tables under ``root``, with one ledger entry of ``metadata_schema`` columns per source file."""

    def __init__(self, spark: SparkSession, root: str, metadata_schema: str):
        self.spark = spark
        self.root = root
        self._entries = KeyedTable(
            spark, f"{root}/ledger", f"{_LOCATION_SCHEMA}, {metadata_schema}", FILE_KEY
        )
        self._extents: dict[int, tuple[int, list[int]]] = {0: (0, [])}

    def read(self, *columns: str) -> DataFrame:
        return self._entries.read(*columns)

    def stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> WriteReport:
        """Stage the rows of complete files. Readers do not see them until :meth:`record` commits those files."""
        batch_path = f"{self.root}/{table}/batch={self._entries.next_version()}"
        return write_table(df, batch_path, partition_by, replace="table")

    def record(self, files: DataFrame) -> None:
        """Commit ``files``, atomically replacing their previous rows with their staged rows, if any.

        A file with a non-null ``batch`` keeps its rows in that batch, and only its metadata is updated.
        """
        staged_batch = lit(self._entries.next_version())
        batch = (
            coalesce("batch", staged_batch)
            if "batch" in files.columns
            else staged_batch
        )
        self._entries.upsert(files.withColumn("batch", batch))

    def rows(self, table: str, schema: str) -> DataFrame:
        """Return the current rows of a table, with their folder ID and file name."""
        locations = broadcast_if_small(self.read("batch"), self._extent()[0])
        return (
            self.batches(table, schema)
            .join(locations, LOCATION_KEY, "left_semi")
            .drop("batch")
        )

    def batches(self, table: str, schema: str) -> DataFrame:
        """Return all rows of the batches that the ledger still references."""
        folders = self._live_folders(table)
        return read_partitions(
            self.spark, f"{self.root}/{table}", folders, f"{_LOCATION_SCHEMA}, {schema}"
        )

    def size_in_bytes(self, table: str) -> int:
        return sum(
            size_in_bytes(self.spark, folder) for folder in self._live_folders(table)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of completed batches and ledger versions that are no longer referenced."""
        retained_batches = {*self._extent()[1], self._entries.next_version()}
        stale_folders = [
            folder
            for folder, batch in self._batch_folders("*").items()
            if batch not in retained_batches
        ]
        return stale_folders + self._entries.superseded_folders()

    def _batch_folders(self, table: str) -> dict[str, int]:
        return {
            folder: int(folder.rpartition("=")[2])
            for folder in glob(self.spark, f"{self.root}/{table}/batch=*")
        }

    def _live_folders(self, table: str) -> list[str]:
        _, live_batches = self._extent()
        return [
            folder
            for folder, batch in self._batch_folders(table).items()
            if batch in live_batches
        ]

    def _extent(self) -> tuple[int, list[int]]:
        """Return the ledger's file count and the batch numbers it references (at most one per run)."""
        version = self._entries.next_version()
        if version not in self._extents:
            self._extents[version] = (
                self.read("batch").agg(count("*"), collect_set("batch")).first()
            )
        return self._extents[version]
