"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, so every change is written to a new version directory. A
version is committed once Spark writes its ``_SUCCESS`` marker; a partial write is invisible to readers
and is overwritten by the next write. Concurrent writers are not supported. Versions older than the
latest full snapshot are no longer read, and ``superseded_folders`` lists them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from quayside.filesystem import glob
from quayside.functions.literals import create_empty_df
from quayside.sources.parquet import (
    WriteReport,
    read_partitions,
    read_table,
    write_table,
)


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        markers = glob(self.spark, f"{self._folder('*')}/_SUCCESS")
        return max(
            (
                int(marker.split("/")[-2].removeprefix("version=")) + 1
                for marker in markers
            ),
            default=0,
        )

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/version={version}"

    def _folders_before(self, version: int) -> list[str]:
        return [
            folder
            for folder in glob(self.spark, self._folder("*"))
            if int(folder.rpartition("=")[2]) < version
        ]

    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)


class SnapshotTable(_VersionedTable):
    """A table that is overwritten atomically, so readers always see a complete snapshot."""

    def publish(self, df: DataFrame) -> WriteReport:
        return write_table(df, self._folder(self.next_version()), replace="table")

    def read(self) -> DataFrame:
        latest_version = self.next_version() - 1
        return (
            read_table(self.spark, self._folder(latest_version), self.schema)
            if latest_version >= 0
            else self._empty()
        )

    def superseded_folders(self) -> list[str]:
        return self._folders_before(self.next_version() - 1)


class KeyedTable(_VersionedTable):
    """A merge-on-read table that supports idempotent upserts by key.

    Each version stores only the changed rows. Every ``FULL_EVERY``-th version is compacted into a
    full snapshot, so a read never merges more than that many versions.
    """

    FULL_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names

    def upsert(self, updates_df: DataFrame) -> WriteReport:
        """Insert or replace rows. Keys must be unique in ``updates_df``; key matching is null-safe."""
        version = self.next_version()
        df = updates_df.select(*self.columns)
        if version and version % self.FULL_EVERY == 0:
            versioned_updates_df = df.withColumn("version", lit(version))
            df = self._newest_per_key(
                self._live_versions(version - 1).unionByName(versioned_updates_df)
            )
        return write_table(df, self._folder(version), replace="table")

    def read(self, *columns: str) -> DataFrame:
        """Return the latest row per key. If ``columns`` is given, merge only the key and those columns."""
        latest_version = self.next_version() - 1
        output_columns = [*self.key, *columns] if columns else self.columns
        if latest_version < 0:
            return self._empty().select(*output_columns)
        df = self._live_versions(latest_version).select(*output_columns, "version")
        is_snapshot = latest_version % self.FULL_EVERY == 0
        return (df if is_snapshot else self._newest_per_key(df)).select(*output_columns)

    def superseded_folders(self) -> list[str]:
        latest_version = self.next_version() - 1
        return self._folders_before(latest_version - latest_version % self.FULL_EVERY)

    def _live_versions(self, latest_version: int) -> DataFrame:
        snapshot_version = latest_version - latest_version % self.FULL_EVERY
        folders = [
            self._folder(version)
            for version in range(snapshot_version, latest_version + 1)
        ]
        return read_partitions(
            self.spark, self.path, folders, f"{self.schema}, version int"
        )

    def _newest_per_key(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versioned_df.columns if name not in (*self.key, "version")
        ]
        latest_values = max_by(struct(*value_columns), "version").alias("newest")
        return (
            versioned_df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*")
        )
