"""Track the latest edition of republished yearly files whose rows arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from quayside.filesystem import glob, qualify_path
from quayside.model import PARTITION_COLUMNS, PRODUCT
from quayside.operators.editions import FlowYear, in_editions, get_latest_releases
from quayside.sources.parquet import read_partitions
from quayside.streaming.job import StreamingJob


class LatestEditions(StreamingJob):
    """Maintains the rows of the latest edition for each flow and year.

    A newer edition supersedes all rows for its flow and year, rows of the current edition are
    appended, and rows of older editions are dropped. Output is partitioned by edition, so superseding
    one requires no rewrite, and then by batch ID, so replaying a batch is idempotent. Rows are
    neither shuffled nor kept in the state store.
    """

    SCHEMA = f"released_at timestamp, {PRODUCT.schema}"

    @property
    def path(self) -> str:
        return f"{self.root}/lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_releases = self._held_releases()
        current_releases = {
            key: ts
            for key, ts in get_latest_releases(batch_df).items()
            if ts >= stored_releases.get(key, ts)
        }
        if current_releases:
            partition_exprs = {
                "edition": unix_micros("released_at"),
                "batch": lit(batch_id),
            }
            current_df = batch_df.filter(in_editions(current_releases)).withColumns(
                partition_exprs
            )
            writer = current_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self.path, "overwrite", [*PARTITION_COLUMNS, *partition_exprs]
            )

    def _held_releases(self) -> dict[FlowYear, int]:
        """Return the latest stored edition for each flow and year, parsed from the partition paths."""
        folders = glob(self.spark, self._folder("*", "*", "*"))
        partition_values = [
            [part.split("=")[1] for part in folder.split("/")[-3:]]
            for folder in folders
        ]
        return dict(
            sorted(
                ((flow, int(year)), int(edition))
                for flow, year, edition in partition_values
            )
        )

    def _folder(self, flow: str, year: int | str, edition: int | str) -> str:
        return f"{self.path}/flow={flow}/year={year}/edition={edition}"

    def _held_folders(self) -> list[str]:
        return [
            self._folder(flow, year, edition)
            for (flow, year), edition in self._held_releases().items()
        ]

    def read(self) -> DataFrame:
        return read_partitions(self.spark, self.path, self._held_folders(), self.SCHEMA)

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded editions, which a retention job can delete."""
        stored_folders = glob(self.spark, self._folder("*", "*", "*"))
        return sorted(
            set(stored_folders)
            - {qualify_path(self.spark, folder) for folder in self._held_folders()}
        )
