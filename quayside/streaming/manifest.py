"""Maintain a manifest entry for each source file from polls that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.measures import sum_measures
from quayside.model import FILE_KEY
from quayside.operators.polls import with_poll_metadata, newest
from quayside.sources.parquet import read_table
from quayside.sources.versioned import KeyedTable
from quayside.streaming.job import StreamingJob

_COPY_SCHEMA = "poll_id bigint, last_modified string, size_bytes bigint, sha256 string"


class SourceManifest(StreamingJob):
    """Tracks each file's poll counts, distinct versions and latest complete download.

    Versions are identified by checksum, regardless of ``last_modified``, and file contents are hashed
    before the shuffle. State is one small row per file and checksum, with all incomplete polls under
    a null checksum, so state rows do not grow even for a file that changes often.
    """

    @property
    def contents(self) -> KeyedTable:
        schema = f"folder_id bigint, file_name string, n_polls bigint, {_COPY_SCHEMA}"
        return KeyedTable(
            self.spark, f"{self.root}/contents", schema, [*FILE_KEY, "sha256"]
        )

    @property
    def entries(self) -> KeyedTable:
        count_fields = "n_polls bigint, n_incomplete bigint, n_versions bigint"
        schema = f"folder_id bigint, file_name string, {count_fields}, {_COPY_SCHEMA}"
        return KeyedTable(self.spark, f"{self.root}/manifest", schema, FILE_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        polls_df = with_poll_metadata(stream).withColumn(
            "sha256", when(col("complete"), col("sha256"))
        )
        contents_df = polls_df.groupBy(*FILE_KEY, "sha256").agg(
            count("*").alias("n_polls"),
            newest("poll_id", "last_modified", "size_bytes").alias("last"),
        )
        flattened_df = contents_df.select(*FILE_KEY, "sha256", "n_polls", "last.*")
        return flattened_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        write_report = self.contents.upsert(batch_df)
        updated_df = read_table(self.spark, write_report.path, self.contents.schema)
        is_complete = isnotnull("sha256")
        entries_df = (
            self.contents.read()
            .join(updated_df.select(*FILE_KEY), FILE_KEY, "left_semi")
            .groupBy(FILE_KEY)
            .agg(
                *sum_measures("n_polls"),
                F.sum(when(is_complete, 0).otherwise(col("n_polls"))).alias(
                    "n_incomplete"
                ),
                count_if(is_complete).alias("n_versions"),
                newest(
                    "poll_id",
                    "last_modified",
                    "size_bytes",
                    "sha256",
                    among=is_complete,
                ).alias("copy"),
            )
        )
        self.entries.upsert(entries_df.select("*", "copy.*"))

    def read(self) -> DataFrame:
        return self.entries.read()
