"""Exact deduplication against a persistent index of all previously seen texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from quayside.filesystem import glob, qualify_path
from quayside.llm.corpus import (
    ROW_KEY,
    ASCII_WHITESPACE,
    select_keyed_texts,
    keep_one_per_group,
)
from quayside.llm.joins import skew_aware_join
from quayside.runtime import materialize, session_setting


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of a text after collapsing each run of ASCII whitespace to one space."""
    return unhex(sha2(regexp_replace(text, f"[{ASCII_WHITESPACE}]+", " "), 256))


class DigestIndex:
    """Persistent mapping from each distinct text's digest to the id of the document kept for it.

    The index is a Parquet table under ``path``, bucketed and sorted by digest, so a sort-merge
    join with a new batch shuffles only the batch. ``n_buckets`` defaults to the session's shuffle
    partition count; an existing index keeps the bucket count it was created with.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        if existing_paths := glob(spark, f"{path}/buckets-*"):
            n_buckets = int(existing_paths[0].rpartition("-")[2])
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.location = qualify_path(spark, f"{path}/buckets-{self.n_buckets}")

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog and yield its name, since bucketing requires a table."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        with self.table() as table_name:
            return groups.join(
                self.spark.table(table_name).hint("merge"), "digest", "left_anti"
            )

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a keep/drop decision for each row.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of batch rows with that text),
        ``kept``, ``text_sha256`` and ``text_key``. For each text, the row with the smallest id in
        the first batch containing it is kept. The operation is idempotent: retrying a batch, e.g.
        after a failure, appends only the missing digests and returns the same result.

        Null text is treated as empty, and texts are hashed without truncation. Null ids sort last.
        Duplicate rows with the kept id are all marked ``kept``; :meth:`deduplicate` returns only
        one of them. Other columns are ignored, and empty input adds and returns no rows.
        """
        digests = materialize(
            select_keyed_texts(docs).select(
                *ROW_KEY, text_digest(col("text")).alias("digest")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        groups = materialize(groups).repartition(self.n_buckets, "digest")
        with self.table() as table_name:
            self.unseen(groups).select("digest", "first_id").write.insertInto(
                table_name
            )
            indexed = groups.join(self.spark.table(table_name).hint("merge"), "digest")

        # Most texts are unique and kept by default, so only duplicate groups are joined back to their rows.
        duplicates = indexed.filter(
            (col("group_size") > 1) | ~col("keep_id").eqNullSafe(col("first_id"))
        )
        keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(
            col("keep_id")
        )
        return skew_aware_join(
            digests, duplicates, ["digest"], spread=ROW_KEY, weight="group_size"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_key",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch with :meth:`add` and return one original row, with all columns, per kept text."""
        return keep_one_per_group(docs, self.add(docs), "text_sha256")

    def compact(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new ``path`` with one sorted file per bucket, leaving the source unchanged.

        Every batch adds a file to each bucket; compaction merges these files without a shuffle.
        Pass a larger ``n_buckets`` to rebucket an index whose buckets have grown too large.
        """
        if glob(self.spark, f"{path}/buckets-*"):
            raise FileExistsError(f"{path} already holds an index")
        compacted = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        # Force a bucketed scan. Without a join in the plan, Spark would read by file split instead.
        bucketed_scan = session_setting(
            self.spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        )
        with bucketed_scan, self.table() as source, compacted.table() as target:
            self.spark.table(source).repartition(
                compacted.n_buckets, "digest"
            ).write.insertInto(target)
        return compacted
