"""Archive that retains every edition of the yearly files until superseded editions are purged."""

from __future__ import annotations

import logging
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_micros

from quayside.filesystem import ScratchDirectory, glob
from quayside.functions.measures import record_count, sum_measures
from quayside.model import PARTITION_COLUMNS, PRODUCT
from quayside.sources.parquet import (
    repartition_for_write,
    read_partitions,
    read_table,
    table_writer,
)

log = logging.getLogger(__name__)

_SCHEMA = f"released_at timestamp, {PRODUCT.schema}"
_PARTITION_BY = (*PARTITION_COLUMNS, "edition")
_INITIAL_EDITION = -(2**63)


class PurgeReport(NamedTuple):
    n_editions: int
    n_files: int
    n_bytes: int


class EditionArchive:
    """Product facts partitioned by flow, year and edition, so that purging never rewrites data.

    The archive creates its own scratch directory instead of accepting a path, so it can only
    delete data that it wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = ScratchDirectory(spark, "editions")

    def add(self, editions: DataFrame) -> None:
        """Append complete editions. Rows with a null ``released_at`` form their year's oldest edition."""
        edition = coalesce(unix_micros("released_at"), lit(_INITIAL_EDITION)).alias(
            "edition"
        )
        df = editions.select("released_at", *PRODUCT.columns, edition)
        with table_writer(
            repartition_for_write(df, _PARTITION_BY), _PARTITION_BY
        ) as writer:
            writer.parquet(self.folder.path, "append")

    def current(self) -> DataFrame:
        """Return the rows of the latest edition for each flow and year."""
        return read_partitions(
            self.spark,
            self.folder.path,
            [paths[-1] for paths in self._by_year()],
            _SCHEMA,
        )

    def stored_totals(self) -> DataFrame:
        """Return the row count and FOB value of every stored edition, including superseded ones."""
        stored = read_table(self.spark, self.folder.path, _SCHEMA)
        return stored.groupBy(*PARTITION_COLUMNS, "released_at").agg(
            record_count(), *sum_measures("fob_usd")
        )

    def purge(self) -> PurgeReport:
        """Delete all but the latest edition of each flow and year, using only the directory listing.

        Current editions are never modified, so an interrupted purge is safe to retry.
        """
        freed = [
            self.folder.remove(path) for paths in self._by_year() for path in paths[:-1]
        ]
        report = PurgeReport(
            len(freed),
            sum(n_files for n_files, _ in freed),
            sum(n_bytes for _, n_bytes in freed),
        )
        log.info("purged %d editions: %d files, %d bytes", *report)
        return report

    def _by_year(self) -> list[list[str]]:
        """Return the edition partition paths grouped by flow and year, oldest first."""
        paths_by_year = defaultdict(list)
        paths = glob(self.spark, f"{self.folder.path}/flow=*/year=*/edition=*")
        for path in sorted(paths, key=lambda path: int(path.rpartition("=")[2])):
            paths_by_year[path.rpartition("/")[0]].append(path)
        return list(paths_by_year.values())
