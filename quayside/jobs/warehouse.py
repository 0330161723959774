"""The stored star schema: two fact tables, nine dimensions and two enriched tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64

from quayside.filesystem import size_in_bytes
from quayside.functions.literals import create_literal_df
from quayside.jobs.enrich import ENRICHED_SCHEMAS, write_enriched
from quayside.model import (
    DIMENSIONS,
    GRAINS,
    MUNICIPAL,
    PARTITION_COLUMNS,
    PRODUCT,
    Grain,
    text_schema,
)
from quayside.operators import editions, series
from quayside.operators.dimensions import Dimensions
from quayside.runtime import run_concurrently
from quayside.sources.parquet import (
    WriteReport,
    repartition_for_write,
    last_write_time,
    read_table,
    read_table_or_empty,
    list_data_files,
    write_table,
)
from quayside.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)

# Stored product facts include their edition's release timestamp, which is null for an initial publication.
_FACT_SCHEMAS = {
    PRODUCT: f"volume_id bigint, released_at timestamp, {PRODUCT.schema}",
    MUNICIPAL: f"volume_id bigint, {MUNICIPAL.schema}",
}

_replace_table = partial(write_table, replace="table")


class Warehouse:
    """Parquet tables under ``root``. Facts are partitioned by flow and year, matching the published files.

    Reading a fact or dimension table that was never written returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._builds = SnapshotTable(
            spark, f"{root}/enriched/builds", "inputs string, outputs string"
        )

    def fact_path(self, grain: Grain) -> str:
        return f"{self.root}/facts/{grain.group}"

    def dimension_path(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"

    def enriched_path(self, grain: Grain) -> str:
        return f"{self.root}/enriched/{grain.group}"

    def facts(self, grain: Grain) -> DataFrame:
        return read_table_or_empty(
            self.spark, self.fact_path(grain), _FACT_SCHEMAS[grain]
        )

    def enriched(self, grain: Grain) -> DataFrame:
        return read_table(
            self.spark, self.enriched_path(grain), ENRICHED_SCHEMAS[grain]
        )

    @property
    def lines(self) -> DataFrame:
        return self.facts(PRODUCT)

    @property
    def municipal(self) -> DataFrame:
        return self.facts(MUNICIPAL)

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(
            lambda name: read_table_or_empty(
                self.spark, self.dimension_path(name), text_schema(DIMENSIONS[name])
            ),
            lambda name: size_in_bytes(self.spark, self.dimension_path(name)),
        )

    def store(
        self,
        *,
        lines: DataFrame | None = None,
        municipal: DataFrame | None = None,
        dimensions: Dimensions | None = None,
        only_dimensions: Iterable[str] = DIMENSIONS,
    ) -> list[WriteReport]:
        """Overwrite the given tables concurrently. Facts are shuffled only if they mix many years."""
        writes = [
            partial(self._write_facts, facts, grain, replace="table")
            for grain, facts in ((PRODUCT, lines), (MUNICIPAL, municipal))
            if facts is not None
        ]
        if dimensions is not None:
            writes += [
                partial(_replace_table, dimensions[name], self.dimension_path(name))
                for name in only_dimensions
            ]
        return run_concurrently(self.spark, writes)

    def apply_editions(self, revisions: DataFrame) -> list[editions.FlowYear]:
        """Overwrite each flow and year's product facts with its latest edition, if newer than the stored one.

        Only those partitions are rewritten and returned. The operation is idempotent and order-independent.
        """
        incoming_releases = editions.get_latest_releases(revisions)
        stored_releases = editions.get_latest_releases(
            self.lines.filter(editions.in_years(incoming_releases))
        )
        if newer_releases := editions.filter_newer_releases(
            incoming_releases, stored_releases
        ):
            self._write_facts(
                revisions.filter(editions.in_editions(newer_releases)),
                PRODUCT,
                replace="partitions",
            )
        log.info("replaced flows and years: %s", sorted(newer_releases))
        return sorted(newer_releases)

    def refresh_enriched(self) -> bool:
        """Rebuild both enriched tables if they are stale. Return True if they were rebuilt.

        A completed build records fingerprints of its input and output files. The tables are stale
        when either fingerprint has changed, which also detects an interrupted build. Comparing file
        listings instead of timestamps avoids depending on clock accuracy or resolution.
        """
        inputs = self._input_paths()
        outputs = [self.enriched_path(grain) for grain in GRAINS]
        input_fingerprint, output_fingerprint, last_build = run_concurrently(
            self.spark,
            [
                partial(self._fingerprint, inputs),
                partial(self._fingerprint, outputs),
                self._builds.read().first,
            ],
        )
        if last_build == (input_fingerprint, output_fingerprint):
            return False

        rebuild = partial(write_enriched, dimensions=self.dimensions, replace="table")
        writes = [
            partial(
                rebuild, self.facts(grain), grain=grain, path=self.enriched_path(grain)
            )
            for grain in GRAINS
        ]
        run_concurrently(self.spark, writes)
        build = (input_fingerprint, self._fingerprint(outputs))
        self._builds.publish(
            create_literal_df(self.spark, [build], self._builds.schema)
        )
        return True

    def updated_at(self) -> Column:
        """Return the latest write time across all fact and dimension tables."""
        return last_write_time(self.spark, self._input_paths())

    def freshness(self) -> DataFrame:
        """Return the latest write time and the periods that the exports cover."""
        return series.freshness(self.lines, self.updated_at())

    def _write_facts(
        self, facts: DataFrame, grain: Grain, replace: Literal["table", "partitions"]
    ) -> WriteReport:
        df = repartition_for_write(facts, PARTITION_COLUMNS)
        return write_table(
            df, self.fact_path(grain), PARTITION_COLUMNS, replace=replace
        )

    def _input_paths(self) -> list[str]:
        return [*map(self.fact_path, GRAINS), *map(self.dimension_path, DIMENSIONS)]

    def _fingerprint(self, table_paths: Iterable[str]) -> str:
        """Hash the tables' file listing. Every write changes the result, as Spark's data file names are unique."""
        file_hash = xxhash64(substring_index("path", "/", -3), "length")
        n_files, digest = (
            list_data_files(self.spark, table_paths)
            .agg(count("*"), bit_xor(file_hash))
            .first()
        )
        return f"{n_files} files, {digest}"
