"""A star schema, including enriched tables, that is updated incrementally per source file."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, when

from quayside.jobs.enrich import ENRICHED_SCHEMAS, enrich_facts
from quayside.model import (
    CODE_GROUP,
    CODE_TABLES,
    FILE_KEY,
    MUNICIPAL,
    OTHER_COLUMNS,
    PARTITION_COLUMNS,
    PRODUCT,
    Grain,
    get_grains,
)
from quayside.operators.dimensions import Dimensions, keep_first_per_key, with_blocs
from quayside.operators.reconcile import control_total_aggs
from quayside.operators.series import get_export_coverage
from quayside.runtime import (
    broadcast_if_small,
    estimate_row_bytes,
    materialize,
    run_concurrently,
)
from quayside.sources.ledger import LOCATION_KEY, FileLedger
from quayside.sources.parquet import WriteReport, read_table
from quayside.sources.versioned import KeyedTable

_FILE_METADATA_SCHEMA = "file_group string, poll_id bigint, polled_at timestamp, last_modified string, checksum string"
_TOTALS_SCHEMA = "n_records bigint, net_kg double, fob_usd double, stat_qty double"
_REJECTED_SCHEMA = "folder_id bigint, file_name string, copy_id string"


def _get_code_tables(dimension: str) -> tuple[str, ...]:
    return ("country", "bloc") if dimension == "country" else (dimension,)


class FileStore:
    """Facts, dimensions and enriched facts built from the published files tracked in ``ledger``.

    Each row is tied to its source file, regardless of its year, and is dropped when that file is replaced.
    Copies with a malformed line are recorded in ``rejected`` so that they are not read again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = FileLedger(spark, f"{root}/loaded", _FILE_METADATA_SCHEMA)
        self.rejected = KeyedTable(
            spark, f"{root}/rejected", _REJECTED_SCHEMA, [*FILE_KEY, "copy_id"]
        )
        self._builds = FileLedger(spark, f"{root}/enriched", "built_from int")

    def stage_facts(self, facts: DataFrame, grain: Grain) -> WriteReport:
        """Stage the typed rows of complete files. They become visible once the ledger records those files.

        Per-file totals are computed from the written data, so later validations need not rescan the facts.
        """
        write_report = self.ledger.stage(grain.group, facts, PARTITION_COLUMNS)
        staged = read_table(self.spark, write_report.path, facts.schema)
        self.ledger.stage(
            f"{grain.group}_totals",
            staged.groupBy(FILE_KEY).agg(*control_total_aggs(grain)),
        )
        return write_report

    def stage_codes(self, codes: DataFrame, name: str) -> WriteReport:
        """Stage a code table with one row per ``folder_id`` and code, visible once the ledger records its files."""
        return self.ledger.stage(
            name, codes.withColumn("file_name", lit(CODE_TABLES[name].file_name))
        )

    @property
    def lines(self) -> DataFrame:
        return self.ledger.rows(PRODUCT.group, PRODUCT.schema)

    @property
    def municipal(self) -> DataFrame:
        return self.ledger.rows(MUNICIPAL.group, MUNICIPAL.schema)

    @property
    def dimensions(self) -> Dimensions:
        """Dimensions deduplicated across all folders. On conflict, the lowest ``folder_id`` takes precedence."""

        def load_dimension(name: str) -> DataFrame:
            dimension_df = self.dimension_per_folder(name).withColumnRenamed(
                "folder_id", "line_no"
            )
            return keep_first_per_key(dimension_df, [CODE_TABLES[name].key])

        return Dimensions(load_dimension, self._dimension_bytes)

    def dimension_per_folder(self, name: str) -> DataFrame:
        """Return a dimension's rows per folder, joining blocs onto countries.

        Blocs and countries are stored separately so that either file can change independently.
        Both grow with the number of folders, so a sort-merge join is hinted: the on-disk size of
        the blocs would otherwise make them look small enough to broadcast.
        """
        codes = self._codes(name)
        return (
            with_blocs(codes, self._codes("bloc").hint("merge"), ["folder_id"])
            if name == "country"
            else codes
        )

    def enriched(self, grain: Grain) -> DataFrame:
        """Return facts enriched with their own folder's dimensions, as of the last :meth:`refresh_enriched`."""
        return self._builds.rows(grain.group, ENRICHED_SCHEMAS[grain])

    def refresh_enriched(self) -> bool:
        """Re-enrich fact files that changed or whose folder's code files changed. Return True if any were stale."""
        is_code_file = col("file_group") == CODE_GROUP
        latest_code_batch = F.max(when(is_code_file, col("batch"))).over(
            Window.partitionBy("folder_id")
        )
        inputs = self.ledger.read("file_group", "batch").withColumn(
            "built_from", greatest("batch", latest_code_batch)
        )
        builds = self._builds.read("built_from")
        stale = materialize(
            inputs.filter(~is_code_file).join(
                builds, [*FILE_KEY, "built_from"], "left_anti"
            )
        )
        n_files, groups, batches = stale.agg(
            count("*"), collect_set("file_group"), collect_set("batch")
        ).first()
        if not n_files:
            return False
        dimensions = self._dimensions_by_folder()

        def rebuild(grain: Grain) -> None:
            facts = self.ledger.batches(grain.group, grain.schema).filter(
                col("batch").isin(batches)
            )
            facts = facts.join(
                broadcast_if_small(stale.select(LOCATION_KEY), n_files),
                LOCATION_KEY,
                "left_semi",
            )
            self._builds.stage(
                grain.group,
                enrich_facts(facts, dimensions, grain, FILE_KEY),
                PARTITION_COLUMNS,
            )

        run_concurrently(
            self.spark, [partial(rebuild, grain) for grain in get_grains(groups)]
        )
        self._builds.record(stale.drop("batch"))
        return True

    def file_totals(self, grain: Grain) -> DataFrame:
        """Return each loaded file's ``poll_id`` with the row count and sums of its stored rows."""
        totals = (
            self.ledger.batches(grain.group, grain.schema)
            .groupBy(LOCATION_KEY)
            .agg(*control_total_aggs(grain))
        )
        files = (
            self.ledger.read()
            .filter(col("file_group") == grain.group)
            .select(*LOCATION_KEY, "poll_id")
        )
        return (
            files.join(totals, LOCATION_KEY, "left")
            .fillna({"n_records": 0})
            .drop("batch")
        )

    def recorded_totals(self, grain: Grain) -> DataFrame:
        """Return the row count and sums recorded at staging time for each non-empty loaded file."""
        return self.ledger.rows(f"{grain.group}_totals", _TOTALS_SCHEMA)

    def updated_at(self) -> Column:
        """Return the latest poll timestamp among the stored copies as a scalar subquery."""
        return self.ledger.read("polled_at").agg(F.max("polled_at")).scalar()

    def folder_freshness(self) -> DataFrame:
        """Return each folder's latest stored poll timestamp and the periods its exports cover."""
        last_updated = (
            self.ledger.read("polled_at")
            .groupBy("folder_id")
            .agg(F.max("polled_at").alias("updated_at"))
        )
        return last_updated.join(
            get_export_coverage(self.lines, ["folder_id"]), "folder_id", "left"
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that readers no longer need and a retention job can delete."""
        return [
            folder
            for table in (self.ledger, self.rejected, self._builds)
            for folder in table.superseded_folders()
        ]

    def _codes(self, name: str) -> DataFrame:
        return self.ledger.rows(name, CODE_TABLES[name].schema).drop("file_name")

    def _dimension_bytes(self, name: str) -> int:
        return sum(map(self.ledger.size_in_bytes, _get_code_tables(name)))

    def _dimensions_by_folder(self) -> Dimensions:
        """Return per-folder dimensions with in-memory size estimates.

        Names repeat across folders and Parquet dictionary-encodes them, so on-disk size is a poor estimate.
        """

        def estimate_row_sizes(name: str) -> DataFrame:
            codes = self._codes(name).drop(OTHER_COLUMNS)
            return codes.select(
                lit(name).alias("table"),
                estimate_row_bytes(codes.columns).alias("n_bytes"),
            )

        sizes = dict(
            reduce(DataFrame.union, map(estimate_row_sizes, CODE_TABLES))
            .groupBy("table")
            .sum("n_bytes")
            .collect()
        )

        def get_dimension_size(name: str) -> int:
            return sum(sizes.get(table, 0) for table in _get_code_tables(name))

        return Dimensions(
            self.dimension_per_folder, get_dimension_size, by=["folder_id"]
        )
