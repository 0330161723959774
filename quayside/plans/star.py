"""Plans that write the star schema and apply the publisher's revisions to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import new_scratch_path
from quayside.functions.measures import record_count, sum_measures, sum_measures_or_zero
from quayside.jobs.edition_archive import EditionArchive
from quayside.jobs.enrich import ENRICHED_SCHEMAS, write_enriched
from quayside.jobs.summary import ProductSummary
from quayside.jobs.warehouse import Warehouse
from quayside.model import MUNICIPAL, PRODUCT
from quayside.operators import editions
from quayside.operators.dimensions import list_dimension_members
from quayside.operators.reconcile import compute_yearly_totals
from quayside.runtime import materialize
from quayside.sources.parquet import read_table
from quayside.sources.published import PublishedTables


def _create_warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    return Warehouse(spark, out or new_scratch_path(spark, "warehouse"))


def build_dimensions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the nine dimension tables and return each stored code with its name and parent."""
    warehouse = _create_warehouse(spark, out)
    warehouse.store(dimensions=PublishedTables(spark, data_dir).dimensions)
    return list_dimension_members(warehouse.dimensions)


def store_fact_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write both fact tables and return totals per dataset and year, computed from the stored data."""
    tables = PublishedTables(spark, data_dir)
    warehouse = _create_warehouse(spark, out)
    warehouse.store(lines=tables.lines, municipal=tables.municipal)
    return compute_yearly_totals(warehouse.lines, PRODUCT).union(
        compute_yearly_totals(warehouse.municipal, MUNICIPAL)
    )


def enrich_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the product facts enriched with dimension names, hierarchy and CIF value."""
    tables = PublishedTables(spark, data_dir)
    report = write_enriched(
        tables.lines,
        tables.dimensions,
        PRODUCT,
        out or new_scratch_path(spark, "enriched"),
    )
    return read_table(spark, report.path, ENRICHED_SCHEMAS[PRODUCT])


def enrich_municipal(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the municipality facts enriched with municipality, country, bloc, state and region names."""
    tables = PublishedTables(spark, data_dir)
    report = write_enriched(
        tables.municipal,
        tables.dimensions,
        MUNICIPAL,
        out or new_scratch_path(spark, "enriched"),
    )
    return read_table(spark, report.path, ENRICHED_SCHEMAS[MUNICIPAL])


def replace_revised_years(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the product facts, overwrite republished years with their latest edition, and return monthly totals."""
    tables = PublishedTables(spark, data_dir)
    warehouse = _create_warehouse(spark, out)
    warehouse.store(lines=tables.lines)
    warehouse.apply_editions(tables.revisions)
    by_month = warehouse.lines.groupBy("flow", "year", "month", "released_at")
    return by_month.agg(record_count(), *sum_measures("net_kg", "fob_usd"))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records inserted, deleted or updated in each republished year."""
    tables = PublishedTables(spark, data_dir)
    return editions.compute_record_changes(tables.lines, tables.revisions)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each month's totals, with its validity interval."""
    tables = PublishedTables(spark, data_dir)
    return editions.build_monthly_history(tables.lines, tables.revisions)


def merge_product_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write yearly product totals, then merge all later editions into them."""
    tables = PublishedTables(spark, data_dir)
    summary = ProductSummary(spark, out or new_scratch_path(spark, "product_summary"))
    summary.rebuild(tables.lines)
    summary.merge(tables.revisions)
    return summary.read()


def purge_old_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all editions, purge the superseded ones, and return row counts per edition before and after."""
    tables = PublishedTables(spark, data_dir)
    archive = EditionArchive(spark)
    archive.add(tables.lines.unionByName(tables.revisions, allowMissingColumns=True))
    before = materialize(
        archive.stored_totals()
        .drop("fob_usd")
        .withColumnRenamed("n_records", "n_before")
    )
    archive.purge()
    after = archive.stored_totals().withColumnRenamed("n_records", "n_after")
    by_edition = before.unionByName(after, allowMissingColumns=True).groupBy(
        "flow", "year", "released_at"
    )
    return by_edition.agg(
        *sum_measures_or_zero("n_before", "n_after"), *sum_measures("fob_usd")
    )
