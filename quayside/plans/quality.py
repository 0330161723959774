"""Data quality checks: control total reconciliation, and defects that control totals cannot detect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.jobs.validation import validate
from quayside.model import MUNICIPAL, PRODUCT
from quayside.operators import quality, reconcile
from quayside.sources.published import PublishedTables

PUBLISHED_YEARS = range(2022, 2027)


def _run_checks(spark: SparkSession, data_dir: str, years: Iterable[int]) -> DataFrame:
    tables = PublishedTables(spark, data_dir)
    return validate(
        {PRODUCT: tables.lines, MUNICIPAL: tables.municipal},
        tables.control_lines,
        years,
    ).checks


def control_totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control lines with stray quotes and spaces stripped and their totals parsed as numbers."""
    return reconcile.clean_control_lines(PublishedTables(spark, data_dir).control_lines)


def reconcile_totals(
    spark: SparkSession, data_dir: str, years: Iterable[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Reconcile the facts against the control totals by volume, dataset, year and metric."""
    return _run_checks(spark, data_dir, years)


def reconcile_verdict(
    spark: SparkSession, data_dir: str, years: Iterable[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Report whether each volume can be published, which requires every control total to match."""
    return reconcile.summarize_checks(_run_checks(spark, data_dir, years))


def reconcile_failures(
    spark: SparkSession, data_dir: str, years: Iterable[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Return the failed checks, with values formatted for a report to the publisher."""
    failed_df = _run_checks(spark, data_dir, years).filter(~col("ok"))
    return reconcile.with_formatted_checks(failed_df).drop(
        "official", "computed", "delta", "ok"
    )


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact codes with no match in the code tables, along with the trade they account for."""
    tables = PublishedTables(spark, data_dir)
    return quality.orphan_codes(tables.lines, tables.municipal, tables.code_lines)


def repeated_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes and measure the fan-out from joining them to the facts without deduplication."""
    tables = PublishedTables(spark, data_dir)
    return quality.compute_duplicate_code_impact(
        tables.lines, tables.municipal, tables.code_lines
    )


def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record keys within each volume, distinguishing exact duplicates from conflicting values."""
    return quality.find_duplicate_keys(PublishedTables(spark, data_dir).lines)


def grain_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the product and municipality facts, which describe the same trade."""
    tables = PublishedTables(spark, data_dir)
    return quality.find_grain_mismatches(
        tables.lines, tables.municipal, tables.dimensions
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose price per kilogram differs from the product's median by more than a factor of ten."""
    return quality.find_price_outliers(PublishedTables(spark, data_dir).lines)


def quantity_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity by product and unit, flagging units other than the product's usual one."""
    tables = PublishedTables(spark, data_dir)
    return quality.aggregate_quantities_by_unit(tables.lines, tables.dimensions)
