"""Product and market analyses beyond those shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import new_scratch_path
from quayside.operators import estimates, markets, rollups, trends
from quayside.sources.parquet import store
from quayside.sources.published import PublishedTables


def hs_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly trade to every level of the product hierarchy."""
    tables = PublishedTables(spark, data_dir)
    return rollups.build_hierarchy_rollup(tables.lines, tables.dimensions)


def bloc_region_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the yearly trade balance by economic bloc, domestic region and transport mode."""
    tables = PublishedTables(spark, data_dir)
    return rollups.build_balance_cube(tables.lines, tables.dimensions)


def product_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's contribution to year-over-year growth, using months common to both years."""
    return trends.compute_product_growth(PublishedTables(spark, data_dir).lines)


def rolling_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly, year-to-date and trailing twelve-month value, zero-filling gaps."""
    return trends.compute_rolling_totals(PublishedTables(spark, data_dir).lines)


def export_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each product entered and exited each export market."""
    return trends.find_export_spells(PublishedTables(spark, data_dir).lines)


def price_volume_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year change into price and volume indices."""
    return trends.compute_price_volume_indices(PublishedTables(spark, data_dir).lines)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each product's trade across partner countries."""
    return markets.compute_market_concentration(PublishedTables(spark, data_dir).lines)


def state_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients: each heading's share of a state's exports relative to its national share."""
    return markets.compute_location_quotients(
        PublishedTables(spark, data_dir).municipal
    )


def municipal_customs_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each municipality's trade is distributed across customs offices."""
    tables = PublishedTables(spark, data_dir)
    return markets.allocate_to_offices(
        tables.municipal, tables.lines, tables.dimensions
    )


def approx_distinct_markets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write monthly sketches of product-country pairs and estimate distinct counts by month, year and overall."""
    sketches_df = estimates.market_sketches(PublishedTables(spark, data_dir).lines)
    return estimates.estimate_distinct_markets(
        store(sketches_df, out or new_scratch_path(spark, "market_sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the price per kilogram for each heading and flow."""
    tables = PublishedTables(spark, data_dir)
    return estimates.estimate_price_quantiles(tables.lines, tables.dimensions)


def approx_frequent_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product-country pairs that account for more than 0.1% of their flow's records."""
    return estimates.find_frequent_markets(PublishedTables(spark, data_dir).lines)


def sampled_kpis(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a value-weighted sample for quick previews and estimate yearly totals from it."""
    facts_df = PublishedTables(spark, data_dir).lines
    sample_df = store(
        estimates.weighted_sample(facts_df), out or new_scratch_path(spark, "sample")
    )
    return estimates.estimate_yearly_totals(sample_df, facts_df)
