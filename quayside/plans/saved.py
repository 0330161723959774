"""Dashboard panels for all of the analysts' saved filters, each computed in one scan of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from quayside.dashboard import MARKET_RANKINGS
from quayside.functions.measures import sum_measures_or_zero
from quayside.operators import catalog, customs, headline, rankings, series
from quayside.operators.saved_filters import (
    at_municipal_grain,
    in_last_months,
    is_filter_active,
    aggregate_by_filter,
    with_both_flows,
    with_unmatched_flows,
)
from quayside.sources.published import PublishedTables

_MONTH_KEY = ("flow", "year", "month")


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter and selected flow, with zeros when no records match."""
    tables = PublishedTables(spark, data_dir)
    filters_df = tables.saved_filters
    measures = ("fob_usd", "net_kg", "stat_qty")
    totals_df = aggregate_by_filter(
        tables.lines, tables.dimensions, filters_df, ["flow"], measures
    )
    return headline.compute_flow_metrics(
        with_unmatched_flows(totals_df, filters_df),
        ["n_records", *measures],
        ["filter_id"],
    )


def saved_filter_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each saved filter that matches exactly two years of a flow."""
    tables = PublishedTables(spark, data_dir)
    filters_df = tables.saved_filters
    monthly_df = aggregate_by_filter(
        tables.lines, tables.dimensions, filters_df, _MONTH_KEY, ["fob_usd"]
    )
    return series.yoy_growth(monthly_df, ["filter_id"]).drop("common_months")


def saved_filter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trade balance for each saved filter, always including both flows."""
    tables = PublishedTables(spark, data_dir)
    filters_df = with_both_flows(tables.saved_filters)
    monthly_df = aggregate_by_filter(
        tables.lines, tables.dimensions, filters_df, _MONTH_KEY, ["fob_usd"]
    )
    return series.trade_balance(monthly_df, ["filter_id"])


def saved_filter_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top partner countries for each saved filter, broken down by flow."""
    tables = PublishedTables(spark, data_dir)
    filters_df = tables.saved_filters
    totals_df = aggregate_by_filter(
        tables.lines,
        tables.dimensions,
        filters_df,
        ["country_code", "flow"],
        ["fob_usd"],
    )
    non_null_df = totals_df.filter(isnotnull("country_code"))
    top_df = rankings.keep_top_n(
        non_null_df, ["filter_id"], "country_code", MARKET_RANKINGS["country"]
    )
    country_name = coalesce("country_name", "country_code").alias("country_name")
    enriched_df = tables.dimensions.attach(top_df, "country_name")
    return enriched_df.select(
        "filter_id",
        "rank",
        "country_code",
        country_name,
        "flow",
        "fob_usd",
        "n_records",
    )


def saved_filter_offices(
    spark: SparkSession, data_dir: str, n_months: int = 12
) -> DataFrame:
    """Return each office's top products by weight in the last ``n_months``, for saved filters that select offices."""
    tables = PublishedTables(spark, data_dir)
    latest_period = series.get_latest_export_period(tables.lines)
    filters_df = tables.saved_filters.filter(is_filter_active("urfs"))
    filters_df = (
        filters_df.limit(0)
        if latest_period is None
        else in_last_months(filters_df, n_months, latest_period)
    )
    totals_df = aggregate_by_filter(
        tables.lines,
        tables.dimensions,
        filters_df,
        customs.OFFICE_PRODUCT_KEY,
        ["net_kg", "fob_usd"],
    )
    return customs.rank_products(totals_df, tables.dimensions, by=["filter_id"])


def filter_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the municipality facts for each saved filter, reporting the code lists ignored at that grain."""
    tables = PublishedTables(spark, data_dir)
    filters_df = at_municipal_grain(tables.saved_filters)
    measures = ("fob_usd", "net_kg")
    totals_df = aggregate_by_filter(
        tables.municipal, tables.dimensions, filters_df, ["flow"], measures
    )
    return (
        with_unmatched_flows(totals_df, filters_df, "ignored_lists")
        .groupBy("filter_id", "flow")
        .agg(
            *sum_measures_or_zero("n_records", *measures),
            F.max("ignored_lists").alias("ignored_lists"),
        )
    )


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded products that match each saved product picker search query."""
    tables = PublishedTables(spark, data_dir)
    return catalog.search_products(
        catalog.get_traded_products(tables.lines, tables.dimensions),
        tables.saved_filters,
    )
