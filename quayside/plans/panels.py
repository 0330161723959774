"""Dashboard panels, filter options and downloads. Each covers all trade unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.dashboard import MARKET_RANKINGS, PRODUCT_RANKINGS, Dashboard
from quayside.filesystem import new_scratch_path
from quayside.functions.measures import record_count, sum_measures
from quayside.model import EXPORTS, FLOWS
from quayside.operators import catalog, customs, headline, rankings, series
from quayside.operators.filters import ALL_TRADE, TradeFilter
from quayside.operators.polls import get_last_arrival_time
from quayside.page import serialize_page, write_page
from quayside.sources.parquet import store
from quayside.sources.published import PublishedTables

RECENT_TRADE = TradeFilter(flows=FLOWS, years=[2025, 2026])


def _create_dashboard(
    spark: SparkSession, data_dir: str, selection: TradeFilter = ALL_TRADE
) -> Dashboard:
    return Dashboard(PublishedTables(spark, data_dir), selection)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last data arrival time, the years covered by exports and the latest export month."""
    tables = PublishedTables(spark, data_dir)
    return series.freshness(tables.lines, get_last_arrival_time(tables.polls).scalar())


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    selection: TradeFilter = RECENT_TRADE,
) -> DataFrame:
    """Write the aggregates for every dashboard chart under one filter, partitioned by panel."""
    totals_df = _create_dashboard(spark, data_dir, selection).chart_totals()
    return store(totals_df, out or new_scratch_path(spark, "dashboard"), ["panel"])


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    selection: TradeFilter = RECENT_TRADE,
    **options,
) -> DataFrame:
    """Write the full page for one filter and return its rows as JSON, numbered in display order."""
    tables = PublishedTables(spark, data_dir)
    return serialize_page(
        write_page(tables, selection, out or new_scratch_path(spark, "page"), **options)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: the years and named dimension members that occur in exports."""
    dashboard = _create_dashboard(spark, data_dir, TradeFilter(flows=[EXPORTS]))
    return catalog.filter_options(dashboard.lines, dashboard.dimensions)


def traded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product picker options: named products that were traded at least once."""
    tables = PublishedTables(spark, data_dir)
    return catalog.get_traded_products(tables.lines, tables.dimensions)


def customs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customs office picker options, with labels that disambiguate duplicate names."""
    tables = PublishedTables(spark, data_dir)
    return customs.build_office_labels(tables.lines, tables.dimensions)


def kpi_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value, weight, average price and CIF per flow, plus trade balance and turnover."""
    return _create_dashboard(spark, data_dir).kpis()


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the headline KPIs as display strings."""
    return headline.kpi_tiles(kpi_header(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value and weight by flow and month, with Spanish labels."""
    return _create_dashboard(spark, data_dir).monthly_series()


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports, imports and the trade balance for each month."""
    return _create_dashboard(spark, data_dir).trade_balance()


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's growth from 2025 to 2026 over the months common to both years."""
    return (
        _create_dashboard(spark, data_dir, RECENT_TRADE)
        .yoy_growth()
        .drop("n_months", "growth_text")
    )


def trailing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's trailing 1, 3, 6 and 12-month totals as of the latest export month."""
    return series.compute_trailing_totals(PublishedTables(spark, data_dir).lines)


def import_cif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the CIF (cost, insurance and freight) value of imports by year, country and transport mode."""
    return headline.aggregate_import_cif(
        PublishedTables(spark, data_dir).lines, ["year", "country_code", "mode_code"]
    )


def product_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product headings and sections, broken down by flow."""
    return _create_dashboard(spark, data_dir).top(PRODUCT_RANKINGS)


def market_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top partner countries and domestic states, broken down by flow."""
    return _create_dashboard(spark, data_dir).top(MARKET_RANKINGS)


def top_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products, customs offices, transport modes and product classes."""
    return _create_dashboard(spark, data_dir).top(
        dict.fromkeys(["product", "customs", "mode", "factor"], 10)
    )


def factor_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product classes, each with its share of their combined value."""
    return _create_dashboard(spark, data_dir).factor_composition()


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top municipalities by their companies' trade, broken down by state and flow."""
    return _create_dashboard(spark, data_dir).top_municipalities()


def ranking_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country and municipality rankings as bar chart data."""
    dashboard = _create_dashboard(spark, data_dir)
    countries_df = dashboard.top({"country": MARKET_RANKINGS["country"]})
    municipalities_df = rankings.with_state_suffix(dashboard.top_municipalities())
    return rankings.build_chart_bars(
        countries_df.unionByName(municipalities_df, allowMissingColumns=True)
    )


def customs_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value, weight and record count by customs office and flow."""
    return _create_dashboard(spark, data_dir).office_comparison()


def customs_top_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product heading by value for each customs office and flow."""
    return _create_dashboard(spark, data_dir).office_headings()


def customs_top_products(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    offices: Sequence[str] = (),
    n_months: int = 12,
) -> DataFrame:
    """Export the top ten products by weight per flow in the last ``n_months``, for ``offices`` (default: all)."""
    dashboard = _create_dashboard(
        spark, data_dir, TradeFilter(flows=FLOWS, customs=offices)
    )
    return dashboard.export_office_products(
        out or new_scratch_path(spark, "office_products"), n_months
    )


def customs_top_summary(
    spark: SparkSession, data_dir: str, include_formatted: bool = False
) -> DataFrame:
    """Sum each office's top ten products by weight in the last three months, grouped by name and flow."""
    summary_df = customs.summarize_top_products(
        _create_dashboard(spark, data_dir).office_products(n_months=3)
    )
    return (
        summary_df
        if include_formatted
        else summary_df.drop("flow_label", "tonnes_text", "fob_text")
    )


def truckloads_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the top 200 product-flow pairs by number of 15-tonne truckloads."""
    report_df = _create_dashboard(spark, data_dir).export_truckloads(
        out or new_scratch_path(spark, "truckloads")
    )
    return report_df.drop("tonnes_text", "fob_text", "records_text")


def top_records_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the top 500 records by value, enriched with dimension names."""
    return _create_dashboard(spark, data_dir).export_top_records(
        out or new_scratch_path(spark, "top_records")
    )


def formatted_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's value, weight, unit price and record count, formatted for display."""
    facts_df = PublishedTables(spark, data_dir).lines
    totals_df = facts_df.groupBy("flow", "product_code").agg(
        *sum_measures("fob_usd", "net_kg"), record_count()
    )
    return headline.with_formatted_metrics(totals_df).drop(
        "fob_usd", "net_kg", "n_records"
    )
