"""Build the trade dashboard's panels as DataFrames for a given filter."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quayside.functions.measures import sum_measures
from quayside.operators import customs, headline, rankings, records, series
from quayside.operators.dimensions import Dimensions
from quayside.operators.filters import (
    ALL_TRADE,
    TradeFilter,
    filter_lines,
    filter_municipal,
)
from quayside.operators.members import aggregate_by_member
from quayside.runtime import materialize
from quayside.sources.csv_export import write_csv

# Top-N limit per dimension for the rankings on the page.
PRODUCT_RANKINGS = {"hs4": 15, "section": 21}
MARKET_RANKINGS = {"country": 15, "state": 27}
FACTOR_RANKING = {"factor": 10}
MUNICIPAL_RANKING = {"municipality": 15}


class StarSchema(Protocol):
    """Fact and dimension tables, backed by published tables, a warehouse or a file store."""

    lines: DataFrame
    municipal: DataFrame
    dimensions: Dimensions

    def updated_at(self) -> Column:
        """Return the time the tables were last updated."""


class Dashboard:
    """Dashboard panels that share one filter. Panels that compare flows always include both flows."""

    def __init__(self, star_schema: StarSchema, selection: TradeFilter = ALL_TRADE):
        self.star = star_schema
        self.selection = selection
        self.dimensions = star_schema.dimensions

    @cached_property
    def lines(self) -> DataFrame:
        """The filtered product facts."""
        return filter_lines(self.star.lines, self.dimensions, self.selection)

    @cached_property
    def municipal(self) -> DataFrame:
        """The filtered municipality facts."""
        return filter_municipal(self.star.municipal, self.selection)

    @cached_property
    def _both_flows(self) -> DataFrame:
        return filter_lines(
            self.star.lines, self.dimensions, self.selection.with_both_flows()
        )

    def kpis(self) -> DataFrame:
        """Return totals and average price per selected flow, with CIF, balance and turnover."""
        return headline.kpis(self.lines, self.selection.flows)

    def monthly_series(self) -> DataFrame:
        """Return value and weight per flow and month."""
        return series.monthly_series(self.lines)

    def yoy_growth(self) -> DataFrame:
        """Return year-over-year growth over matching months, for flows with exactly two years after filtering."""
        return series.with_formatted_growth(series.yoy_growth(self.lines))

    def trade_balance(self, fill_missing: bool = False) -> DataFrame:
        """Return monthly exports, imports and trade balance, ignoring the flow filter."""
        return series.trade_balance(self._both_flows, fill_missing=fill_missing)

    def top(self, limits: Mapping[str, int]) -> DataFrame:
        """Return the top N members per dimension, split by flow, for limits like ``{"country": 15, "hs4": 10}``."""
        return rankings.get_top_members(self.lines, self.dimensions, limits)

    def factor_composition(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` product classes with each one's share of their combined value."""
        return rankings.factor_composition(self.lines, self.dimensions, n)

    def top_municipalities(self, n: int = 15) -> DataFrame:
        """Return the top ``n`` municipalities. Only the flow, period, country and state filters apply."""
        return rankings.top_municipalities(self.municipal, self.dimensions, n)

    def office_comparison(self) -> DataFrame:
        """Return totals per customs office for both flows."""
        return customs.aggregate_by_office(self._both_flows, self.dimensions)

    def office_headings(self) -> DataFrame:
        """Return the top product heading by value per customs office for both flows."""
        return customs.get_top_heading_per_office(self._both_flows, self.dimensions)

    def office_products(self, n_months: int = 12, n: int = 10) -> DataFrame:
        """Return the top ``n`` products by weight for the selected offices (or all) in the last ``n_months``.

        The window overrides the filter's period and ends at the latest export month in the unfiltered data.
        """
        latest_period = series.get_latest_export_period(self.star.lines)
        if latest_period is None:
            recent_df = self.star.lines.limit(0)
        else:
            recent_df = Dashboard(
                self.star, self.selection.in_last_months(n_months, latest_period)
            ).lines
        return customs.get_top_products_per_office(recent_df, self.dimensions, n)

    def truckloads(self, n: int = 200) -> DataFrame:
        """Return the top ``n`` (product, flow) pairs by number of truckloads."""
        return records.truckloads(self.lines, self.dimensions, n)

    def top_records(self, n: int = 500) -> DataFrame:
        """Return the top ``n`` individual records by value."""
        return records.top_records(self.lines, self.dimensions, n)

    def export_office_products(
        self, path: str, n_months: int = 12, n: int = 10
    ) -> DataFrame:
        """Write :meth:`office_products` as CSV and return its rows."""
        report = materialize(self.office_products(n_months, n))
        write_csv(report, path, ["customs_code", "flow", "rank"])
        return report

    def export_truckloads(self, path: str, n: int = 200) -> DataFrame:
        """Write :meth:`truckloads` as CSV and return its rows."""
        report = materialize(self.truckloads(n))
        write_csv(report, path, ["rank"])
        return report

    def export_top_records(self, path: str, n: int = 500) -> DataFrame:
        """Write :meth:`top_records` as CSV with display formatting and return the unformatted rows."""
        report = materialize(self.top_records(n))
        write_csv(
            records.with_display_values(report), path, records.record_sort_order()
        )
        return report

    def chart_totals(self) -> DataFrame:
        """Return all chart aggregates per ``panel``, ``item`` and flow, scanning each fact table once."""
        limits = {**MARKET_RANKINGS, **PRODUCT_RANKINGS, **FACTOR_RANKING}
        line_totals = aggregate_by_member(
            self.lines, self.dimensions, ["month", *limits], named=False
        )
        municipal_totals = aggregate_by_member(
            self.municipal, self.dimensions, MUNICIPAL_RANKING, named=False
        )
        totals = materialize(line_totals.union(municipal_totals))

        is_month = col("dimension") == "month"
        monthly = totals.filter(is_month)
        overall = monthly.groupBy(
            lit("kpi").alias("dimension"), lit("all").alias("code"), "flow"
        )
        overall = overall.agg(*sum_measures("fob_usd", "net_kg"))
        top_members = rankings.keep_top_members(
            totals.filter(~is_month), {**limits, **MUNICIPAL_RANKING}
        )
        panels = overall.union(monthly.select(*overall.columns)).union(
            top_members.select(*overall.columns)
        )
        return panels.withColumnsRenamed({"dimension": "panel", "code": "item"})
