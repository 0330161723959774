"""Build the full dashboard page for one filter and write one table per panel, in display order.

The product facts are scanned three times regardless of the page's content: for the distinct codes
and months with trade, for the aggregates shared by all charts, and for the individual records. The
municipality facts are scanned once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from quayside.dashboard import MARKET_RANKINGS, PRODUCT_RANKINGS, Dashboard, StarSchema
from quayside.functions.measures import cif_usd, record_count, sum_measures
from quayside.model import EXPORTS, FLOWS
from quayside.operators import catalog, customs, headline, rankings, records, series
from quayside.operators.filters import CODE_FILTER_COLUMNS, TradeFilter, filter_lines
from quayside.runtime import materialize, run_concurrently
from quayside.sources.csv_export import write_csv
from quayside.sources.parquet import store

OFFICE_MONTHS = 12
RECORD_LIMIT = 500
DOWNLOADS = ("office_products", "truckloads", "top_records")

_MONTH_KEY = ("year", "month")
_OFFICE_PRODUCT_KEY = ("customs_code", "product_code")
_FILTER_OPTION_COLUMNS = (
    "country_code",
    "state_code",
    "mode_code",
    "customs_code",
    "product_code",
)


def display_sort_order(df: DataFrame) -> list[Column]:
    """Return the display sort order: by rank or value within each group, otherwise by columns left to right."""
    sortable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    if {"flow_tag", "month_name"} <= set(sortable_cols):
        return records.record_sort_order()
    office_cols = (
        ("customs_code", "flow", "year")
        if {"rank", "customs_code"} <= set(sortable_cols)
        else ()
    )
    group_cols = ("filter_id", "folder_id", "dimension", *office_cols)
    leading_cols = [
        name for name in (*group_cols, "rank", "sort_order") if name in sortable_cols
    ]
    share_order = (
        [desc("share")] if {"factor_name", "share"} <= set(sortable_cols) else []
    )
    return [
        *map(asc_nulls_last, leading_cols),
        *share_order,
        *map(asc_nulls_last, sortable_cols),
    ]


def _aggregate_grouping_sets(
    facts_df: DataFrame,
    by: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate several grouping sets in one scan. Columns outside a row's ``grouping`` are null.

    Operators that ignore null codes can therefore take the whole result in place of the facts.
    """
    grouping_cols = [name for grouping in grouping_sets for name in grouping]
    grouping_label = coalesce(
        *(when(F.grouping(grouping[0]) == 0, grouping[0]) for grouping in grouping_sets)
    )
    grouped = facts_df.groupingSets(
        [[*by, *grouping] for grouping in grouping_sets], *by, *grouping_cols
    )
    return materialize(
        grouped.agg(grouping_label.alias("grouping"), record_count(), *agg_exprs)
    )


def _aggregate_selection(
    dashboard: Dashboard, office_months: int, latest_period: int | None
) -> DataFrame:
    """Aggregate both flows under the code filters, flagged ``in_period`` and ``in_window`` (the office lookback)."""
    date_filter = replace(
        dashboard.selection, flows=FLOWS, **dict.fromkeys(CODE_FILTER_COLUMNS, ())
    )
    in_period = date_filter.condition()
    in_window = (
        lit(False)
        if latest_period is None
        else date_filter.in_last_months(office_months, latest_period).condition()
    )
    code_filter = TradeFilter(
        flows=FLOWS,
        **{name: getattr(dashboard.selection, name) for name in CODE_FILTER_COLUMNS},
    )
    filtered_df = filter_lines(
        dashboard.star.lines.filter(in_period | in_window),
        dashboard.dimensions,
        code_filter,
    )
    return _aggregate_grouping_sets(
        filtered_df.withColumns(
            {"in_period": in_period, "in_window": in_window, "cif_usd": cif_usd()}
        ),
        ["flow", "in_period", "in_window"],
        [_MONTH_KEY, _OFFICE_PRODUCT_KEY, ["country_code"], ["state_code"]],
        F.max("fob_usd").alias("top_fob_usd"),
        *sum_measures("fob_usd", "net_kg", "stat_qty", "cif_usd"),
    )


def _get_panel_builders(
    dashboard: Dashboard, office_months: int, record_limit: int
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each panel, keyed by panel name in display order."""
    star = dashboard.star
    dimensions = dashboard.dimensions
    flows = list(dashboard.selection.flows)
    traded_df = _aggregate_grouping_sets(
        star.lines, ["flow"], [_MONTH_KEY, *([name] for name in _FILTER_OPTION_COLUMNS)]
    )
    totals_df = _aggregate_selection(
        dashboard, office_months, series.get_latest_export_period(traded_df)
    )

    in_flows = col("flow").isin(flows)
    period_df = totals_df.filter("in_period")
    monthly_df, offices_df = (
        period_df.filter(col("grouping") == grouping[0])
        for grouping in (_MONTH_KEY, _OFFICE_PRODUCT_KEY)
    )
    recent_df = totals_df.filter(
        col("in_window") & in_flows & (col("grouping") == _OFFICE_PRODUCT_KEY[0])
    )
    shared_dfs = [
        headline.kpis(monthly_df, flows),
        rankings.get_top_members(
            period_df.filter(in_flows),
            dimensions,
            {**PRODUCT_RANKINGS, **MARKET_RANKINGS},
        ),
        dashboard.top_municipalities(),
        customs.get_top_products_per_office(recent_df, dimensions),
    ]
    kpis_df, rankings_df, municipalities_df, top_products_df = run_concurrently(
        traded_df.sparkSession, [partial(materialize, df) for df in shared_dfs]
    )
    all_rankings_df = rankings_df.unionByName(
        rankings.with_state_suffix(municipalities_df), allowMissingColumns=True
    )
    max_fob_df = offices_df.filter(in_flows).select(col("top_fob_usd").alias("fob_usd"))
    return {
        "freshness": lambda: series.freshness(traded_df, star.updated_at()),
        "filter_options": lambda: catalog.filter_options(
            traded_df.filter(col("flow") == EXPORTS), dimensions
        ),
        "office_options": lambda: customs.build_office_labels(
            traded_df, dimensions
        ).select("label", "customs_code"),
        "product_options": lambda: catalog.get_traded_products(traded_df, dimensions),
        "kpis": lambda: kpis_df,
        "kpi_tiles": lambda: headline.kpi_tiles(kpis_df),
        "monthly_series": lambda: series.monthly_series(monthly_df.filter(in_flows)),
        "yoy_growth": lambda: series.with_formatted_growth(
            series.yoy_growth(monthly_df.filter(in_flows))
        ),
        "trade_balance": lambda: series.trade_balance(monthly_df),
        "rankings": lambda: rankings_df,
        "ranking_bars": lambda: rankings.build_chart_bars(all_rankings_df),
        "factor_composition": lambda: rankings.factor_composition(
            offices_df.filter(in_flows), dimensions
        ),
        "office_products": lambda: top_products_df,
        "office_summary": lambda: customs.summarize_top_products(top_products_df),
        "office_comparison": lambda: customs.aggregate_by_office(
            offices_df, dimensions
        ),
        "office_headings": lambda: customs.get_top_heading_per_office(
            offices_df, dimensions
        ),
        "top_municipalities": lambda: municipalities_df,
        "truckloads": lambda: records.truckloads(
            offices_df.filter(in_flows), dimensions
        ),
        "top_records": lambda: records.top_records(
            dashboard.lines, dimensions, record_limit, max_fob_df
        ),
    }


def write_page(
    star: StarSchema,
    selection: TradeFilter,
    path: str,
    *,
    office_months: int = OFFICE_MONTHS,
    record_limit: int = RECORD_LIMIT,
) -> dict[str, DataFrame]:
    """Write each panel as a new table under ``path``, also export the downloads as CSV, and return the tables.

    Each row gets a ``position`` within its panel. Panel size is bounded by the code lists and row
    limits. The office panels cover the last ``office_months`` instead of the filter's own period.
    """

    def write_panel(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        panel_df = builder()
        position = row_number().over(Window.orderBy(*display_sort_order(panel_df)))
        stored_df = store(panel_df.withColumn("position", position), f"{path}/{name}")
        if name in DOWNLOADS:
            write_csv(
                stored_df.drop("position"),
                f"{path}/{name}.csv",
                display_sort_order(panel_df),
            )
        return stored_df

    dashboard = Dashboard(star, selection)
    builders = _get_panel_builders(dashboard, office_months, record_limit)
    write_tasks = [
        partial(write_panel, name, builder) for name, builder in builders.items()
    ]
    return dict(
        zip(builders, run_concurrently(dashboard.lines.sparkSession, write_tasks))
    )


def serialize_page(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize each row of a stored page to JSON ``content``, keyed by ``panel_no`` and ``position``."""

    def serialize_panel(panel_no: int, name: str) -> DataFrame:
        content = to_json(
            struct(*panels[name].drop("position").columns), {"ignoreNullFields": False}
        )
        return panels[name].select(
            lit(panel_no).alias("panel_no"),
            lit(name).alias("panel"),
            "position",
            content.alias("content"),
        )

    return reduce(
        DataFrame.union,
        (serialize_panel(*entry) for entry in enumerate(panels, start=1)),
    )
