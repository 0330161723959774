"""Trade time series: monthly totals, balance, growth and trailing windows.

Facts are pre-aggregated by month before any shuffle, so later steps process twelve rows per year.
Functions that take ``by`` accept either facts or partial aggregates, and compute one result per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.functions.display import (
    flow_label,
    flow_tag,
    month_name,
    period_label,
    format_signed,
    time_label,
)
from quayside.functions.literals import literal_struct_array, create_literal_df
from quayside.functions.measures import (
    change_pct,
    sum_for_flow,
    record_count,
    sum_measures,
    sum_measures_or_zero,
)
from quayside.functions.periods import period, window_start
from quayside.model import EXPORTS, FLOWS

TRAILING_WINDOWS = (1, 3, 6, 12)


def get_export_coverage(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``first_year``, ``last_year`` and ``latest_period`` of exports per group, null without exports."""
    exports = lines.filter(col("flow") == EXPORTS)
    return exports.groupBy(*by).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(period()).alias("latest_period"),
    )


def freshness(lines: DataFrame, updated_at: Column) -> DataFrame:
    """Return a single row for page captions, with the last update time and :func:`get_export_coverage`."""
    return get_export_coverage(lines).select(
        time_label(updated_at).alias("updated_label"), "*"
    )


def get_latest_export_period(lines: DataFrame) -> int | None:
    """Return the latest export month, where trailing windows end, as a scalar to enable partition pruning.

    The latest year is found from the partition columns alone, then only that year is scanned for months.
    """
    exports = lines.filter(col("flow") == EXPORTS)
    latest_year = exports.agg(F.max("year")).first()[0]
    return (
        None
        if latest_year is None
        else exports.filter(col("year") == latest_year).agg(F.max(period())).first()[0]
    )


def monthly_series(lines: DataFrame) -> DataFrame:
    """Sum value and weight by flow and month, and add chart labels. Missing months are not filled."""
    flow = col("flow")
    year = col("year")
    month = col("month")
    totals = lines.groupBy(flow, year, month).agg(*sum_measures("fob_usd", "net_kg"))
    return totals.withColumns(
        {
            "month_name": month_name(month),
            "period_label": period_label(year, month),
            "series_label": concat_ws(" ", flow_tag(flow), year),
            "flow_label": flow_label(flow),
        }
    )


def trade_balance(
    facts: DataFrame, by: Sequence[str] = (), fill_missing: bool = False
) -> DataFrame:
    """Compute exports, imports and the trade balance for each month with data.

    A flow missing from a given month may not be published yet, so its value and the balance are
    null unless ``fill_missing`` is set. A flow missing from every month is filled with 0.
    """
    monthly = facts.groupBy(*by, "year", "month").agg(
        *[sum_for_flow(flow, "fob_usd").alias(flow) for flow in FLOWS]
    )
    months_by_group = monthly.groupBy(*by).agg(
        collect_list(struct("year", "month", *FLOWS)).alias("months"),
        *[
            when((count(flow) == 0) | fill_missing, 0.0).alias(f"{flow}_gap")
            for flow in FLOWS
        ],
    )
    filled_values = [
        coalesce(flow, f"{flow}_gap").alias(f"{flow}_usd") for flow in FLOWS
    ]
    return (
        months_by_group.select("*", inline("months"))
        .select(*by, "year", "month", *filled_values)
        .withColumn("balance_usd", col("exp_usd") - col("imp_usd"))
    )


def yoy_growth(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute year-over-year growth for each flow with values in exactly two years, over their common months.

    The years need not be consecutive. Groups with no common month or a zero base value are dropped.
    """
    group_cols = [*by, "flow"]
    monthly = (
        facts.filter(isnotnull("fob_usd"))
        .groupBy(*group_cols, "year", "month")
        .agg(*sum_measures("fob_usd"))
    )
    years = sort_array(collect_set("year").over(Window.partitionBy(*group_cols)))
    two_year_groups = monthly.withColumn("years", years).filter(size("years") == 2)

    def sum_for_year(year_index: int) -> Column:
        return F.sum(when(col("year") == get("years", year_index), col("fob_usd")))

    common_months = (
        two_year_groups.groupBy(*group_cols, "years", "month")
        .agg(sum_for_year(0).alias("prev_usd"), sum_for_year(1).alias("curr_usd"))
        .dropna(subset=["prev_usd", "curr_usd"])
    )
    return (
        common_months.groupBy(*group_cols, "years")
        .agg(
            sort_array(collect_list("month")).alias("months"),
            *sum_measures("prev_usd", "curr_usd"),
        )
        .filter(col("prev_usd") != 0)
        .select(
            *group_cols,
            get("years", 0).alias("prev_year"),
            get("years", 1).alias("curr_year"),
            size("months").cast("long").alias("n_months"),
            array_join(transform("months", month_name), ", ").alias("common_months"),
            "prev_usd",
            "curr_usd",
            change_pct("prev_usd").alias("growth_pct"),
        )
    )


def with_formatted_growth(growth: DataFrame) -> DataFrame:
    """Add ``growth_text``, such as '+12.5%', to the result of :func:`yoy_growth`."""
    percent_text = replace(format_signed(col("growth_pct"), 1), lit(","))
    return growth.withColumn("growth_text", concat(percent_text, lit("%")))


def compute_trailing_totals(
    lines: DataFrame, windows: Sequence[int] = TRAILING_WINDOWS
) -> DataFrame:
    """Compute each flow's totals over trailing ``windows`` (in months) ending at the latest export month.

    Only the years covered by the longest window are aggregated. The result is empty if there are no exports.
    """
    latest_period = get_latest_export_period(lines)
    window_bounds = [
        (n, flow, window_start(latest_period, n), latest_period)
        for n in windows
        for flow in FLOWS
        if latest_period is not None
    ]
    schema = "n_months int, flow string, period_start int, period_end int"
    in_years = (
        col("year").between(
            window_start(latest_period, max(windows)) // 100, latest_period // 100
        )
        if window_bounds
        else lit(False)
    )
    monthly = (
        lines.filter(in_years)
        .groupBy(col("flow").alias("of_flow"), period().alias("period"))
        .agg(record_count(), *sum_measures("fob_usd", "net_kg"))
    )
    matching_windows = F.filter(
        literal_struct_array(window_bounds, schema),
        lambda window: (window["flow"] == col("of_flow"))
        & col("period").between(window["period_start"], window["period_end"]),
    )
    placeholder_rows = create_literal_df(lines.sparkSession, window_bounds, schema)
    return (
        placeholder_rows.unionByName(
            monthly.select("*", inline(matching_windows)), allowMissingColumns=True
        )
        .groupBy(*placeholder_rows.columns)
        .agg(*sum_measures_or_zero("n_records", "fob_usd", "net_kg"))
    )
