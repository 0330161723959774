"""Twelve-month forecast per flow and product heading, using a linear trend and monthly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    pmod,
    sequence,
    try_element_at,
    when,
    zeroifnull,
)

from quayside.functions.periods import month_index, month_from_index, year_from_index
from quayside.operators.trends import with_flow_month_range

# Every calendar month must occur twice to separate trend from seasonality.
MIN_HISTORY_MONTHS = 24

# Forecasts below this threshold, including negative ones, are reported as 0.
MIN_FORECAST_USD = 0.001


def _season_stats(index: Column) -> tuple[Column, Column]:
    """Return the occurrence count and mean index of ``index``'s calendar month from ``first`` to ``last``."""
    earliest = col("first") + pmod(index - col("first"), 12)
    latest = col("last") - pmod(col("last") - index, 12)
    return (latest - earliest) / 12 + 1, (earliest + latest) / 2


def _time_sum_of_squares(n_months: Column) -> Column:
    """Return the sum of squared deviations of ``n_months`` consecutive indices from their seasonal means."""
    n_years = floor(n_months / 12)
    n_extra_months = pmod(n_months, 12)

    def sum_of_squares(n_obs: Column) -> Column:
        return 12 * n_obs * (n_obs * n_obs - 1)

    return n_extra_months * sum_of_squares(n_years + 1) + (
        12 - n_extra_months
    ) * sum_of_squares(n_years)


def forecast_next_year(municipal: DataFrame) -> DataFrame:
    """Fit twelve monthly intercepts and one slope to each series by least squares, then extrapolate.

    Each series spans the full month range of its flow, with missing months treated as 0. The fit has a
    closed form in thirteen sums to which missing months add nothing, so one aggregation fits all series.
    """
    n_history = col("last") - col("first") + 1
    history = with_flow_month_range(municipal.filter(isnotnull("hs4_code")), municipal)
    value = zeroifnull("fob_usd")
    _, season_mean_index = _season_stats(month_index())
    fitted = (
        history.filter(n_history >= MIN_HISTORY_MONTHS)
        .groupBy("flow", "hs4_code", "first", "last")
        .agg(
            array(*[F.sum(when(col("month") == m, value)) for m in range(1, 13)]).alias(
                "seasons"
            ),
            (
                F.sum((month_index() - season_mean_index) * value)
                / _time_sum_of_squares(n_history)
            ).alias("slope"),
        )
    )

    forecast_index = col("ahead")
    n_obs, mean_index = _season_stats(forecast_index)
    seasonal_level = (
        zeroifnull(try_element_at("seasons", month_from_index(forecast_index))) / n_obs
    )
    forecast = seasonal_level + col("slope") * (forecast_index - mean_index)
    return fitted.withColumn(
        "ahead", explode(sequence(col("last") + 1, col("last") + 12))
    ).select(
        "flow",
        "hs4_code",
        year_from_index(forecast_index).alias("year"),
        month_from_index(forecast_index).alias("month"),
        when(forecast >= MIN_FORECAST_USD, forecast)
        .otherwise(0.0)
        .alias("forecast_usd"),
        n_history.alias("n_history"),
    )
