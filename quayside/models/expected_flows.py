"""Iterative proportional fitting of one year's exports to the next year's marginal totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from quayside.model import EXPORTS
from quayside.models.links import iterate_with_checkpoints, propagation
from quayside.runtime import broadcast_if_small, materialize

_HEADING, _COUNTRY = "hs4_code", "country_code"


def _get_base_cells(
    municipal: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    """Return the base-year cells whose heading and country both have a total in the target year."""

    def sum_fob_for_year(year: int) -> Column:
        return F.sum(when(col("year") == year, col("fob_usd")))

    exports = municipal.filter(
        (col("flow") == EXPORTS)
        & col("year").isin(base_year, target_year)
        & (col("fob_usd") > 0)
    )
    cells = (
        exports.dropna(subset=[_HEADING, _COUNTRY])
        .groupBy(_HEADING, _COUNTRY)
        .agg(
            sum_fob_for_year(base_year).alias("base_usd"),
            sum_fob_for_year(target_year).alias("actual_usd"),
        )
    )
    marginals = {
        f"{key}_total": F.sum("actual_usd").over(Window.partitionBy(key))
        for key in (_HEADING, _COUNTRY)
    }
    return cells.withColumns(marginals).dropna(subset=["base_usd", *marginals])


def estimate_expected_flows(
    municipal: DataFrame, base_year: int, target_year: int, iterations: int = 20
) -> DataFrame:
    """Return expected and actual exports per heading and country.

    Expected values assume that only the marginal totals changed. Each iteration scales all headings
    to their totals and then all countries. A cell is always its base value times a heading factor
    and a country factor, so only the factors are updated and the cells are not reshuffled between
    iterations.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    cells = materialize(_get_base_cells(municipal, base_year, target_year))

    def build_edges(source: str, target: str) -> DataFrame:
        weight = col("base_usd") / col(f"{target}_total")
        return cells.select(source, target, weight).toDF("source", "target", "weight")

    scale_factor = 1 / F.sum(col("weight") * col("value"))
    with (
        propagation(build_edges(_COUNTRY, _HEADING), scale_factor) as fit_headings,
        propagation(build_edges(_HEADING, _COUNTRY), scale_factor) as fit_countries,
    ):
        initial_factors = fit_headings(cells.select(_COUNTRY, lit(1.0)).distinct())
        factors = iterate_with_checkpoints(
            initial_factors, lambda df: fit_headings(fit_countries(df)), iterations - 1
        )

    scaled_usd = col("base_usd") * col("factor")
    share_of_country = scaled_usd / F.sum(scaled_usd).over(Window.partitionBy(_COUNTRY))
    return cells.join(
        broadcast_if_small(factors).toDF(_HEADING, "factor"), _HEADING
    ).select(
        _HEADING,
        _COUNTRY,
        (share_of_country * col(f"{_COUNTRY}_total")).alias("expected_usd"),
        zeroifnull("actual_usd").alias("actual_usd"),
    )
