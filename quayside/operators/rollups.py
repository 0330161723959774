"""Rollups and cubes for drill-down. Facts are pre-aggregated, so grouping sets expand only partial sums."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, grouping, grouping_id

from quayside.functions.measures import (
    sum_for_flow,
    record_count,
    sum_measures,
    sum_measures_or_zero,
)
from quayside.model import FLOWS
from quayside.operators.dimensions import Dimensions

HIERARCHY = ("section_code", "hs2_code", "hs4_code", "hs6_code")

_CUBE_DIMENSIONS = {"bloc": "bloc_name", "region": "region_name", "mode": "mode_code"}


def build_hierarchy_rollup(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up yearly totals per flow, from all products (``depth`` 0) to HS6 subheadings (``depth`` 4).

    Products with no code at a level are grouped under null, so every depth has the same total.
    """
    product_totals = lines.groupBy("flow", "year", "product_code").agg(
        record_count(), *sum_measures("fob_usd", "net_kg")
    )
    grouping_sets = [
        ["flow", "year", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    depth = len(HIERARCHY) - bit_count(grouping_id())
    measures = ["n_records", "fob_usd", "net_kg"]
    return (
        dimensions.attach(product_totals, *HIERARCHY)
        .groupingSets(grouping_sets, "flow", "year", *HIERARCHY)
        .agg(depth.alias("depth"), *sum_measures(*measures))
        .select("flow", "year", "depth", *HIERARCHY, *measures)
    )


def build_balance_cube(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a cube of yearly trade balance over economic bloc, domestic region and transport mode.

    The ``by_`` flags distinguish subtotal nulls from nulls in the data.
    """
    cube_cols = list(_CUBE_DIMENSIONS.values())
    base_totals = (
        dimensions.attach(lines, *cube_cols)
        .groupBy("year", *cube_cols)
        .agg(*[sum_for_flow(flow, "fob_usd").alias(f"{flow}_usd") for flow in FLOWS])
    )
    grouping_sets = [
        ["year", *subset]
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]
    grouping_flags = {
        f"by_{name}": grouping(column) == 0 for name, column in _CUBE_DIMENSIONS.items()
    }
    return (
        base_totals.groupingSets(grouping_sets, "year", *cube_cols)
        .agg(
            *[flag.alias(name) for name, flag in grouping_flags.items()],
            *sum_measures_or_zero("exp_usd", "imp_usd"),
        )
        .select("year", *grouping_flags, *cube_cols, "exp_usd", "imp_usd")
        .withColumn("balance_usd", col("exp_usd") - col("imp_usd"))
    )
