"""Distribution of trade across partner countries, home states and customs offices.

Shares are computed after aggregating by code, so window partitions and join inputs scale with the
cardinality of the code tables rather than the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    when,
)

from quayside.functions.measures import sum_measures
from quayside.model import EXPORTS
from quayside.operators.dimensions import Dimensions


def sum_positive_fob(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum positive ``fob_usd`` values by ``group_cols``, excluding rows with a null grouping key."""
    valid_facts = facts.filter(col("fob_usd") > 0).dropna(subset=list(group_cols))
    return valid_facts.groupBy(*group_cols).agg(*sum_measures("fob_usd"))


def compute_market_concentration(lines: DataFrame) -> DataFrame:
    """Compute partner country concentration per flow, year and product.

    ``hhi`` is the Herfindahl-Hirschman index, which is 1 for a single partner.
    """
    product_key = ["flow", "year", "product_code"]
    rank_window = Window.partitionBy(*product_key).orderBy(
        desc("fob_usd"), "country_code"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partners = sum_positive_fob(lines, *product_key, "country_code").withColumns(
        {
            "place": row_number().over(rank_window),
            "share": col("fob_usd") / F.sum("fob_usd").over(total_window),
        }
    )
    share = col("share")
    return partners.groupBy(*product_key).agg(
        *sum_measures("fob_usd"),
        count("*").alias("n_countries"),
        F.sum(share * share).alias("hhi"),
        min_by("country_code", "place").alias("top_country"),
        F.max(share).alias("top_share"),
        F.sum(when(col("place") <= 3, share)).alias("top3_share"),
    )


def compute_export_shares(
    municipal: DataFrame, location_col: str, per_year: bool = False
) -> DataFrame:
    """Compute each heading's ``local_share`` and ``national_share`` of exports per ``location_col``.

    The national totals are broadcast, as they have one row per year, or a single row without ``per_year``.
    """
    by = ["year"] if per_year else []
    group_cols = ["flow", *by]
    local_totals = sum_positive_fob(
        municipal.filter(col("flow") == EXPORTS), *group_cols, location_col, "hs4_code"
    )
    national_totals = local_totals.groupBy(*group_cols).agg(
        F.sum("fob_usd").alias("national_usd")
    )

    def sum_fob_over(column: str) -> Column:
        return F.sum("fob_usd").over(Window.partitionBy(*group_cols, column))

    return local_totals.join(broadcast(national_totals), group_cols).select(
        *by,
        location_col,
        "hs4_code",
        "fob_usd",
        (col("fob_usd") / sum_fob_over(location_col)).alias("local_share"),
        (sum_fob_over("hs4_code") / col("national_usd")).alias("national_share"),
    )


def compute_location_quotients(municipal: DataFrame) -> DataFrame:
    """Compute yearly location quotients. Above 1, a heading's share of state exports exceeds its national share."""
    shares = compute_export_shares(
        municipal, "state_code", per_year=True
    ).withColumnRenamed("local_share", "state_share")
    return shares.withColumn(
        "specialization", col("state_share") / col("national_share")
    )


def allocate_to_offices(
    municipal: DataFrame, lines: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Estimate each municipality's trade per customs office, which neither fact table provides alone.

    A municipality's value per flow, year, state and heading is allocated in proportion to the matching
    product facts. Unmatched value is assigned to a null office, so municipality totals are preserved.
    Both sides are pre-aggregated, so even a hot join key yields at most municipalities times offices rows.
    """
    join_keys = ["flow", "year", "state_code", "hs4_code"]
    office_totals = sum_positive_fob(
        dimensions.attach(lines, "hs4_code"), *join_keys, "customs_code"
    )
    share = col("fob_usd") / F.sum("fob_usd").over(Window.partitionBy(*join_keys))
    shares = office_totals.select(*join_keys, "customs_code", share.alias("share"))

    positive_facts = municipal.filter(col("fob_usd") > 0)
    municipality_totals = positive_facts.groupBy(*join_keys, "municipality_code").agg(
        *sum_measures("fob_usd")
    )
    return (
        municipality_totals.join(shares, join_keys, "left")
        .groupBy("flow", "municipality_code", "customs_code")
        .agg(F.sum(col("fob_usd") * coalesce("share", lit(1.0))).alias("fob_usd"))
    )
