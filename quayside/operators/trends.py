"""Time-series metrics per product.

Window functions run over monthly aggregates, so high-volume products do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.measures import (
    change_pct,
    has_price,
    price_per_kg,
    sum_measures,
    sum_measures_or_zero,
)
from quayside.functions.periods import (
    month_index,
    month_from_index,
    period_from_index,
    year_from_index,
)
from quayside.model import EXPORTS


def with_flow_month_range(df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add ``first`` and ``last``, the minimum and maximum month index of each flow in ``facts_df``.

    The broadcast side has one row per flow.
    """
    ranges_df = facts_df.groupBy("flow").agg(
        F.min(month_index()).alias("first"), F.max(month_index()).alias("last")
    )
    return df.join(broadcast(ranges_df), "flow")


def compute_product_growth(facts_df: DataFrame) -> DataFrame:
    """Compute each product's year-over-year growth and its contribution to the flow's growth.

    Only months in which the flow has values in both years are compared, so a partial year is
    compared with the same months of the previous year. The broadcast calendar has one row per flow
    and month.
    """
    non_null_df = facts_df.filter(isnotnull("fob_usd"))
    prev_year_window = (
        Window.partitionBy("flow", "month").orderBy("year").rangeBetween(-1, -1)
    )
    common_months_df = (
        non_null_df.groupBy("flow", "year", "month")
        .agg(*sum_measures("fob_usd"))
        .repartition("flow")
        .withColumn("year_ago_usd", F.sum("fob_usd").over(prev_year_window))
        .filter(isnotnull("year_ago_usd"))
        .withColumn(
            "base_usd", F.sum("year_ago_usd").over(Window.partitionBy("flow", "year"))
        )
    )
    calendar_df = common_months_df.select(
        "flow",
        "month",
        "base_usd",
        col("year").alias("curr_year"),
        explode(array(col("year") - 1, "year")).alias("year"),
    )

    def sum_fob_if(condition):
        return zeroifnull(F.sum(when(condition, col("fob_usd"))))

    is_current_year = col("year") == col("curr_year")
    return (
        non_null_df.join(broadcast(calendar_df), ["flow", "year", "month"])
        .groupBy("flow", "curr_year", "product_code")
        .agg(
            sum_fob_if(~is_current_year).alias("prev_usd"),
            sum_fob_if(is_current_year).alias("curr_usd"),
            F.max("base_usd").alias("base_usd"),
        )
        .select(
            "flow",
            col("curr_year").alias("year"),
            "product_code",
            "prev_usd",
            "curr_usd",
            change_pct("prev_usd").alias("growth_pct"),
            change_pct("base_usd").alias("contribution_pct"),
        )
    )


def compute_rolling_totals(facts_df: DataFrame) -> DataFrame:
    """Compute the monthly, year-to-date and trailing twelve-month value of each product.

    Months without trade are zero-filled from the product's first month to its flow's last month.
    """
    product_key = ["flow", "product_code"]
    monthly_df = (
        facts_df.filter(isnotnull("product_code"))
        .groupBy(*product_key, month_index().alias("traded"))
        .agg(*sum_measures_or_zero("fob_usd"))
    )
    next_traded_month = lead("traded").over(
        Window.partitionBy(*product_key).orderBy("traded")
    )
    index_col = col("index")
    gap_filled_df = (
        with_flow_month_range(monthly_df, facts_df)
        .withColumn("until", coalesce(next_traded_month - 1, "last"))
        .withColumn("index", explode(sequence("traded", "until")))
        .select(
            *product_key,
            year_from_index(index_col).alias("year"),
            month_from_index(index_col).alias("month"),
            when(index_col == col("traded"), col("fob_usd"))
            .otherwise(0.0)
            .alias("fob_usd"),
        )
    )
    ytd_window = (
        Window.partitionBy(*product_key, "year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    trailing_window = (
        Window.partitionBy(*product_key).orderBy("year", "month").rowsBetween(-11, 0)
    )
    return gap_filled_df.withColumns(
        {
            "ytd_usd": F.sum("fob_usd").over(ytd_window),
            "trailing_usd": F.sum("fob_usd").over(trailing_window),
        }
    )


def find_export_spells(facts_df: DataFrame, max_gap: int = 12) -> DataFrame:
    """Sessionize exports by product and country into spells with sales at most ``max_gap`` months apart.

    A spell is open if a sale in the month after the latest export month would still extend it.
    """
    market_key = ["product_code", "country_code"]
    exports_df = facts_df.filter(
        (col("flow") == EXPORTS) & (col("fob_usd") > 0)
    ).dropna(subset=market_key)
    monthly_df = exports_df.groupBy(*market_key, month_index().alias("index")).agg(
        *sum_measures("fob_usd")
    )

    market_window = Window.partitionBy(*market_key).orderBy("index")
    is_new_spell = col("index") - lag("index").over(market_window) > max_gap
    spells_df = (
        monthly_df.withColumn("spell", count_if(is_new_spell).over(market_window))
        .groupBy(*market_key, "spell")
        .agg(
            F.min("index").alias("first"),
            F.max("index").alias("last"),
            count("*").alias("n_months"),
            *sum_measures("fob_usd"),
        )
    )
    latest_month_index = exports_df.agg(F.max(month_index())).scalar()
    return spells_df.select(
        *market_key,
        period_from_index(col("first")).alias("first_period"),
        period_from_index(col("last")).alias("last_period"),
        "n_months",
        "fob_usd",
        (latest_month_index - col("last") < max_gap).alias("is_open"),
    )


def compute_price_volume_indices(facts_df: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change into Paasche price and Laspeyres volume indices.

    Only products with a price in both months are included. The product of the two indices is the
    ratio of current to previous value.
    """
    monthly_df = (
        facts_df.filter(isnotnull("product_code") & has_price())
        .groupBy("flow", "product_code", "month", "year")
        .agg(*sum_measures("fob_usd", "net_kg"))
    )
    same_month_window = Window.partitionBy("flow", "product_code", "month").orderBy(
        "year"
    )
    prev_values = lag(struct("year", "fob_usd", price_per_kg().alias("price"))).over(
        same_month_window
    )
    return (
        monthly_df.withColumn("before", prev_values)
        .filter(col("before.year") == col("year") - 1)
        .groupBy("flow", "year", "month")
        .agg(
            count("*").alias("n_products"),
            F.sum("before.fob_usd").alias("prev_usd"),
            F.sum("fob_usd").alias("curr_usd"),
            F.sum(col("net_kg") * col("before.price")).alias("at_old_prices"),
        )
        .withColumn("price_index", col("curr_usd") / col("at_old_prices"))
        .withColumn("volume_index", col("at_old_prices") / col("prev_usd"))
        .drop("at_old_prices")
    )
