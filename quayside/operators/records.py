"""Detail reports: top records by value, and truckloads per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bround,
    col,
    count,
    desc_nulls_last,
    format_number,
    lit,
    replace,
    row_number,
)

from quayside.functions.display import count_text, flow_tag, money_text, month_name
from quayside.functions.measures import record_count, sum_measures, tonnes, trucks
from quayside.operators.dimensions import Dimensions

_DESCRIPTIVE_COLUMNS = (
    "flow",
    "year",
    "month",
    "country_name",
    "state_name",
    "customs_code",
    "customs_name",
    "product_code",
    "product_name",
    "hs4_name",
    "mode_name",
    "net_kg",
)


def record_sort_order() -> list[Column]:
    """Return a sort order by descending value. Records have no id, so all displayed columns break ties."""
    return [desc_nulls_last("fob_usd"), *map(asc_nulls_last, _DESCRIPTIVE_COLUMNS)]


def top_records(
    lines: DataFrame,
    dimensions: Dimensions,
    n: int = 500,
    known_records: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` records by value, enriched with dimension names.

    An initial scan of the value column finds the ``n``-th largest value. Filtering on this threshold
    limits dimension lookups to candidate records and lets Parquet skip pages. If ``known_records``
    (a subset of ``lines``) is given, it provides a lower bound for the threshold and avoids that scan.
    """
    top_values = (
        (lines if known_records is None else known_records)
        .select("fob_usd")
        .orderBy(desc_nulls_last("fob_usd"))
        .limit(n)
    )
    n_values, threshold = top_values.agg(count("fob_usd"), F.min("fob_usd")).first()
    candidates = lines.filter(col("fob_usd") >= threshold) if n_values == n else lines
    return (
        dimensions.attach(candidates, *_DESCRIPTIVE_COLUMNS)
        .orderBy(*record_sort_order())
        .limit(n)
        .select(
            *_DESCRIPTIVE_COLUMNS,
            "fob_usd",
            flow_tag(col("flow")).alias("flow_tag"),
            month_name(col("month")).alias("month_name"),
        )
    )


def with_display_values(records: DataFrame) -> DataFrame:
    """Add value and weight as text, rounded half-even to the cent and kilogram, without scientific notation."""

    def format_fixed_point(measure: str, decimals: int) -> Column:
        return replace(format_number(bround(measure, decimals), decimals), lit(","))

    return records.withColumns(
        {
            "fob_shown": format_fixed_point("fob_usd", 2),
            "kg_shown": format_fixed_point("net_kg", 0),
        }
    )


def truckloads(lines: DataFrame, dimensions: Dimensions, n: int = 200) -> DataFrame:
    """Return the top ``n`` (flow, product) pairs by truckloads, with formatted display columns.

    Ranks are assigned after the limit, so the unpartitioned window processes at most ``n`` rows.
    """
    totals = lines.groupBy("flow", "product_code").agg(
        *sum_measures("net_kg", "fob_usd"), record_count(lines)
    )
    sort_order = [
        desc_nulls_last("trucks"),
        desc_nulls_last("fob_usd"),
        asc_nulls_last("product_code"),
        asc("flow"),
    ]
    top_products = totals.withColumn("trucks", trucks()).orderBy(*sort_order).limit(n)
    ranked = top_products.withColumn(
        "rank", row_number().over(Window.orderBy(*sort_order)).cast("long")
    )
    return dimensions.attach(ranked, "product_name").select(
        "rank",
        "flow",
        "product_code",
        "product_name",
        tonnes().alias("tonnes"),
        "fob_usd",
        "trucks",
        "n_records",
        flow_tag(col("flow")).alias("flow_tag"),
        count_text(col("trucks")).alias("trucks_text"),
        count_text(tonnes()).alias("tonnes_text"),
        money_text(col("fob_usd")).alias("fob_text"),
        count_text(col("n_records")).alias("records_text"),
    )
