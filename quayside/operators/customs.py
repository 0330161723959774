"""Trade aggregates and product rankings per customs office."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc_nulls_last,
    isnotnull,
    lit,
    right,
    row_number,
    when,
)

from quayside.functions.display import count_text, flow_label, money_text
from quayside.functions.measures import (
    record_count,
    sum_measures,
    sum_measures_or_zero,
    tonnes,
)
from quayside.functions.text import clean_office_name
from quayside.operators.dimensions import Dimensions

OFFICE_PRODUCT_KEY = ("customs_code", "flow", "product_code")


def _with_office_name(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the cleaned office name, falling back to the office code."""
    name = clean_office_name(coalesce("customs_name", "customs_code"))
    return dimensions.attach(df, "customs_name").withColumn("customs_name", name)


def aggregate_by_office(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate value, weight and record count per office and flow."""
    totals = facts.groupBy("customs_code", "flow").agg(
        *sum_measures("fob_usd", "net_kg"), record_count(facts)
    )
    enriched = _with_office_name(totals, dimensions)
    return enriched.select(
        "customs_code", "customs_name", "flow", "fob_usd", "net_kg", "n_records"
    )


def get_top_heading_per_office(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the highest-value product heading per office and flow, which may be the unknown (null) heading."""
    product_totals = facts.groupBy("customs_code", "flow", "product_code").agg(
        *sum_measures("fob_usd")
    )
    heading_totals = (
        dimensions.attach(product_totals, "hs4_code", "hs4_name")
        .groupBy("customs_code", "flow", "hs4_code", "hs4_name")
        .agg(*sum_measures("fob_usd"))
    )
    value_window = Window.partitionBy("customs_code", "flow").orderBy(
        desc_nulls_last("fob_usd"),
        asc_nulls_last("hs4_code"),
        asc_nulls_last("hs4_name"),
    )
    top_headings = heading_totals.withColumn(
        "rank", row_number().over(value_window)
    ).filter(col("rank") == 1)
    heading = coalesce("hs4_name", "hs4_code").alias("heading")
    enriched = _with_office_name(top_headings, dimensions)
    return enriched.select("customs_code", "flow", heading, "customs_name", "fob_usd")


def top_products_by_weight(
    totals: DataFrame, partition_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` product totals by ``net_kg`` in each group, with their ``rank``."""
    weight_window = Window.partitionBy(*partition_cols).orderBy(
        desc_nulls_last("net_kg"), asc_nulls_last("product_code")
    )
    top_n = totals.withColumn("rank", row_number().over(weight_window)).filter(
        col("rank") <= n
    )
    return top_n.withColumn("rank", col("rank").cast("long"))


def get_top_products_per_office(
    facts: DataFrame, dimensions: Dimensions, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per office and flow, ranked by unrounded weight."""
    totals = facts.groupBy(*OFFICE_PRODUCT_KEY).agg(
        *sum_measures("net_kg", "fob_usd"), record_count(facts)
    )
    return rank_products(totals, dimensions, n)


def rank_products(
    totals: DataFrame, dimensions: Dimensions, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Build a :func:`get_top_products_per_office` report per ``by`` group from office, flow and product totals."""
    top_n = top_products_by_weight(
        totals.filter(isnotnull("customs_code")), [*by, "customs_code", "flow"], n
    )
    return _with_office_name(
        dimensions.attach(top_n, "product_name"), dimensions
    ).select(
        *by,
        "customs_code",
        "customs_name",
        "flow",
        "product_code",
        "product_name",
        tonnes().alias("tonnes"),
        "fob_usd",
        "n_records",
        "rank",
    )


def summarize_top_products(top_products: DataFrame) -> DataFrame:
    """Aggregate a :func:`get_top_products_per_office` report and add formatted display columns.

    Totals match the report as displayed: they cover only the listed products, sum whole tonnes, and
    merge offices that share a name. Use :func:`aggregate_by_office` for the full totals.
    """
    summary = top_products.groupBy("customs_name", "flow").agg(
        *sum_measures_or_zero("tonnes", "fob_usd"),
        count_distinct("product_code").alias("n_products"),
    )
    return summary.withColumns(
        {
            "flow_label": flow_label(col("flow")),
            "tonnes_text": count_text(col("tonnes")),
            "fob_text": money_text(col("fob_usd")),
        }
    )


def build_office_labels(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a label for each office in ``facts``, appending the last four code characters to duplicate names."""
    offices = facts.select("customs_code").dropna().distinct()
    is_duplicate_name = count("*").over(Window.partitionBy("customs_name")) > 1
    name_with_code = concat(
        "customs_name", lit(" ("), right("customs_code", lit(4)), lit(")")
    )
    label = when(is_duplicate_name, name_with_code).otherwise(col("customs_name"))
    return _with_office_name(offices, dimensions).select(
        "customs_code", label.alias("label")
    )
