"""Filter options for dimension members that have trade records, and product search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    concat_ws,
    contains,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
)

from quayside.functions.text import strip
from quayside.operators.dimensions import Dimensions
from quayside.operators.members import resolve_dimension_members

OPTION_DIMENSIONS = ("year", "country", "state", "mode", "factor", "hs4", "section")

MIN_TERM_LENGTH = 2
LABEL_NAME_LENGTH = 60


def filter_options(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the years and named members referenced by ``facts``, ranked by name within each dimension."""
    members = resolve_dimension_members(facts, dimensions, OPTION_DIMENSIONS).select(
        "dimension", "code", "name"
    )
    sort_order = row_number().over(
        Window.partitionBy("dimension").orderBy("name", asc_nulls_last("code"))
    )
    return (
        members.filter(isnotnull("name"))
        .distinct()
        .withColumn("sort_order", sort_order.cast("long"))
    )


def get_traded_products(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the code and name of each distinct product in ``facts`` that has a name."""
    codes = facts.select("product_code").distinct()
    return dimensions.attach(codes, "product_name").filter(isnotnull("product_name"))


def search_products(
    products: DataFrame, searches: DataFrame, limit: int = 100
) -> DataFrame:
    """Return up to ``limit`` products per ``filter_id`` whose code or name contains its ``search_text``.

    The lowest product codes are kept. Matching is case-insensitive and accent-sensitive, with no
    wildcards. Terms under two characters match nothing. Full names are searched; only ``label`` is
    truncated, to fit a picker. Terms are deduplicated, and candidate products are found by joining
    on each term's leading bigram.
    """
    terms = searches.select("filter_id", lower(strip(col("search_text"))).alias("term"))
    terms = terms.filter(length("term") >= MIN_TERM_LENGTH)
    prefixes = terms.select(
        "term", left("term", lit(MIN_TERM_LENGTH)).alias("opening")
    ).distinct()

    lowercased = products.withColumns(
        {"code": lower("product_code"), "name": lower("product_name")}
    )
    ngrams = regexp_extract_all(
        concat_ws(" ", "code", "name"), lit(f"(?s)(?=(.{{{MIN_TERM_LENGTH}}}))"), 1
    )
    row_num = row_number().over(Window.partitionBy("term").orderBy("product_code"))
    label = concat_ws(
        " — ", "product_code", left("product_name", lit(LABEL_NAME_LENGTH))
    )
    return (
        lowercased.withColumn("opening", explode(array_distinct(ngrams)))
        .join(prefixes, "opening")
        .filter(contains("code", "term") | contains("name", "term"))
        .withColumn("position", row_num)
        .filter(col("position") <= limit)
        .join(terms, "term")
        .select("filter_id", "product_code", "product_name", label.alias("label"))
    )
