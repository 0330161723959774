"""Aggregate facts by the members of several dimensions at once, for rankings, filter options and checks.

Facts are scanned once and aggregated by foreign key. Names and the product hierarchy are joined after
aggregation, and all dimensions derived from the product share one grouping.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from quayside.functions.measures import record_count, sum_measures
from quayside.functions.periods import period
from quayside.operators.dimensions import Dimensions


class BreakdownDimension(NamedTuple):
    """A dimension to group trade by, defined by its source fact column, code column and name column."""

    fact_column: str
    code: str
    name: str


BREAKDOWN_DIMENSIONS = {
    "country": BreakdownDimension("country_code", "country_code", "country_name"),
    "state": BreakdownDimension("state_code", "state_code", "state_name"),
    "mode": BreakdownDimension("mode_code", "mode_code", "mode_name"),
    "customs": BreakdownDimension("customs_code", "customs_code", "customs_name"),
    "unit": BreakdownDimension("unit_code", "unit_code", "unit_name"),
    "municipality": BreakdownDimension(
        "municipality_code", "municipality_code", "municipality_name"
    ),
    "product": BreakdownDimension("product_code", "product_code", "product_name"),
    "factor": BreakdownDimension("product_code", "factor_code", "factor_name"),
    "hs4": BreakdownDimension("product_code", "hs4_code", "hs4_name"),
    "section": BreakdownDimension("product_code", "section_code", "section_name"),
    "year": BreakdownDimension("year", "year", "year"),
    "month": BreakdownDimension("period", "period", "period"),
}


def aggregate_by_code(
    facts: DataFrame,
    columns: Iterable[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count records and sum ``measures`` per ``by``, ``fact_column`` and ``code``. Null codes form their own group."""
    columns = list(columns)
    exploded_codes = posexplode(
        array(*[col(column).cast("string") for column in columns])
    )
    unpivoted = facts.select("*", exploded_codes.alias("position", "code"))
    totals = unpivoted.groupBy(*by, "position", "code").agg(
        record_count(facts), *sum_measures(*measures)
    )
    return totals.withColumn("fact_column", get(lit(columns), "position")).drop(
        "position"
    )


def resolve_dimension_members(
    facts: DataFrame,
    dimensions: Dimensions,
    names: Collection[str],
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
    named: bool = True,
) -> DataFrame:
    """Resolve each fact code to a ``dimension``, ``code`` and ``name``, along with that fact code's totals.

    Both code and name are nullable. If ``named`` is false, name lookups are skipped and ``name`` is the code.
    """
    if unknown := set(names) - set(BREAKDOWN_DIMENSIONS):
        raise ValueError(
            f"unknown dimensions {sorted(unknown)}; choose from {list(BREAKDOWN_DIMENSIONS)}"
        )
    breakdowns = {
        name: (
            BREAKDOWN_DIMENSIONS[name]
            if named
            else BREAKDOWN_DIMENSIONS[name]._replace(
                name=BREAKDOWN_DIMENSIONS[name].code
            )
        )
        for name in names
    }
    fact_columns = list(dict.fromkeys(dim.fact_column for dim in breakdowns.values()))

    totals = aggregate_by_code(
        facts.withColumn("period", period()), fact_columns, measures, by
    )
    totals_with_keys = totals.withColumns(
        {
            column: when(col("fact_column") == column, col("code"))
            for column in fact_columns
        }
    )
    enriched = dimensions.attach(
        totals_with_keys, *[column for dim in breakdowns.values() for column in dim]
    )
    member_structs = [
        struct(
            lit(name).alias("dimension"),
            col(dim.code).alias("code"),
            col(dim.name).alias("name"),
        )
        for name, dim in breakdowns.items()
    ]
    return enriched.select(inline(array(*member_structs)), *by, *measures, "n_records")


def aggregate_by_member(
    facts: DataFrame,
    dimensions: Dimensions,
    names: Collection[str],
    by: Sequence[str] = ("flow",),
    named: bool = True,
) -> DataFrame:
    """Sum value, weight and record count per ``dimension``, non-null ``code``, ``name`` and ``by``.

    A null name falls back to the code. A heading with multiple spellings gets one row per spelling.
    """
    measures = ("fob_usd", "net_kg")
    return (
        resolve_dimension_members(facts, dimensions, names, measures, by, named)
        .filter(isnotnull("code"))
        .repartition("dimension", "code")
        .groupBy("dimension", "code", coalesce("name", "code").alias("name"), *by)
        .agg(*sum_measures(*measures, "n_records"))
    )
