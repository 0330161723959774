"""Aggregations and derived measures for trade records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from quayside.model import IMPORTS

KG_PER_TONNE = 1_000
KG_PER_TRUCK = 15_000

# Relative tolerance for comparing totals.
TOLERANCE = 1e-9


def record_count(df: DataFrame | None = None) -> Column:
    """Count records, summing ``n_records`` instead if ``df`` is pre-aggregated."""
    is_aggregated = df is not None and "n_records" in df.columns
    return (F.sum("n_records") if is_aggregated else count("*")).alias("n_records")


def sum_measures(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name. The sum is null if there are no non-null values."""
    return [F.sum(measure).alias(measure) for measure in measures]


def sum_measures_or_zero(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name. The sum is 0 if there are no non-null values."""
    return [zeroifnull(F.sum(measure)).alias(measure) for measure in measures]


def sum_for_flow(flow: str, measure: Column | str) -> Column:
    """Sum a measure for one flow. The sum is 0 if all its values are null, and null if the flow has no rows."""
    return F.sum(when(col("flow") == flow, zeroifnull(measure)))


def cif_usd() -> Column:
    """Return an import's CIF value (FOB + freight + insurance). Null for exports or if any component is null."""
    cif = col("fob_usd") + col("freight_usd") + col("insurance_usd")
    return when(col("flow") == IMPORTS, cif)


def has_price() -> Column:
    return (col("fob_usd") > 0) & (col("net_kg") > 0)


def price_per_kg() -> Column:
    return try_divide("fob_usd", "net_kg")


def tonnes() -> Column:
    """Convert ``net_kg`` to whole tonnes, rounding half away from zero."""
    return F.round(col("net_kg") / KG_PER_TONNE)


def trucks() -> Column:
    """Convert ``net_kg`` to truckloads, rounding to the nearest integer rather than up."""
    return F.round(col("net_kg") / KG_PER_TRUCK)


def change_pct(base: Column | str) -> Column:
    """Return ``curr_usd - prev_usd`` as a percentage of ``base``, or null if ``base`` is 0."""
    return try_divide(col("curr_usd") - col("prev_usd"), base) * 100


def is_close(expected: Column, actual: Column) -> Column:
    """Check whether two totals are equal within floating-point tolerance. Null if either is null."""
    return F.abs(actual - expected) / greatest(F.abs(expected), lit(1.0)) < TOLERANCE
