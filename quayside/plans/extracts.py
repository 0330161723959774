"""Record-level trade extracts, one for each type of filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.model import FLOWS
from quayside.operators.filters import TradeFilter, filter_lines
from quayside.sources.published import PublishedTables

_COLUMNS = (
    "flow",
    "year",
    "month",
    "product_code",
    "country_code",
    "state_code",
    "mode_code",
    "customs_code",
    "net_kg",
    "fob_usd",
)

FIRST_QUARTER_EXPORTS = TradeFilter(years=[2025, 2026], months=[1, 2, 3])

# The period range takes precedence over the year and month filters, which are also set.
TURN_OF_THE_YEAR = TradeFilter(
    flows=FLOWS, years=[2022], months=[7], period_start=202511, period_end=202602
)

WATCH_LIST = TradeFilter(
    flows=FLOWS,
    countries=["123", "219", "236", "830", "999"],
    states=["ZL", "KU", "QL", "QU", "NA"],
    modes=["01", "04", "07"],
    customs=["1275435", "0244849", "0363126", "1244103"],
    products=["07031327", "14011327", "60151327", "65091327", "87091327", "99999999"],
    factors=["01", "02", "08", "11"],
    headings=["0703", "1401", "6015", "7707", "8709", "9999"],
    sections=["II", "III", "XVI", "XVII", "XIX"],
)


def _extract_records(
    spark: SparkSession, data_dir: str, selection: TradeFilter, *lookup_cols: str
) -> DataFrame:
    tables = PublishedTables(spark, data_dir)
    enriched_df = tables.dimensions.attach(tables.lines, *lookup_cols)
    return filter_lines(enriched_df, tables.dimensions, selection).select(
        *_COLUMNS, *lookup_cols
    )


def filter_calendar(
    spark: SparkSession, data_dir: str, selection: TradeFilter = FIRST_QUARTER_EXPORTS
) -> DataFrame:
    """Return the records in the selected years and calendar months."""
    return _extract_records(spark, data_dir, selection)


def filter_period_range(
    spark: SparkSession, data_dir: str, selection: TradeFilter = TURN_OF_THE_YEAR
) -> DataFrame:
    """Return the records in a range of months, which may cross a year boundary."""
    return _extract_records(spark, data_dir, selection)


def filter_dimensions(
    spark: SparkSession, data_dir: str, selection: TradeFilter = WATCH_LIST
) -> DataFrame:
    """Return the records matching the code filters, with the product's factor, heading and section codes."""
    return _extract_records(
        spark, data_dir, selection, "factor_code", "hs4_code", "section_code"
    )
