"""Network analysis, clustering, forecasting and imputation models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from quayside.models import families, segments
from quayside.models.expected_flows import estimate_expected_flows
from quayside.models.forecast import forecast_next_year
from quayside.models.freight import FreightModel, filter_estimable_imports
from quayside.models.network import compute_pagerank
from quayside.models.transport_mode import ModeModel
from quayside.sources.published import PublishedTables

log = logging.getLogger(__name__)

# Models are trained on earlier years and evaluated on this one.
HELD_OUT_YEAR = 2026


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each municipality and partner country in the trade network."""
    return compute_pagerank(PublishedTables(spark, data_dir).municipal)


def heading_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headings that the same municipalities specialize in exporting."""
    return families.cluster_heading_families(PublishedTables(spark, data_dir).municipal)


def expected_market_flows(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compare each export market's actual value in ``year`` with the value predicted from the previous year."""
    return estimate_expected_flows(
        PublishedTables(spark, data_dir).municipal, base_year=year - 1, target_year=year
    )


def forecast_monthly_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each heading's exports and imports for the next twelve months."""
    return forecast_next_year(PublishedTables(spark, data_dir).municipal)


def segment_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster export markets into six segments by the mix of product sections they buy."""
    tables = PublishedTables(spark, data_dir)
    return segments.segment_countries(tables.lines, tables.dimensions)


def impute_freight(
    spark: SparkSession, data_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict freight for imports where it is null, and for the held-out year to measure the error."""
    imports_df = filter_estimable_imports(
        PublishedTables(spark, data_dir).lines
    ).select(
        "year",
        "month",
        "product_code",
        "country_code",
        "mode_code",
        "net_kg",
        "fob_usd",
        "freight_usd",
    )
    model = FreightModel.fit(imports_df.filter(col("year") < held_out_year))
    is_held_out = col("year") == held_out_year
    predictions_df = model.predict(
        imports_df.filter(is_held_out | isnull("freight_usd"))
    )
    log.info(
        "freight in %d: %s",
        held_out_year,
        model.errors(predictions_df.filter(is_held_out)),
    )
    return predictions_df


def infer_transport_mode(
    spark: SparkSession, data_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the transport mode for records without a known one, and for the held-out year to measure accuracy."""
    tables = PublishedTables(spark, data_dir)
    facts_df = tables.dimensions.flag_listed(tables.lines, "mode", "is_labelled")
    is_labelled = col("is_labelled")
    is_held_out = col("year") == held_out_year
    model = ModeModel.fit(facts_df.filter(is_labelled & (col("year") < held_out_year)))
    predictions_df = model.predict(facts_df.filter(is_held_out | ~is_labelled))
    log.info(
        "transport mode in %d: %s",
        held_out_year,
        model.accuracy(predictions_df.filter(is_labelled & is_held_out)),
    )
    return predictions_df.select(
        "flow",
        "year",
        "month",
        "product_code",
        "country_code",
        "customs_code",
        "net_kg",
        "fob_usd",
        "mode_code",
        "predicted_mode",
    )
