"""Enrich facts with dimension attributes and write the resulting tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.model import MUNICIPAL, PARTITION_COLUMNS, PRODUCT, Grain, text_schema
from quayside.operators.dimensions import Dimensions
from quayside.operators.enrichment import (
    LINE_ATTRIBUTES,
    MUNICIPAL_ATTRIBUTES,
    enriched_lines,
    enriched_municipal,
)
from quayside.sources.parquet import WriteReport, repartition_for_write, write_table

ENRICHED_SCHEMAS = {
    PRODUCT: f"{PRODUCT.schema}, cif_usd double, {text_schema(LINE_ATTRIBUTES)}",
    MUNICIPAL: f"{MUNICIPAL.schema}, {text_schema(MUNICIPAL_ATTRIBUTES)}",
}

_ENRICHERS = {PRODUCT: enriched_lines, MUNICIPAL: enriched_municipal}


def enrich_facts(
    facts: DataFrame, dimensions: Dimensions, grain: Grain, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the enriched facts for ``grain``, passing through the columns in ``keep``."""
    return _ENRICHERS[grain](
        facts, dimensions, [*keep, *StructType.fromDDL(ENRICHED_SCHEMAS[grain]).names]
    )


def write_enriched(
    facts: DataFrame,
    dimensions: Dimensions,
    grain: Grain,
    path: str,
    replace: Literal["table"] | None = None,
) -> WriteReport:
    """Write the enriched table for ``grain``, partitioned by flow and year."""
    enriched_df = enrich_facts(
        repartition_for_write(facts, PARTITION_COLUMNS), dimensions, grain
    )
    return write_table(enriched_df, path, PARTITION_COLUMNS, replace=replace)
