"""Enrich facts with dimension attributes, preserving row counts and totals. Small dimensions are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.functions.measures import cif_usd
from quayside.model import IMPORT_ONLY_MEASURES, IMPORTS, MUNICIPAL, PRODUCT
from quayside.operators.dimensions import Dimensions

LINE_ATTRIBUTES = (
    "product_name",
    "hs6_code",
    "hs6_name",
    "hs4_code",
    "hs4_name",
    "hs2_code",
    "hs2_name",
    "section_code",
    "section_name",
    "factor_code",
    "factor_name",
    "factor_group",
    "country_name",
    "country_iso3",
    "bloc_name",
    "state_name",
    "region_name",
    "mode_name",
    "customs_name",
)
MUNICIPAL_ATTRIBUTES = (
    "municipality_name",
    "country_name",
    "bloc_name",
    "state_name",
    "region_name",
)

ENRICHED_LINE_COLUMNS = (*PRODUCT.columns, "cif_usd", *LINE_ATTRIBUTES)
ENRICHED_MUNICIPAL_COLUMNS = (*MUNICIPAL.columns, *MUNICIPAL_ATTRIBUTES)


def enriched_lines(
    lines: DataFrame,
    dimensions: Dimensions,
    columns: Sequence[str] = ENRICHED_LINE_COLUMNS,
) -> DataFrame:
    """Enrich batch or streaming product facts with dimension names, the product hierarchy and CIF value."""
    is_import = col("flow") == IMPORTS
    import_costs = {name: when(is_import, col(name)) for name in IMPORT_ONLY_MEASURES}
    lines_with_cif = lines.withColumns({**import_costs, "cif_usd": cif_usd()})
    return dimensions.attach(lines_with_cif, *columns).select(*columns)


def enriched_municipal(
    municipal: DataFrame,
    dimensions: Dimensions,
    columns: Sequence[str] = ENRICHED_MUNICIPAL_COLUMNS,
) -> DataFrame:
    """Enrich municipality facts with dimension names, using the record's state rather than the municipality's."""
    return dimensions.attach(municipal, *columns).select(*columns)
