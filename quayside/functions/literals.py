"""Embed small constant tables, such as the list of expected files, in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    from_json,
    inline,
    lit,
    try_element_at,
)
from pyspark.sql.types import ArrayType, StructType


def literal_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs. Use ``inline`` to explode it into one row per element."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(struct_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literals. Unlike with ``createDataFrame``, reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Return ``mapping[key]``, or null if the key is not found."""
    literal_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return try_element_at(literal_map, col(key) if isinstance(key, str) else key)
