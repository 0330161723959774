"""Data quality checks for issues that control totals cannot detect."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.literals import map_lookup
from quayside.functions.measures import (
    is_close,
    has_price,
    price_per_kg,
    record_count,
    sum_measures,
)
from quayside.model import CODE_TABLES, MUNICIPAL, PRODUCT, RECORD_KEY, Grain
from quayside.operators.dimensions import Dimensions
from quayside.operators.median import compute_exact_medians
from quayside.operators.members import aggregate_by_code
from quayside.runtime import broadcast_if_small

CodeTableLoader = Callable[[str], DataFrame]


def _aggregate_code_usage(
    facts: DataFrame, grain: Grain, tables: Sequence[str]
) -> DataFrame:
    """Aggregate record count and value by ``dimension`` and ``code`` in a single scan of the facts."""
    table_by_column = {CODE_TABLES[name].key: name for name in tables}
    return aggregate_by_code(facts, table_by_column, ["fob_usd"]).select(
        lit(grain.group).alias("grain"),
        map_lookup("fact_column", table_by_column).alias("dimension"),
        "code",
        "n_records",
        "fob_usd",
    )


def _count_code_occurrences(
    load_code_table: CodeTableLoader, tables: Iterable[str]
) -> DataFrame:
    """Count the rows for each non-null code in the code tables, as ``n_lines``."""
    code_dfs = [
        load_code_table(name).select(
            lit(name).alias("dimension"), col(CODE_TABLES[name].key).alias("code")
        )
        for name in dict.fromkeys(tables)
    ]
    all_codes = reduce(DataFrame.union, code_dfs).filter(isnotnull("code"))
    return all_codes.groupBy("dimension", "code").agg(count("*").alias("n_lines"))


def orphan_codes(
    lines: DataFrame, municipal: DataFrame, load_code_table: CodeTableLoader
) -> DataFrame:
    """Return fact codes that are null or missing from their code table, with their record count and value."""
    product_tables = ("product", "unit", "country", "state", "mode", "customs")
    municipal_tables = ("country", "state", "municipality")
    usage = _aggregate_code_usage(lines, PRODUCT, product_tables).union(
        _aggregate_code_usage(municipal, MUNICIPAL, municipal_tables)
    )
    code_counts = _count_code_occurrences(
        load_code_table, product_tables + municipal_tables
    )
    return (
        usage.join(code_counts, ["dimension", "code"], "left")
        .filter(isnull("n_lines"))
        .select(*usage.columns)
    )


def compute_duplicate_code_impact(
    lines: DataFrame, municipal: DataFrame, load_code_table: CodeTableLoader
) -> DataFrame:
    """Return duplicate codes in the code tables, with the records and value that join fan-out would add."""
    product_tables = ("product", "country", "state", "mode", "customs")
    municipal_tables = ("municipality",)
    usage = _aggregate_code_usage(lines, PRODUCT, product_tables).union(
        _aggregate_code_usage(municipal, MUNICIPAL, municipal_tables)
    )
    duplicate_codes = _count_code_occurrences(
        load_code_table, product_tables + municipal_tables
    ).filter(col("n_lines") > 1)
    n_duplicates = col("n_lines") - 1
    return (
        duplicate_codes.join(usage.drop("grain"), ["dimension", "code"], "left")
        .fillna(0, subset=["n_records", "fob_usd"])
        .withColumn("surplus_records", col("n_records") * n_duplicates)
        .withColumn("surplus_usd", col("fob_usd") * n_duplicates)
    )


def find_duplicate_keys(
    lines: DataFrame, group_cols: Sequence[str] = ("volume_id",)
) -> DataFrame:
    """Return record keys duplicated within each group. ``n_versions`` of 1 means exact duplicates.

    Grouping by key and measures first spreads skewed keys across tasks. The key is packed into a
    struct, which is faster to hash and compare than its many individual columns.
    """
    versions = lines.groupBy(
        struct(*group_cols, *RECORD_KEY).alias("key"), *PRODUCT.measures
    ).agg(record_count())
    return (
        versions.groupBy("key")
        .agg(
            *sum_measures("n_records"),
            count("*").alias("n_versions"),
            F.sum(col("fob_usd") * col("n_records")).alias("fob_usd"),
        )
        .filter(col("n_records") > 1)
        .select("key.*", "n_records", "n_versions", "fob_usd")
    )


def find_grain_mismatches(
    lines: DataFrame, municipal: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return mismatches between product and municipal values by flow, month, country and HS4 heading."""
    group_cols = ["flow", "year", "month", "country_code", "hs4_code"]
    value = zeroifnull("fob_usd")
    product_values = dimensions.attach(lines, "hs4_code").select(
        *group_cols, value.alias("product_usd")
    )
    municipal_values = municipal.select(*group_cols, value.alias("municipal_usd"))
    combined = product_values.unionByName(municipal_values, allowMissingColumns=True)
    totals = combined.groupBy(*group_cols).agg(
        *sum_measures("product_usd", "municipal_usd")
    )

    status = (
        when(isnull("municipal_usd"), "PRODUCT_ONLY")
        .when(isnull("product_usd"), "MUNICIPAL_ONLY")
        .when(~is_close(col("product_usd"), col("municipal_usd")), "MISMATCH")
    )
    product_usd = zeroifnull("product_usd")
    municipal_usd = zeroifnull("municipal_usd")
    return totals.filter(status.isNotNull()).select(
        *group_cols,
        product_usd.alias("product_usd"),
        municipal_usd.alias("municipal_usd"),
        (municipal_usd - product_usd).alias("delta_usd"),
        status.alias("status"),
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 10, min_records: int = 10
) -> DataFrame:
    """Return records whose price per kg is more than ``factor`` times above or below the product median.

    The usual cause is a weight entered in the wrong unit. Products with fewer than ``min_records``
    priced records in a flow have no reliable median and are skipped.
    """
    group_cols = ["flow", "product_code"]
    priced = lines.filter(isnotnull("product_code") & has_price()).withColumn(
        "price", price_per_kg()
    )
    medians = broadcast_if_small(
        compute_exact_medians(priced, group_cols, "price", min_records)
    )
    ratio = try_divide("price", "median")
    return (
        priced.join(medians, group_cols)
        .filter((ratio > factor) | (ratio < 1 / factor))
        .select(
            "flow",
            "year",
            "month",
            "product_code",
            "country_code",
            "customs_code",
            "net_kg",
            "fob_usd",
            "price",
            col("median").alias("median_price"),
        )
    )


def aggregate_quantities_by_unit(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Sum quantity and value by flow, product and statistical unit, flagging the product's usual unit."""
    totals = lines.groupBy("flow", "product_code", "unit_code").agg(
        *sum_measures("stat_qty", "fob_usd")
    )
    return dimensions.attach(totals, "unit_name", "usual_unit_code").select(
        "flow",
        "product_code",
        "unit_code",
        "unit_name",
        "stat_qty",
        "fob_usd",
        try_divide("fob_usd", "stat_qty").alias("usd_per_unit"),
        (col("unit_code") == col("usual_unit_code")).alias("is_usual_unit"),
    )
