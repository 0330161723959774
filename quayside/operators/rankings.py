"""Top-N rankings by trade value. Ties are broken by ascending code for deterministic results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dense_rank,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from quayside.functions.literals import map_lookup
from quayside.functions.measures import sum_measures_or_zero
from quayside.operators.dimensions import Dimensions
from quayside.operators.members import aggregate_by_member


def keep_top_n(
    totals: DataFrame, partition_cols: Sequence[str], code_col: str, n: int
) -> DataFrame:
    """Keep all rows for the top ``n`` codes by ``fob_usd`` in each group, and add each code's ``rank``.

    Codes are ranked on the sum of their rows, for example across flows. Each task keeps only its
    local top ``n`` before the shuffle.
    """
    code_total = zeroifnull(
        F.sum("fob_usd").over(Window.partitionBy(*partition_cols, code_col))
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("combined_usd"), code_col
    )
    return (
        totals.withColumn("combined_usd", code_total)
        .withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= n)
        .withColumn("rank", col("rank").cast("long"))
        .drop("combined_usd")
    )


def keep_top_members(member_totals: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Keep the top-ranked members of each dimension, up to that dimension's limit."""
    ranked = keep_top_n(member_totals, ["dimension"], "code", max(limits.values()))
    return ranked.filter(col("rank") <= map_lookup("dimension", limits))


def get_top_members(
    lines: DataFrame, dimensions: Dimensions, limits: Mapping[str, int]
) -> DataFrame:
    """Return the top codes of each dimension in ``limits``, such as ``{"country": 15}``, split by flow.

    Null codes are excluded; codes missing from the dimension table are still ranked.
    """
    ranked = keep_top_members(aggregate_by_member(lines, dimensions, limits), limits)
    return ranked.select(
        "dimension", "rank", "code", "name", "flow", "fob_usd", "net_kg", "n_records"
    )


def top_municipalities(
    municipal: DataFrame, dimensions: Dimensions, n: int = 15
) -> DataFrame:
    """Return the top ``n`` municipalities, split by flow and by the state on their fact records."""
    totals = aggregate_by_member(
        municipal, dimensions, ["municipality"], by=["state_code", "flow"]
    )
    ranked = dimensions.attach(
        keep_top_members(totals, {"municipality": n}), "state_name"
    )
    return ranked.select(
        "rank", "code", "name", "state_code", "state_name", "flow", "fob_usd", "net_kg"
    )


def factor_composition(
    lines: DataFrame, dimensions: Dimensions, n: int = 10
) -> DataFrame:
    """Return the top ``n`` product classes grouped by name, each with its share of the top-``n`` total."""
    ranked = get_top_members(lines, dimensions, {"factor": n})
    factor_totals = ranked.groupBy("dimension", col("name").alias("factor_name")).agg(
        *sum_measures_or_zero("fob_usd")
    )
    top_n_total = F.sum("fob_usd").over(Window.partitionBy("dimension"))
    return factor_totals.select(
        "factor_name", "fob_usd", try_divide("fob_usd", top_n_total).alias("share")
    )


def with_state_suffix(ranking: DataFrame) -> DataFrame:
    """Format the names in a municipality ranking as 'Name (ST)'. The name is null if the state is null."""
    label = concat("name", lit(" ("), "state_code", lit(")"))
    return ranking.withColumns({"dimension": lit("municipality"), "name": label})


def build_chart_bars(ranking: DataFrame) -> DataFrame:
    """Return one bar per dimension and display label, in billions of US$, numbered by ascending value.

    Codes with the same label are summed into one bar.
    """
    labelled = ranking.filter(isnotnull("name")).withColumnRenamed("name", "label")
    bars = labelled.groupBy("dimension", "label").agg(*sum_measures_or_zero("fob_usd"))
    sort_order = row_number().over(
        Window.partitionBy("dimension").orderBy("fob_usd", "label")
    )
    return bars.select(
        "dimension",
        "label",
        (col("fob_usd") / 1e9).alias("fob_billions"),
        sort_order.cast("long").alias("sort_order"),
    )
