"""Evaluate any number of saved dashboard filters in a single scan of the facts.

Joining facts to filters would evaluate every pair and duplicate each fact once per match. Instead,
the filter table is converted to a bitmap index. Each filter is assigned one bit of a 64-bit *word*,
and each listed code maps to a bitmask of the filters that allow it. A fact needs one lookup per
column and word, regardless of list length. Facts are aggregated by bitmask, and only those
aggregates are joined back to the filters. Filters are not collected to the driver: the index is a
DataFrame, and is broadcast only when it is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from quayside.functions.measures import record_count, sum_measures
from quayside.functions.periods import period, window_start
from quayside.model import EXPORTS, FLOWS
from quayside.operators.dimensions import Dimensions
from quayside.runtime import broadcast_if_small, materialize, run_concurrently

FILTERS_PER_WORD = 64

# Maps each code list in the saved filter table to the fact column it filters on.
SAVED_FILTER_COLUMNS = {
    "countries": "country_code",
    "ufs": "state_code",
    "sections": "section_code",
    "sh4": "hs4_code",
    "vias": "mode_code",
    "fat_agreg": "factor_code",
    "urfs": "customs_code",
    "ncms": "product_code",
}
PRODUCT_GRAIN_FILTER_FIELDS = ("sections", "sh4", "vias", "fat_agreg", "urfs", "ncms")


def _array_size_sql(name: str) -> str:
    return f"zeroifnull(array_size({name}))"


def is_filter_active(name: str) -> Column:
    """Check whether a filter's list column is non-empty. A null or empty list matches everything."""
    return expr(f"{_array_size_sql(name)} > 0")


def _selected_flows() -> Column:
    return array_intersect(
        lit(list(FLOWS)),
        when(is_filter_active("flows"), col("flows")).otherwise(lit([EXPORTS])),
    )


def with_both_flows(filters: DataFrame) -> DataFrame:
    return filters.withColumn("flows", lit(list(FLOWS)))


def in_last_months(filters: DataFrame, n_months: int, last_period: int) -> DataFrame:
    return filters.withColumns(
        {
            "ym_start": lit(window_start(last_period, n_months)),
            "ym_end": lit(last_period),
        }
    )


def at_municipal_grain(filters: DataFrame) -> DataFrame:
    """Null out the lists that do not apply at municipal grain, recording active ones in ``ignored_lists``."""
    ignored_lists = concat_ws(
        ",",
        *(when(is_filter_active(name), name) for name in PRODUCT_GRAIN_FILTER_FIELDS),
    )
    null_lists = dict.fromkeys(
        PRODUCT_GRAIN_FILTER_FIELDS, lit(None).cast("array<string>")
    )
    return filters.withColumn("ignored_lists", ignored_lists).withColumns(null_lists)


def with_unmatched_flows(
    totals: DataFrame, filters: DataFrame, *columns: str
) -> DataFrame:
    """Append a row with null measures per filter and selected flow, so those with no matches still appear."""
    placeholder_rows = filters.select(
        "filter_id", explode(_selected_flows()).alias("flow"), *columns
    )
    return totals.unionByName(placeholder_rows, allowMissingColumns=True)


def _assign_bit_positions(filters: DataFrame) -> DataFrame:
    """Assign each filter a ``word`` and ``bit``, materializing the result so the assignment stays stable."""
    derived_cols = {
        "word": expr(f"number div {FILTERS_PER_WORD}"),
        "bit": expr(f"1L << int(number % {FILTERS_PER_WORD})"),
        "flows": _selected_flows(),
        "has_range": isnotnull("ym_start") & isnotnull("ym_end"),
    }
    return materialize(
        filters.withColumn("number", monotonically_increasing_id()).withColumns(
            derived_cols
        )
    )


def _profile(indexed_filters: DataFrame) -> Row:
    """Collect filter statistics: total size, active lists, and the flows and years any filter can match."""
    total_size_sql = " + ".join(
        map(_array_size_sql, ["year_list", "month_list", *SAVED_FILTER_COLUMNS])
    )
    return indexed_filters.selectExpr(
        f"zeroifnull(sum(1 + {total_size_sql})) AS n_values",
        *(
            f"bool_or({_array_size_sql(name)} > 0) AS {name}"
            for name in SAVED_FILTER_COLUMNS
        ),
        *(f"bool_or(array_contains(flows, '{flow}')) AS {flow}" for flow in FLOWS),
        f"bool_and(has_range OR {_array_size_sql('year_list')} > 0) AS all_name_years",
        "min(if(has_range, ym_start div 100, array_min(year_list))) AS first_year",
        "max(if(has_range, ym_end div 100, array_max(year_list))) AS last_year",
    ).first()


def _partition_predicate(profile: Row) -> Column:
    """Build a literal predicate on flow and year to prune partitions that no filter can match."""
    in_flows = col("flow").isin([flow for flow in FLOWS if profile[flow]])
    in_years = col("year").between(profile.first_year, profile.last_year)
    return in_flows & in_years if profile.all_name_years else in_flows


def _bitmask_agg(conditions: Iterable[str]) -> Column:
    """Aggregate to an array with one bitmask per condition, marking the filters that satisfy it."""
    return array(
        *(expr(f"bit_or(if({condition}, bit, 0))") for condition in conditions)
    )


def _build_word_masks(indexed_filters: DataFrame) -> DataFrame:
    """Build bitmasks per word and flow of the filters that select the flow, restrict dates, or omit each list."""
    has_date_filter = (
        col("has_range")
        | is_filter_active("year_list")
        | is_filter_active("month_list")
    )
    return materialize(
        indexed_filters.withColumn("flow", explode("flows"))
        .groupBy("word", "flow")
        .agg(
            bit_or("bit").alias("in_flow"),
            bit_or(when(has_date_filter, col("bit"))).alias("dated"),
            _bitmask_agg(
                f"{_array_size_sql(name)} = 0" for name in SAVED_FILTER_COLUMNS
            ).alias("unrestricted"),
        )
    )


def _build_bitmap_index(indexed_filters: DataFrame) -> DataFrame:
    """Build bitmasks per word and code of the filters with that code in each list. All columns share this index."""
    return materialize(
        indexed_filters.select(
            "word",
            "bit",
            posexplode(array(*SAVED_FILTER_COLUMNS)).alias("list", "codes"),
        )
        .withColumn("code", explode("codes"))
        .groupBy("word", "code")
        .agg(
            _bitmask_agg(
                f"list = {position}" for position in range(len(SAVED_FILTER_COLUMNS))
            )
        )
    )


def _with_match_masks(
    facts: DataFrame,
    word_masks: DataFrame,
    bitmap_index: DataFrame,
    active_lists: Sequence[str],
) -> DataFrame:
    """Return one row per fact and word, with a ``pattern`` bitmask of filters matching on flow and ``active_lists``."""
    joined = facts.join(word_masks, "flow")
    mask_exprs = ["in_flow"]
    for position, (name, column) in enumerate(SAVED_FILTER_COLUMNS.items()):
        if name in active_lists:
            lookup = bitmap_index.toDF(f"{name}_word", f"{name}_code", f"{name}_bits")
            joined = joined.join(
                lookup, expr(f"{name}_word = word AND {name}_code = {column}"), "left"
            )
            mask_exprs.append(
                f"(zeroifnull({name}_bits[{position}]) | unrestricted[{position}])"
            )
    return joined.withColumn("pattern", expr(" & ".join(mask_exprs)))


def _matches_calendar() -> Column:
    """Check ``period`` against a filter's date range, or against its year and month lists if it has no range."""
    in_years = ~is_filter_active("year_list") | expr(
        "array_contains(year_list, int(period div 100))"
    )
    in_months = ~is_filter_active("month_list") | expr(
        "array_contains(month_list, period % 100)"
    )
    in_range = col("period").between(col("ym_start"), col("ym_end"))
    return when(col("has_range"), in_range).otherwise(in_years & in_months)


def aggregate_by_filter(
    facts: DataFrame,
    dimensions: Dimensions,
    filters: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``n_records`` and the sum of each measure over matching facts, by ``filter_id`` and ``by``.

    A period range has no bounded list of values to index, so date predicates are applied to
    monthly aggregates.
    """
    indexed_filters = _assign_bit_positions(filters)
    jobs = [
        partial(func, indexed_filters)
        for func in (_profile, _build_word_masks, _build_bitmap_index)
    ]
    profile, *lookup_tables = run_concurrently(facts.sparkSession, jobs)
    word_masks, bitmap_index = (
        broadcast_if_small(table, profile.n_values) for table in lookup_tables
    )

    active_lists = [name for name in SAVED_FILTER_COLUMNS if profile[name]]
    enriched = dimensions.attach(
        facts.filter(_partition_predicate(profile)),
        *(SAVED_FILTER_COLUMNS[name] for name in active_lists),
    )
    period_col = when(expr("(pattern & dated) != 0"), period()).alias("period")
    totals_by_mask = (
        _with_match_masks(enriched, word_masks, bitmap_index, active_lists)
        .groupBy("word", "pattern", period_col, *by)
        .agg(record_count(), *sum_measures(*measures))
    )
    set_bits = expr(
        f"filter(transform(sequence(0, {FILTERS_PER_WORD - 1}), n -> 1L << n), b -> (b & pattern) != 0)"
    )
    filter_lookup = indexed_filters.select(
        "word",
        "bit",
        "filter_id",
        "has_range",
        "ym_start",
        "ym_end",
        "year_list",
        "month_list",
    )
    return (
        totals_by_mask.withColumn("bit", explode(set_bits))
        .join(broadcast_if_small(filter_lookup, profile.n_values), ["word", "bit"])
        .filter(_matches_calendar())
        .groupBy("filter_id", *by)
        .agg(*sum_measures("n_records", *measures))
    )
