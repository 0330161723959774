"""Change detection, version history and incremental merges for republished yearly files.

An *edition* is the set of revision rows sharing a ``released_at``, flow and year. It is a full snapshot
of that flow and year, so any record missing from it is treated as deleted.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from quayside.functions.measures import record_count, sum_measures, sum_measures_or_zero
from quayside.model import RECORD_KEY

FlowYear = tuple[str, int]

SUMMARY_KEY = ("flow", "year", "product_code")
SUMMARY_MEASURES = ("n_records", "net_kg", "fob_usd")


def get_latest_releases(df: DataFrame) -> dict[FlowYear, int]:
    """Return the latest non-null ``released_at`` per flow and year, in epoch microseconds.

    There are at most two entries per year. Collecting them allows literal filters that prune partitions.
    """
    released = df.filter(isnotnull("released_at"))
    latest = released.groupBy("flow", "year").agg(unix_micros(F.max("released_at")))
    return {
        (flow, year): release_micros for flow, year, release_micros in latest.collect()
    }


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def in_years(flow_years: Iterable[FlowYear]) -> Column:
    return _any_of(
        (col("flow") == flow) & (col("year") == year) for flow, year in flow_years
    )


def _compare_release_time(
    compare: Callable[[Column, Column], Column], releases: Mapping[FlowYear, int]
) -> Column:
    return _any_of(
        in_years([flow_year])
        & compare(col("released_at"), timestamp_micros(lit(release_micros)))
        for flow_year, release_micros in releases.items()
    )


def in_editions(releases: Mapping[FlowYear, int]) -> Column:
    return _compare_release_time(operator.eq, releases)


def is_newer_edition(held: Mapping[FlowYear, int]) -> Column:
    """Match rows newer than the stored release in ``held``, or whose flow and year have no stored release."""
    return ~_compare_release_time(operator.le, held)


def filter_newer_releases(
    releases: Mapping[FlowYear, int], held: Mapping[FlowYear, int]
) -> dict[FlowYear, int]:
    """Return the ``releases`` that are missing from ``held`` or newer than the release stored there."""
    return {
        key: micros
        for key, micros in releases.items()
        if key not in held or micros > held[key]
    }


def compute_record_changes(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the record keys added, removed or changed by the latest edition of each flow and year.

    Old and new rows are unioned and aggregated together, which is null-safe on the key and avoids a join.
    """
    releases = get_latest_releases(revisions)
    columns = [struct(*RECORD_KEY).alias("key"), "net_kg", "fob_usd"]
    old = lines.filter(in_years(releases)).select(*columns, lit(False).alias("is_new"))
    new = revisions.filter(in_editions(releases)).select(
        *columns, lit(True).alias("is_new")
    )

    side_filters = {"old": ~col("is_new"), "new": col("is_new")}
    aggs = {
        f"{side}_records": count_if(condition)
        for side, condition in side_filters.items()
    }
    for suffix, measure in (("kg", "net_kg"), ("usd", "fob_usd")):
        for side, condition in side_filters.items():
            aggs[f"{side}_{suffix}"] = F.sum(when(condition, col(measure)))
    compared = (
        old.union(new)
        .groupBy("key")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )

    has_changed = _any_of(
        ~equal_null(f"old_{x}", f"new_{x}") for x in ("records", "kg", "usd")
    )
    change_type = (
        when(col("old_records") == 0, "ADDED")
        .when(col("new_records") == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return compared.filter(has_changed).select(
        "key.*", change_type.alias("change_type"), *aggs
    )


def build_monthly_history(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of monthly totals, with each version's validity interval and delta.

    Edition 0 is always the original publication, ``lines``, even if it has no rows for that year. A month
    that an edition deletes gets a final row with zero totals.
    """
    monthly = (
        lines.unionByName(revisions, allowMissingColumns=True)
        .groupBy("flow", "year", "released_at", "month")
        .agg(struct(record_count(), *sum_measures_or_zero("fob_usd")).alias("totals"))
    )
    editions = (
        monthly.repartition("flow", "year")
        .groupBy("flow", "year", "released_at")
        .agg(map_from_entries(collect_list(struct("month", "totals"))).alias("months"))
    )
    release_window = Window.partitionBy("flow", "year").orderBy(
        asc_nulls_first("released_at")
    )
    versioned = editions.withColumns(
        {
            "edition_no": count("released_at").over(release_window).cast("int"),
            "valid_to": lead("released_at").over(release_window),
            "months_before": lag("months").over(release_window),
        }
    )
    all_months = array_union(
        map_keys("months"), map_keys(coalesce("months_before", "months"))
    )

    def get_measure(map_col: str, measure: str) -> Column:
        return zeroifnull(try_element_at(map_col, "month")[measure])

    fob_delta = get_measure("months", "fob_usd") - get_measure(
        "months_before", "fob_usd"
    )
    return versioned.withColumn("month", explode(all_months)).select(
        "flow",
        "year",
        "month",
        "edition_no",
        col("released_at").alias("valid_from"),
        "valid_to",
        get_measure("months", "n_records").alias("n_records"),
        get_measure("months", "fob_usd").alias("fob_usd"),
        when(col("edition_no") > 0, fob_delta).alias("change_usd"),
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """Aggregate the original publication by flow, year and product, as the target for :func:`merge_editions`."""
    null_timestamp = lit(None).cast("timestamp")
    totals = lines.groupBy(*SUMMARY_KEY).agg(
        record_count(), *sum_measures("net_kg", "fob_usd")
    )
    return totals.withColumns(
        {"changed_at": null_timestamp, "released_at": null_timestamp}
    )


def merge_editions(summary: DataFrame, editions: DataFrame) -> DataFrame:
    """Merge newer editions into a product summary in a single pass, as if applied in release order.

    Each edition inserts new products, deletes missing ones and updates those whose measures
    differ. ``changed_at`` is the release that last inserted or updated a row, and ``released_at``
    is the edition that the row currently reflects.
    """
    incoming = editions.groupBy(*SUMMARY_KEY, "released_at").agg(
        record_count(), *sum_measures("net_kg", "fob_usd")
    )
    versions = summary.withColumn("is_held", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )

    release_window = Window.partitionBy("flow", "year").orderBy(
        asc_nulls_first("released_at")
    )
    release_key = struct("flow", "year", "released_at").alias("release")
    timeline = (
        versions.select("flow", "year", "released_at")
        .distinct()
        .select(
            release_key,
            row_number().over(release_window).alias("step"),
            isnull(lead("released_at").over(release_window)).alias("is_last"),
        )
    )

    product_window = Window.partitionBy(*SUMMARY_KEY).orderBy("step")
    current_state = struct("step", *SUMMARY_MEASURES)
    expected_state = lag(
        struct((col("step") + 1).alias("step"), *SUMMARY_MEASURES)
    ).over(product_window)
    change_timestamp = when(col("is_held"), col("changed_at")).when(
        ~current_state.eqNullSafe(expected_state), col("released_at")
    )
    return (
        versions.select("*", release_key)
        .join(timeline, "release")
        .withColumn("stamp", change_timestamp)
        .withColumn("changed_at", F.max("stamp").over(product_window))
        .filter("is_last")
        .select(*summary.columns)
    )
