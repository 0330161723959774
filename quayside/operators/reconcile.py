"""Reconcile facts against the publisher's control totals (row counts and sums) for each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    format_number,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from quayside.functions.display import format_signed
from quayside.functions.literals import literal_struct_array
from quayside.functions.measures import is_close, record_count, sum_measures
from quayside.functions.text import clean_control_cell, decimal_or_null
from quayside.model import CONTROL_METRICS, Grain, SourceFile

_CHECK_SCHEMA = (
    "fact_file string, dataset string, year int, metric string, position int"
)


def control_total_aggs(grain: Grain) -> list[Column]:
    """Return aggregates for the row count and sums in control files. Quantity is null at municipal grain."""
    quantity = (
        F.sum("stat_qty") if "stat_qty" in grain.measures else lit(None).cast("double")
    )
    return [
        record_count(),
        *sum_measures("net_kg", "fob_usd"),
        quantity.alias("stat_qty"),
    ]


def compute_yearly_totals(
    facts: DataFrame, grain: Grain, by: Sequence[str] = ()
) -> DataFrame:
    """The control figures per ``dataset`` (like 'exp_ncm') and year, straight from the facts."""
    totals = facts.groupBy(*by, col("flow").alias("dataset"), "year").agg(
        *control_total_aggs(grain)
    )
    return totals.withColumn("dataset", concat("dataset", lit(f"_{grain.group}")))


def clean_control_lines(control_lines: DataFrame) -> DataFrame:
    """Clean the file names and parse the metrics as numbers. Unparseable values become null."""
    parsed_metrics = {
        name: decimal_or_null(clean_control_cell(col(name))) for name in CONTROL_METRICS
    }
    return control_lines.withColumns(
        {"fact_file": clean_control_cell(col("fact_file")), **parsed_metrics}
    )


def _build_expected_checks(files: Sequence[SourceFile]) -> Column:
    checks = [
        (file.file_name, file.dataset, file.year, published_name.lower(), position)
        for file in files
        for position, (metric, published_name) in enumerate(CONTROL_METRICS.items())
        if metric in ("n_records", *file.grain.measures)
    ]
    return literal_struct_array(checks, _CHECK_SCHEMA)


def _collect_totals_per_volume(
    totals: DataFrame,
    control_lines: DataFrame,
    files: Sequence[SourceFile],
    volume: str,
) -> DataFrame:
    """Return one row per volume in either input, with maps of computed and control totals for ``files``.

    Rows for other years and files keep their volume in the output but add no map entries, so the
    map sizes are bounded by ``files``.
    """
    metrics = array(*[col(name).cast("double") for name in CONTROL_METRICS])
    is_expected_file = col("fact_file").isin([file.file_name for file in files])
    control_totals = (
        clean_control_lines(control_lines)
        .groupBy(volume, when(is_expected_file, col("fact_file")).alias("fact_file"))
        .agg(min_by(metrics, "line_no").alias("figures"))
    )
    computed_totals = totals.select(volume, "dataset", "year", metrics.alias("figures"))

    def collect_metrics_map(key: Column, condition: Column) -> Column:
        return map_from_entries(collect_list(when(condition, struct(key, "figures"))))

    is_expected_year = col("year").isin([file.year for file in files])
    return (
        computed_totals.unionByName(control_totals, allowMissingColumns=True)
        .groupBy(volume)
        .agg(
            collect_set("dataset").alias("datasets"),
            collect_metrics_map(struct("dataset", "year"), is_expected_year).alias(
                "computed_figures"
            ),
            collect_metrics_map(col("fact_file"), isnotnull("fact_file")).alias(
                "claimed_figures"
            ),
        )
    )


def reconcile(
    totals: DataFrame,
    control_lines: DataFrame,
    files: Sequence[SourceFile],
    volume: str = "volume_id",
) -> DataFrame:
    """Return one check per volume, fact file and metric, even when either side is missing.

    ``totals`` is the output of :func:`compute_yearly_totals` grouped by ``volume``. Duplicate control
    lines are resolved by keeping the first. ``status`` is the first match among 'NO_TABLE',
    'NO_CONTROL', 'NO_DATA', 'OK', 'OK_APPROX' and 'MISMATCH'.
    """
    volume_totals = _collect_totals_per_volume(totals, control_lines, files, volume)
    expected_checks = volume_totals.select(
        "*", inline(_build_expected_checks(files))
    ).withColumns(
        {
            "claim": try_element_at("claimed_figures", "fact_file"),
            "total": try_element_at("computed_figures", struct("dataset", "year")),
        }
    )
    official = get("claim", "position")
    computed = get("total", "position")
    status = (
        when(~array_contains("datasets", col("dataset")), "NO_TABLE")
        .when(isnull("claim"), "NO_CONTROL")
        .when(isnull("total"), "NO_DATA")
        .when(computed == official, "OK")
        .when(is_close(official, computed), "OK_APPROX")
        .otherwise("MISMATCH")
    )
    checks = expected_checks.select(
        volume,
        "dataset",
        "year",
        "metric",
        official.alias("official"),
        computed.alias("computed"),
        (computed - official).alias("delta"),
        status.alias("status"),
    )
    return checks.withColumn("ok", col("status").isin("OK", "OK_APPROX"))


def summarize_checks(
    checks: DataFrame, by: Sequence[str] = ("volume_id",)
) -> DataFrame:
    """Count total and failed checks per group, and flag the groups where all passed."""
    counts = checks.groupBy(*by).agg(
        count("*").alias("n_checks"), count_if(~col("ok")).alias("n_failed")
    )
    return counts.withColumn("all_ok", col("n_failed") == 0)


def with_formatted_checks(checks: DataFrame) -> DataFrame:
    """Add the official and computed totals, and the signed delta for mismatches, formatted as whole numbers."""
    delta = when(col("status") == "MISMATCH", col("delta"))
    return checks.withColumns(
        {
            "official_text": format_number("official", 0),
            "computed_text": format_number("computed", 0),
            "delta_text": format_signed(delta, 0),
        }
    )
