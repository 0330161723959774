"""One-off loads and audits of the files stored as rows of a landing table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    size,
    sort_array,
    when,
)

from quayside.functions import csv_text
from quayside.functions.literals import map_lookup
from quayside.model import (
    ALL_CODE_FILES,
    CODE_GROUP,
    DEFAULT_YEARS,
    FILE_KEY,
    GRAINS,
    PARTITION_COLUMNS,
    Grain,
    SourceFile,
    expected_files,
    fact_files,
)
from quayside.operators.polls import get_latest_complete_polls, list_expected_files
from quayside.runtime import broadcast_if_small, cached, materialize
from quayside.sources import landing
from quayside.sources.parquet import WriteReport, read_table, store, write_table

log = logging.getLogger(__name__)


class LandingLoadResult(NamedTuple):
    """The stored ``facts`` and the status of each expected file: 'LOADED', 'REJECTED' or 'SKIPPED'."""

    facts: DataFrame
    files: DataFrame
    counts: dict[str, int]
    written: WriteReport


def current_blocks(polls: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    return landing.read_blocks(get_latest_complete_polls(polls, files), files)


def load_landed_facts(
    polls: DataFrame,
    grain: Grain,
    output_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
) -> LandingLoadResult:
    """Load the current yearly files for ``grain`` into new ``facts`` and ``files`` tables under ``output_dir``.

    A file without a complete copy is skipped. A file with a malformed line is rejected entirely,
    because a partially loaded year would look like a drop in trade.
    """
    expected = fact_files([grain], years)
    with cached(current_blocks(polls, expected)) as blocks:
        load_checks = blocks.groupBy(FILE_KEY).agg(
            landing.is_loadable().alias("loadable")
        )
        status = (
            when(col("loadable"), "LOADED")
            .when(~col("loadable"), "REJECTED")
            .otherwise("SKIPPED")
        )
        files = list_expected_files(polls, expected).join(load_checks, FILE_KEY, "left")
        files = store(
            files.select(*FILE_KEY, status.alias("status")), f"{output_dir}/files"
        )
        counts = dict(files.groupBy("status").count().collect())
        level = logging.WARNING if "REJECTED" in counts else logging.INFO
        log.log(
            level,
            "%s files by status: %s, listed in %s/files",
            grain.group,
            counts,
            output_dir,
        )

        rejected = broadcast_if_small(
            files.filter(col("status") == "REJECTED"), counts.get("REJECTED", 0)
        )
        facts = landing.read_facts(
            blocks.join(rejected, FILE_KEY, "left_anti"), grain
        ).drop("file_name")
        write_report = write_table(facts, f"{output_dir}/facts", PARTITION_COLUMNS)
    return LandingLoadResult(
        read_table(polls.sparkSession, write_report.path, facts.schema),
        files,
        counts,
        write_report,
    )


def load_code_files(
    polls: DataFrame, path: str, file_names: Iterable[str] = ALL_CODE_FILES
) -> DataFrame:
    """Write the current code files as text, partitioned by file name, and return the stored lines.

    Each line retains its ``line_no`` and all its ``cells``, regardless of the file's schema.
    """
    blocks = current_blocks(polls, expected_files([CODE_GROUP], code_files=file_names))
    return store(landing.read_cells(blocks), path, ["file_name"])


def audit_fact_files(
    polls: DataFrame, bad_lines_path: str, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Report each current fact file's encoding, header mismatches and malformed lines, and store those lines."""
    expected = fact_files(GRAINS, years)
    expected_columns = map_lookup(
        "file_name", {file.file_name: list(file.layout.values()) for file in expected}
    )

    def format_column_diff(left: Column | str, right: Column | str) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    with cached(current_blocks(polls, expected)) as blocks:
        bad_lines = store(landing.bad_lines(blocks), bad_lines_path)
        per_file = blocks.groupBy(
            *FILE_KEY,
            "encoding",
            format_column_diff(expected_columns, "header").alias("missing_columns"),
            format_column_diff("header", expected_columns).alias("extra_columns"),
        )
        file_stats = materialize(
            per_file.agg(
                F.sum(size(csv_text.split_lines(col("block")))).alias("n_lines")
            )
        )

    bad_line_stats = bad_lines.groupBy(FILE_KEY).agg(
        count("*").alias("n_bad_lines"), F.min("line_no").alias("first_bad_line")
    )
    audit = file_stats.join(bad_line_stats, FILE_KEY, "left").fillna({"n_bad_lines": 0})
    return audit.withColumn("loadable", col("n_bad_lines") == 0)
