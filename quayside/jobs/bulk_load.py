"""Bulk load the yearly files in a directory without change detection, e.g. for a historical backfill."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql.functions import col, count_if

from quayside.jobs.file_store import FileStore
from quayside.model import PRODUCT, Grain, fact_files
from quayside.operators.polls import POLL_KEY
from quayside.sources import landing
from quayside.sources.folder import FolderFiles
from quayside.sources.parquet import WriteReport

log = logging.getLogger(__name__)


class YearlyLoadResult(NamedTuple):
    """Result of a bulk load. If no files were found, nothing is written and ``written`` is None."""

    rows_per_file: dict[str, int]
    skipped_files: list[str]
    written: WriteReport | None


def load_yearly_files(
    source_dir: str, store: FileStore, years: Iterable[int], grain: Grain = PRODUCT
) -> YearlyLoadResult:
    """Load one grain's yearly files from ``source_dir``, using the same rules and store as the update job.

    Each file overwrites all rows previously loaded from it, even if it is now empty; years without a
    file are skipped. A malformed line fails the job before anything is overwritten.
    """
    source = FolderFiles(store.spark, source_dir)
    expected = fact_files([grain], years)
    headers_df = source.headers(expected)
    file_names = sorted(row.file_name for row in headers_df.collect())
    skipped = [file.file_name for file in expected if file.file_name not in file_names]
    log.info("skipped, as there is no such file: %s", skipped)
    if not file_names:
        return YearlyLoadResult({}, skipped, None)

    observation = Observation()
    with source.blocks(headers_df, expected) as blocks:
        if (
            bad_line := landing.bad_lines(blocks)
            .orderBy("file_name", "line_no")
            .first()
        ):
            raise ValueError(f"bad line in {bad_line.file_name}: {bad_line.line}")
        counts = [count_if(col("file_name") == name).alias(name) for name in file_names]
        write_report = store.stage_facts(
            landing.read_facts(blocks, grain).observe(observation, *counts), grain
        )
    store.ledger.record(
        landing.with_file_kind(
            headers_df.join(source.checksums(headers_df, expected), POLL_KEY), expected
        )
    )

    rows_per_file = {name: observation.get.get(name, 0) for name in file_names}
    log.info("rows read per file: %s", rows_per_file)
    return YearlyLoadResult(rows_per_file, skipped, write_report)
