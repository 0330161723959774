"""Build each folder's nine dimension tables from its ten raw code files."""

from __future__ import annotations

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    inline,
    lit,
    map_entries,
    struct,
    when,
)

from quayside.jobs.load import current_blocks
from quayside.model import (
    ALL_CODE_FILES,
    CODE_GROUP,
    CODE_TABLES,
    DIMENSIONS,
    FILE_KEY,
    OTHER_COLUMNS,
    expected_files,
)
from quayside.operators.dimensions import build_dimension
from quayside.operators.polls import list_expected_files
from quayside.runtime import cached, run_concurrently
from quayside.sources import landing
from quayside.sources.parquet import read_table, write_table

log = logging.getLogger(__name__)


class DimensionLoadResult(NamedTuple):
    """The written ``tables`` and their row counts by dimension, plus the files that have no complete poll."""

    tables: dict[str, DataFrame]
    n_rows: dict[str, int]
    missing_files: DataFrame


def load_dimensions(polls: DataFrame, output_dir: str) -> DimensionLoadResult:
    """Write a new table per dimension under ``output_dir``, keeping the first line per folder and code.

    Columns missing from a source file are null; use ``header`` to distinguish them from empty columns.
    The country dimension is built from two files and always has all its columns.
    """
    files = expected_files([CODE_GROUP], code_files=ALL_CODE_FILES)

    def write_and_reload(name: str, df: DataFrame) -> tuple[DataFrame, int]:
        write_report = write_table(df, f"{output_dir}/{name}")
        return (
            read_table(polls.sparkSession, write_report.path, df.schema),
            write_report.n_rows,
        )

    with cached(current_blocks(polls, files)) as blocks:
        expected_df = list_expected_files(polls, files).select(FILE_KEY)
        missing_df = expected_df.join(blocks.select(FILE_KEY), FILE_KEY, "left_anti")
        missing_files, n_missing = write_and_reload("missing_files", missing_df)

        def load_dimension(name: str) -> tuple[DataFrame, int]:
            read_lines = partial(
                landing.read_code_lines,
                blocks,
                keep=[] if name == "country" else ["header"],
            )
            return write_and_reload(
                name, build_dimension(name, read_lines, by=["folder_id"])
            )

        tables, counts = zip(
            *run_concurrently(
                polls.sparkSession,
                [partial(load_dimension, name) for name in DIMENSIONS],
            )
        )
    n_rows = dict(zip(DIMENSIONS, counts))
    log.info(
        "rows per dimension: %s; %d missing files are listed in %s/missing_files",
        n_rows,
        n_missing,
        output_dir,
    )
    return DimensionLoadResult(dict(zip(DIMENSIONS, tables)), n_rows, missing_files)


def _shorten_column_name(source_column: str) -> str:
    return (
        source_column.removesuffix("_ESP").removesuffix("_GEO").replace("ISOA3", "ISO3")
    )


def unpivot_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the dimension tables to one row per code and source file column, using shortened column names."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        code_table = CODE_TABLES[name]
        columns = {
            **code_table.columns,
            **(CODE_TABLES["bloc"].columns if name == "country" else {}),
        }
        entries = [
            when(
                (
                    lit(True)
                    if name == "country"
                    else array_contains("header", source_column)
                ),
                struct(
                    lit(_shorten_column_name(source_column)).alias("key"),
                    col(column).alias("value"),
                ),
            )
            for column, source_column in columns.items()
            if source_column
        ]
        extra_entries = (
            [map_entries(OTHER_COLUMNS)] if code_table.passes_through else []
        )
        exploded = inline(concat(array_compact(array(*entries)), *extra_entries)).alias(
            "column_name", "cell"
        )
        return df.select(
            "folder_id",
            lit(name).alias("dimension"),
            col(code_table.key).alias("code"),
            exploded,
        )

    return reduce(
        DataFrame.union, (unpivot_table(name, df) for name, df in tables.items())
    )
