"""Read CSV files from a landing table that has one row per poll of a published file.

Each poll contains a whole file, so a single task decodes it. The text is then split into blocks of lines
and rebalanced across the cluster, so very large files are validated and parsed in parallel. For files in
a folder, :mod:`quayside.sources.folder` produces the same block format, so the same validation rules apply.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_and,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_instr,
    size,
    struct,
    transform,
    when,
)

from quayside.functions import csv_text
from quayside.functions.literals import map_lookup
from quayside.model import (
    CODE_TABLES,
    CONTROL_COLUMNS,
    FILE_KEY,
    FLOWS,
    GRAINS,
    IMPORT_ONLY_MEASURES,
    IMPORTS,
    OTHER_COLUMNS,
    PERIOD_COLUMNS,
    Grain,
    SourceFile,
)
from quayside.operators.polls import (
    POLL_KEY,
    filter_selected_polls,
    with_poll_metadata,
    select_poll_metadata,
    filter_by_files,
)
from quayside.runtime import cached

POLL_SCHEMA = """
    poll_id bigint, folder_id bigint, file_name string, polled_at timestamp,
    last_modified string, content_length bigint, file_bytes binary
"""

LINES_PER_BLOCK = 10_000

# Fallbacks for columns missing from a file's header: alternative columns and default values.
_FALLBACK_COLUMNS = {"NO_PAIS_ESP": "NO_PAIS", "NO_BLOCO_ESP": "NO_BLOCO"}
_MISSING_COLUMN_DEFAULTS = {"CO_PAIS_ISOA3": ""}


class FileSource(Protocol):
    """Source of published files for an update. ``selected_polls`` is a materialized DataFrame of polls."""

    # The poll metadata column whose value changes whenever the file content does.
    copy_id: str

    def headers(self, files: Sequence[SourceFile]) -> DataFrame:
        """Return poll metadata (see :func:`select_poll_metadata`) covering at least ``files``."""

    def checksums(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> DataFrame:
        """Return each selected poll with the ``checksum`` of its content."""

    def blocks(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> AbstractContextManager[DataFrame]:
        """Provide the selected polls in :func:`read_blocks` format, for repeated reads within the context."""


class PolledFiles:
    """A :class:`FileSource` backed by a table of polls."""

    copy_id = "poll_id"

    def __init__(self, polls: DataFrame):
        self.polls = polls

    def headers(self, files: Sequence[SourceFile]) -> DataFrame:
        return select_poll_metadata(self.polls)

    def checksums(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> DataFrame:
        polls = with_poll_metadata(
            filter_selected_polls(filter_by_files(self.polls, files), selected_polls)
        )
        return polls.select(*POLL_KEY, col("sha256").alias("checksum"))

    def blocks(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> AbstractContextManager[DataFrame]:
        return cached(
            read_blocks(
                filter_selected_polls(
                    filter_by_files(self.polls, files), selected_polls
                ),
                files,
            )
        )


def with_file_kind(df: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Add ``file_group`` and ``flow`` columns, looked up by file name."""
    return df.withColumns(
        {
            "file_group": map_lookup(
                "file_name", {file.file_name: file.file_group for file in files}
            ),
            "flow": map_lookup(
                "file_name", {file.file_name: file.flow for file in files}
            ).cast("string"),
        }
    )


def _with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator to stop Catalyst from inlining the expression at each use."""
    return rows.withColumn(name, explode(array(value)))


def read_blocks(polls: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Split polls of ``files`` into rows of ``block_no`` and ``block``.

    Each row includes the poll key, file kind, ``encoding``, ``header`` and the malformed-line ``pattern``.
    A file with no data lines produces one row with an empty block.
    """
    content = col("file_bytes")
    text_df = with_file_kind(
        polls.select(
            *POLL_KEY, content, csv_text.detect_encoding(content).alias("encoding")
        ),
        files,
    )
    text_df = _with_column_no_inline(
        text_df, "text", csv_text.decoded(content, col("encoding"))
    )
    text_df = text_df.withColumn(
        "header", csv_text.parse_header(col("text"))
    ).withColumn("pattern", bad_line_pattern())
    block_cols = posexplode_outer(
        csv_text.split_into_blocks(col("text"), LINES_PER_BLOCK)
    ).alias("block_no", "block")
    blocks = (
        text_df.select("*", block_cols)
        .drop("file_bytes", "text")
        .fillna({"block_no": 0, "block": ""})
    )
    return blocks.hint("rebalance", *POLL_KEY, "block_no")


def bad_line_pattern() -> Column:
    """Build the regex that matches a file's malformed lines from its ``header``, ``flow`` and ``file_group``."""
    measures_by_kind = {
        f"{flow} {grain.group}": [
            published
            for name, published in grain.layout(flow).items()
            if name in grain.measures
        ]
        for grain in GRAINS
        for flow in FLOWS
    }
    return csv_text.bad_line_pattern(
        col("header"),
        map_lookup(concat_ws(" ", "flow", "file_group"), measures_by_kind),
    )


def is_loadable() -> Column:
    """Return an aggregate expression that is true if no fact file block contains a malformed line."""
    return bool_and(regexp_instr("block", col("pattern")) == 0)


def _explode_data_lines(blocks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per data ``line`` with a 1-based ``line_no``. ``columns`` are evaluated once per block."""
    projected = blocks.select(*FILE_KEY, "block_no", "block", *columns)
    lines = projected.select(
        "*", posexplode(csv_text.split_lines(col("block"))).alias("offset", "line")
    )
    line_no = col("block_no").cast("long") * LINES_PER_BLOCK + col("offset") + 1
    return lines.withColumn("line_no", line_no).drop("block_no", "block", "offset")


def bad_lines(fact_blocks: DataFrame) -> DataFrame:
    """Return the malformed lines that prevent fact files from loading, with their line numbers."""
    candidates = _explode_data_lines(
        fact_blocks.filter(regexp_instr("block", col("pattern")) > 0), "pattern"
    )
    is_malformed = regexp_instr(concat(lit("\n"), "line"), col("pattern")) > 0
    return candidates.filter(is_malformed).select(*FILE_KEY, "line_no", "line")


def _cells_by_name() -> Column:
    cells = transform(
        "header", lambda _, position: csv_text.cell(col("fields"), position)
    )
    return map_from_arrays("header", cells)


def read_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per data line with a ``cells`` map keyed by header name. Accepts any header."""
    lines = _explode_data_lines(blocks, "encoding", "header")
    parsed = _with_column_no_inline(
        lines, "fields", csv_text.split_fields(col("line"), size("header"))
    )
    return parsed.select(
        *FILE_KEY, "line_no", "encoding", _cells_by_name().alias("cells")
    )


def _header_index(published: str | None) -> Column:
    """Return the 0-based index of a column in the header, or -1 if it is missing."""
    if published is None:
        return lit(-1)
    position = array_position("header", published).cast("int") - 1
    if published in _FALLBACK_COLUMNS:
        return when(position >= 0, position).otherwise(
            _header_index(_FALLBACK_COLUMNS[published])
        )
    return position


def read_columns(
    blocks: DataFrame,
    columns: Mapping[str, str | None],
    keep: Sequence[str] = (),
    include_unmapped: bool = False,
) -> DataFrame:
    """Return one row per data line, with ``columns`` as strings matched by header name.

    ``include_unmapped`` adds a map of the remaining cells, keyed by header name.
    """
    positions = array(*map(_header_index, columns.values())).alias("positions")
    lines = _explode_data_lines(
        blocks, *keep, positions, "header", size("header").alias("width")
    )
    parsed = lines.withColumn(
        "fields", csv_text.split_fields(col("line"), col("width"))
    )

    def get_cell(position: Column, published: str | None) -> Column:
        value = csv_text.cell(col("fields"), position)
        if published in _MISSING_COLUMN_DEFAULTS:
            return when(position < 0, _MISSING_COLUMN_DEFAULTS[published]).otherwise(
                value
            )
        return value

    cells = [
        get_cell(get("positions", i), published).alias(name)
        for i, (name, published) in enumerate(columns.items())
    ]
    if include_unmapped:
        mapped_names = [published for published in columns.values() if published]
        cells.append(
            map_filter(
                _cells_by_name(), lambda name, _: ~name.isin(mapped_names)
            ).alias(OTHER_COLUMNS)
        )
    return parsed.select(*FILE_KEY, *keep, "line_no", *cells)


def read_columns_by_file(
    blocks: DataFrame, columns: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    """Like :func:`read_columns`, for polls of files with different schemas, mapping column names per file."""
    positions = []
    for names_by_file in columns.values():
        preferred = map_lookup("file_name", names_by_file).cast("string")
        name = when(array_contains("header", preferred), preferred).otherwise(
            map_lookup(preferred, _FALLBACK_COLUMNS)
        )
        positions.append(array_position("header", name).cast("int") - 1)
    lines = _explode_data_lines(
        blocks,
        "poll_id",
        array(*positions).alias("positions"),
        size("header").alias("width"),
    )
    parsed = lines.withColumn(
        "fields", csv_text.split_fields(col("line"), col("width"))
    )
    cells = [
        csv_text.cell(col("fields"), get("positions", i)).alias(name)
        for i, name in enumerate(columns)
    ]
    return parsed.select(*POLL_KEY, "line_no", inline(array(struct(*cells))))


def read_facts(blocks: DataFrame, grain: Grain) -> DataFrame:
    """Parse the typed fact rows of one grain from blocks that have already been validated."""
    raw_df = read_columns(
        blocks.filter(col("file_group") == grain.group), grain.layout(), keep=["flow"]
    )
    typed_cols = {name: col(name).try_cast("int") for name in PERIOD_COLUMNS}
    for name in grain.measures:
        value = col(name).try_cast("double")
        typed_cols[name] = (
            when(col("flow") == IMPORTS, value)
            if name in IMPORT_ONLY_MEASURES
            else value
        )
    return raw_df.withColumns(typed_cols).select(*FILE_KEY, *grain.columns)


def read_code_lines(
    blocks: DataFrame, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the lines of one code table for each folder."""
    table = CODE_TABLES[name]
    table_blocks = blocks.filter(col("file_name") == table.file_name)
    return read_columns(table_blocks, table.columns, keep, table.passes_through).drop(
        "file_name"
    )


def read_control_lines(control_blocks: DataFrame) -> DataFrame:
    """Read the lines of control files as raw strings."""
    return read_columns(control_blocks, CONTROL_COLUMNS)
