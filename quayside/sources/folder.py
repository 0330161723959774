"""Read published CSV files of any size from a folder, processing each file's splits in parallel."""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    endswith,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.filesystem import exists, qualify_path
from quayside.functions import csv_text
from quayside.functions.literals import create_empty_df, create_literal_df
from quayside.model import SourceFile
from quayside.operators.polls import filter_by_files
from quayside.runtime import run_concurrently
from quayside.sources import landing

_POLL_KEY_SCHEMA = "folder_id bigint, file_name string, poll_id bigint"
_BLOCK_SCHEMA = f"""
    {_POLL_KEY_SCHEMA}, file_group string, flow string, encoding string, header array<string>, pattern string,
    block_no bigint, block string
"""


class FolderFiles:
    """A :class:`landing.FileSource` over the files found recursively under ``path``, with one poll per file.

    Changes are detected from the listed size and modification time, so unchanged files are never opened.
    A fact file may be a directory of part files with the same header. Zero-byte files are treated as
    missing. Each line is its own block, so there is no shuffle and no task holds a whole file in memory.
    """

    copy_id = "last_modified"

    def __init__(self, spark: SparkSession, path: str, folder_id: int = 0):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.folder_id = folder_id
        self._listed: dict[str, Row] = {}
        self._profiles: dict[str, Row] = {}

    def headers(self, files: Sequence[SourceFile]) -> DataFrame:
        """Refresh the folder listing and return poll metadata for each file found."""
        self._listed, self._profiles = (
            self._list(files) if exists(self.spark, self.path) else {}
        ), {}
        now_micros = time.time_ns() // 1000
        polls = [
            (self.folder_id, name, now_micros, file.stamp, True, True)
            for name, file in self._listed.items()
        ]
        schema = f"{_POLL_KEY_SCHEMA}, last_modified string, available boolean, usable boolean"
        return create_literal_df(self.spark, polls, schema).withColumn(
            "polled_at", timestamp_micros("poll_id")
        )

    def checksums(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> DataFrame:
        polls = self._profile_all(selected_polls, files)
        rows = [
            (self.folder_id, name, poll_id, self._profiles[name].checksum)
            for name, poll_id in polls
        ]
        return create_literal_df(
            self.spark, rows, f"{_POLL_KEY_SCHEMA}, checksum string"
        )

    def blocks(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> AbstractContextManager[DataFrame]:
        block_dfs = [
            self._blocks_of(name, poll_id)
            for name, poll_id in self._profile_all(selected_polls, files)
        ]
        return nullcontext(
            reduce(
                DataFrame.union, block_dfs, create_empty_df(self.spark, _BLOCK_SCHEMA)
            )
        )

    def _list(self, files: Sequence[SourceFile]) -> dict[str, Row]:
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        relative_path = regexp_extract(
            substr("path", lit(len(self.path) + 1)), r"\A.*?\.csv(?=/|\z)", 0
        )
        part_files = listing.withColumn("place", relative_path).withColumn(
            "file_name", substring_index("place", "/", -1)
        )
        fingerprint = concat_ws(
            " ", F.sum("length"), unix_micros(F.max("modificationTime"))
        )
        file_stats = (
            filter_by_files(part_files, files)
            .groupBy("file_name")
            .agg(
                F.min("place").alias("place"),
                F.max("place").alias("last_place"),
                count("*").alias("n_pieces"),
                fingerprint.alias("stamp"),
            )
        )
        files_by_name = {file.file_name: file for file in file_stats.collect()}
        if duplicates := sorted(
            name
            for name, file in files_by_name.items()
            if file.place != file.last_place
        ):
            raise ValueError(
                f"{self.path} holds more than one file named {', '.join(duplicates)}"
            )
        return files_by_name

    def _lines(self, file_name: str) -> DataFrame:
        """Return the non-empty lines as raw bytes, with a ``position`` that increases through the file."""
        text_df = self.spark.read.text(
            self.path + self._listed[file_name].place, lineSep="\n"
        )
        raw = col("value").cast("binary")
        line = when(
            endswith(raw, lit(b"\r")), substr(raw, lit(1), length(raw) - 1)
        ).otherwise(raw)
        # The low 33 bits of the ID are the row index within the partition, and a split has more bytes than rows.
        position = col("_metadata.file_block_start") + monotonically_increasing_id() % (
            1 << 33
        )
        return text_df.select(position.alias("position"), line.alias("line")).filter(
            length("line") > 0
        )

    def _profile_all(
        self, selected_polls: DataFrame, files: Sequence[SourceFile]
    ) -> list[Row]:
        """Return the name and poll ID of each selected file that exists, profiling any not yet profiled."""
        polls = (
            selected_polls.filter(col("file_name").isin(list(self._listed)))
            .select("file_name", "poll_id")
            .collect()
        )
        unprofiled_names = sorted({name for name, _ in polls} - self._profiles.keys())
        profiles = run_concurrently(
            self.spark,
            [partial(self._profile, name, files) for name in unprofiled_names],
        )
        self._profiles.update(zip(unprofiled_names, profiles))
        return polls

    def _profile(self, file_name: str, files: Sequence[SourceFile]) -> Row:
        """Return a file's header, checksum and encoding. Needs a full scan, as any line can determine the encoding.

        The checksum also depends on split boundaries, which at worst reloads a touched but unchanged file.
        """
        lines = self._lines(file_name)
        first_line = lit(next((bytes(row.line) for row in lines.take(1)), b""))
        has_invalid_utf8 = bool_or(~is_valid_utf8(col("line").cast("string")))
        stats = lines.agg(
            concat_ws(
                " ", count("*"), F.hex(bit_xor(xxhash64("position", "line")))
            ).alias("checksum"),
            when(has_invalid_utf8, "latin-1").otherwise("utf-8").alias("encoding"),
            count_if(col("line") == first_line).alias("n_headers"),
        )
        header = csv_text.parse_header(csv_text.decoded(first_line, col("encoding")))
        stats = stats.withColumns(
            {"file_name": lit(file_name), "first_line": first_line, "header": header}
        )
        return (
            landing.with_file_kind(stats, files)
            .withColumn("pattern", landing.bad_line_pattern())
            .first()
        )

    def _blocks_of(self, file_name: str, poll_id: int) -> DataFrame:
        profile = self._profiles[file_name]
        lines = self._lines(file_name)
        line = col("line")
        # More headers than part files means a header is repeated in the data, where it must count as malformed.
        if profile.n_headers <= self._listed[file_name].n_pieces:
            lines = lines.filter(line != lit(bytes(profile.first_line)))
        text = (
            line.cast("string")
            if profile.encoding == "utf-8"
            else decode(line, "ISO-8859-1")
        )
        values: dict[str, Column | object] = profile.asDict() | {
            "folder_id": self.folder_id,
            "poll_id": poll_id,
            "block_no": col("position"),
            "block": concat(lit("\n"), text),
        }
        schema = StructType.fromDDL(_BLOCK_SCHEMA)
        return lines.select(
            *(
                lit(values[field.name]).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )
