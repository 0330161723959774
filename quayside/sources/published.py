"""Read the publisher's tables from a folder with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from quayside.filesystem import size_in_bytes
from quayside.model import (
    CODE_TABLES,
    CONTROL_COLUMNS,
    MUNICIPAL,
    PRODUCT,
    Grain,
    text_schema,
)
from quayside.operators.dimensions import Dimensions, build_dimension
from quayside.sources.landing import POLL_SCHEMA
from quayside.sources.parquet import last_write_time, read_parquet_stream

# Code tables that each have a dedicated Parquet table.
_DEDICATED_TABLES = {
    "product": "products",
    "hs": "hs_codes",
    "country": "countries",
    "bloc": "country_blocs",
    "municipality": "municipalities",
}

# The small code tables share one lookup table, in which every entry has a code, a name and a group.
_SHARED_TABLE = "code_lists"
_SHARED_COLUMNS = ("list_name", "entry_code", "entry_name", "entry_group", "co_uf")
_STATE_COLUMNS = {"region_name": "entry_group", "state_number": "co_uf"}

_SAVED_FILTER_SCHEMA = """
    filter_id bigint, flows array<string>, year_list array<int>, month_list array<int>,
    countries array<string>, ufs array<string>, sections array<string>, sh4 array<string>,
    vias array<string>, fat_agreg array<string>, urfs array<string>, ncms array<string>,
    ym_start int, ym_end int, search_text string
"""


class PublishedTables:
    """Lazy access to the published tables, with explicit schemas and English column names."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def lines(self) -> DataFrame:
        """Product facts."""
        return self._facts("trade_lines", "volume_id bigint", PRODUCT)

    @cached_property
    def municipal(self) -> DataFrame:
        """Municipality facts."""
        return self._facts("trade_municipal", "volume_id bigint", MUNICIPAL)

    @cached_property
    def revisions(self) -> DataFrame:
        """Rows from later editions of the yearly product files."""
        return self._facts("trade_revisions", "released_at timestamp", PRODUCT)

    @cached_property
    def control_lines(self) -> DataFrame:
        """The publisher's control totals for each file, as raw strings."""
        schema = f"volume_id bigint, line_no bigint, {text_schema(CONTROL_COLUMNS)}"
        return self._read("control_totals", schema, CONTROL_COLUMNS)

    @cached_property
    def polls(self) -> DataFrame:
        """Raw files as downloaded, one row per poll."""
        return self._read("landing_files", POLL_SCHEMA, {})

    @cached_property
    def releases(self) -> DataFrame:
        """Polls of folders that contain all raw files of the star schema."""
        return self._read("release_files", POLL_SCHEMA, {})

    @cached_property
    def saved_filters(self) -> DataFrame:
        """Dashboard filters saved by analysts."""
        return self._read("saved_filters", _SAVED_FILTER_SCHEMA, {})

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions(
            lambda name: build_dimension(name, self.code_lines), self._code_bytes
        )

    def updated_at(self) -> Column:
        """Return the latest modification time across the fact and code tables."""
        tables = (
            "trade_lines",
            "trade_municipal",
            _SHARED_TABLE,
            *_DEDICATED_TABLES.values(),
        )
        return last_write_time(self.spark, map(self._path, tables))

    def code_lines(self, name: str) -> DataFrame:
        """Return every line of a code table with its ``line_no``, including duplicate and null codes."""
        columns = CODE_TABLES[name].columns
        if name in _DEDICATED_TABLES:
            return self._read(
                _DEDICATED_TABLES[name],
                f"line_no bigint, {text_schema(columns)}",
                columns,
            )
        column_mapping = {
            f"{name}_{suffix}": f"entry_{suffix}"
            for suffix in ("code", "name", "group")
        } | _STATE_COLUMNS
        entries = self._short_lists.filter(col("list_name") == name)
        return entries.select(
            "line_no", *[column_mapping[column] for column in columns]
        ).toDF("line_no", *columns)

    @cached_property
    def _short_lists(self) -> DataFrame:
        return self._read(
            _SHARED_TABLE, f"line_no bigint, {text_schema(_SHARED_COLUMNS)}", {}
        )

    def _code_bytes(self, dimension: str) -> int:
        sources = ("country", "bloc") if dimension == "country" else (dimension,)
        tables = [_DEDICATED_TABLES.get(name, _SHARED_TABLE) for name in sources]
        return sum(size_in_bytes(self.spark, self._path(table)) for table in tables)

    def _facts(self, table: str, first_column_ddl: str, grain: Grain) -> DataFrame:
        return self._read(table, f"{first_column_ddl}, {grain.schema}", grain.layout())

    def _read(
        self, table: str, schema: str, column_mapping: Mapping[str, str]
    ) -> DataFrame:
        target_schema = StructType.fromDDL(schema)
        source_fields = [
            StructField(column_mapping.get(f.name, f.name).lower(), f.dataType)
            for f in target_schema
        ]
        return self._scan(self._path(table), StructType(source_fields)).toDF(
            *target_schema.names
        )

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


class PublishedStreams(PublishedTables):
    """The published facts and polls as file streams, read in place with up to ``max_files`` per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, max_files: int | None = None):
        super().__init__(spark, folder)
        self.max_files = max_files

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        # The file stream source only accepts a single file if the path is a glob pattern.
        return read_parquet_stream(
            self.spark, f"{path[:-1]}[{path[-1]}]", schema, self.max_files
        )
