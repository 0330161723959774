"""Ingestion jobs that load polled raw files into typed tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from quayside.filesystem import new_scratch_path
from quayside.jobs import dimension_files, load, update
from quayside.jobs.code_history import CodeHistory
from quayside.jobs.file_store import FileStore
from quayside.jobs.sync import sync_files
from quayside.model import (
    CODE_GROUP,
    CODE_TABLES,
    CORE_CODE_FILES,
    DEFAULT_YEARS,
    FILE_GROUPS,
    FILE_KEY,
    MUNICIPAL,
    PRODUCT,
    expected_files,
)
from quayside.operators.dimensions import build_dimension
from quayside.operators.polls import (
    classify_polls,
    list_expected_files,
    get_latest_statuses,
    manifest,
    select_poll_metadata,
)
from quayside.runtime import materialize
from quayside.sources import landing
from quayside.sources.parquet import store
from quayside.sources.published import PublishedTables


def sync_source_files(
    spark: SparkSession, data_dir: str, out: str | None = None, force: bool = False
) -> DataFrame:
    """Sync a copy of each published file and return the outcome of every poll."""
    polls_df = PublishedTables(spark, data_dir).polls
    return sync_files(
        polls_df, out or new_scratch_path(spark, "held_copies"), force
    ).outcomes


def source_manifest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    groups: Iterable[str] = FILE_GROUPS,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Write a manifest of each folder's expected files, with the stored copy's size, timestamp and checksum."""
    manifest_df = manifest(
        PublishedTables(spark, data_dir).polls, expected_files(groups, years)
    )
    return store(manifest_df, out or new_scratch_path(spark, "manifest"))


def source_changes(
    spark: SparkSession,
    data_dir: str,
    groups: Iterable[str] = FILE_GROUPS,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Report whether the latest poll of each expected file fetched a new version, found no change, or failed."""
    metadata_df = materialize(
        select_poll_metadata(PublishedTables(spark, data_dir).polls)
    )
    return get_latest_statuses(
        classify_polls(metadata_df),
        list_expected_files(metadata_df, expected_files(groups, years)),
    )


def load_product_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the yearly export and import files into one typed table."""
    polls_df = PublishedTables(spark, data_dir).polls
    return load.load_landed_facts(
        polls_df, PRODUCT, out or new_scratch_path(spark, "product_facts")
    ).facts


def load_municipal_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the yearly municipality files into one typed table."""
    polls_df = PublishedTables(spark, data_dir).polls
    return load.load_landed_facts(
        polls_df, MUNICIPAL, out or new_scratch_path(spark, "municipal_facts")
    ).facts


def load_code_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the code files as strings, regardless of encoding or schema, and return one row per cell."""
    polls_df = PublishedTables(spark, data_dir).polls
    code_lines_df = load.load_code_files(
        polls_df, out or new_scratch_path(spark, "code_files"), CORE_CODE_FILES
    )
    exploded_cells = explode("cells").alias("column_name", "cell")
    return code_lines_df.select(
        "folder_id", "file_name", "line_no", exploded_cells, "encoding"
    )


def load_country_dimension(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build each folder's country dimension from its raw country and bloc files."""
    file_names = [CODE_TABLES[table].file_name for table in ("country", "bloc")]
    blocks_df = load.current_blocks(
        PublishedTables(spark, data_dir).polls,
        expected_files([CODE_GROUP], code_files=file_names),
    )
    countries_df = build_dimension(
        "country", partial(landing.read_code_lines, blocks_df), by=["folder_id"]
    )
    return store(countries_df, out or new_scratch_path(spark, "country_dimension"))


def audit_fact_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each fact file's encoding, header and lines before loading, and write out the malformed lines."""
    return load.audit_fact_files(
        PublishedTables(spark, data_dir).polls,
        out or new_scratch_path(spark, "bad_lines"),
    )


def monthly_update(
    spark: SparkSession, data_dir: str, out: str | None = None, **options
) -> DataFrame:
    """Fetch, load and validate every folder. ``options`` are passed to :func:`run_update`."""
    file_store = FileStore(spark, out or new_scratch_path(spark, "file_store"))
    return update.run_update(
        file_store, PublishedTables(spark, data_dir).polls, **options
    ).stages


def load_dimension_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each folder's nine dimensions from its ten raw code files and return one row per stored cell."""
    polls_df = PublishedTables(spark, data_dir).releases
    load_result = dimension_files.load_dimensions(
        polls_df, out or new_scratch_path(spark, "dimensions")
    )
    return dimension_files.unpivot_dimensions(load_result.tables)


def code_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply new versions of the code files to the change history of each code's name and parent."""
    history = CodeHistory(spark, out or new_scratch_path(spark, "code_history"))
    history.apply(PublishedTables(spark, data_dir).releases)
    return history.read()


def update_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None, **options
) -> DataFrame:
    """Run the pipeline from raw files to enriched tables for every folder, and return the enriched rows."""
    file_store = FileStore(spark, out or new_scratch_path(spark, "file_store"))
    update.update_warehouse(
        file_store,
        landing.PolledFiles(PublishedTables(spark, data_dir).releases),
        **options,
    )
    product_df, municipal_df = (
        file_store.enriched(grain).withColumnsRenamed(
            {f"{prefix}_code": "item_code", f"{prefix}_name": "item_name"}
        )
        for grain, prefix in ((PRODUCT, "product"), (MUNICIPAL, "municipality"))
    )
    name_prefixes = (
        "item",
        "country",
        "bloc",
        "state",
        "mode",
        "customs",
        "hs4",
        "section",
        "factor",
    )
    name_cols = [f"{prefix}_name" for prefix in name_prefixes]
    combined_df = product_df.unionByName(municipal_df, allowMissingColumns=True)
    return combined_df.select(
        *FILE_KEY, "year", "month", "item_code", *name_cols, "net_kg", "fob_usd"
    )
