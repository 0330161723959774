"""Derive each published file's current version and changes from its poll history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from quayside.functions.literals import literal_struct_array
from quayside.model import FILE_KEY, SOURCE_FILE_SCHEMA, SourceFile
from quayside.runtime import broadcast_if_small, materialize

POLL_KEY = [*FILE_KEY, "poll_id"]
COPY_METADATA_COLUMNS = ("poll_id", "polled_at", "last_modified")
SECONDS_PER_DAY = 86_400

# Split each file's history into buckets of this many poll ids, so no single task processes all of it.
POLLS_PER_BUCKET = 100_000


def with_poll_metadata(polls: DataFrame) -> DataFrame:
    """Add ``size_bytes``, ``sha256``, ``available`` and ``complete``. Spark prunes any that are unused.

    A poll is ``available`` if it has a payload, and ``complete`` if the payload size also matches
    ``content_length``. The size check is skipped when ``content_length`` is null or zero.
    """
    actual_size = octet_length("file_bytes").cast("long")
    expected_size = zeroifnull("content_length")
    return polls.withColumns(
        {
            "size_bytes": actual_size,
            "sha256": sha2("file_bytes", 256),
            "available": isnotnull("file_bytes"),
            "complete": isnotnull("file_bytes")
            & ((expected_size == 0) | (expected_size == actual_size)),
        }
    )


def select_poll_metadata(polls: DataFrame) -> DataFrame:
    """Select the columns that :func:`classify_polls` needs, treating every complete poll as usable."""
    usable = col("complete").alias("usable")
    return with_poll_metadata(polls).select(
        *FILE_KEY, *COPY_METADATA_COLUMNS, "available", usable
    )


def filter_by_files(polls: DataFrame, files: Iterable[SourceFile]) -> DataFrame:
    return polls.filter(col("file_name").isin([file.file_name for file in files]))


def filter_selected_polls(
    polls: DataFrame, selected: DataFrame, n_selected: int | None = None
) -> DataFrame:
    """Semi-join polls to ``selected``, broadcasting it when small to avoid shuffling payloads."""
    return polls.join(
        broadcast_if_small(selected.select(POLL_KEY), n_selected), POLL_KEY, "left_semi"
    )


def matches_last_modified(
    last_modified: Column, cached_last_modified: Column
) -> Column:
    """Check whether Last-Modified matches the cached copy's. Null or empty values never match."""
    return coalesce(
        (last_modified != "") & (last_modified == cached_last_modified), lit(False)
    )


def newest(*columns: Column | str, among: Column | None = None) -> Column:
    """Aggregate to a struct of ``columns`` from the highest ``poll_id``, optionally filtered by ``among``."""
    poll_id = col("poll_id") if among is None else when(among, col("poll_id"))
    return max_by(struct(*columns), poll_id)


def get_latest_usable_poll_ids(poll_metadata: DataFrame) -> DataFrame:
    """Return the ``poll_id`` of each file's latest usable poll."""
    return (
        poll_metadata.filter("usable")
        .groupBy(FILE_KEY)
        .agg(F.max("poll_id").alias("poll_id"))
    )


def get_latest_complete_polls(
    polls: DataFrame, files: Sequence[SourceFile]
) -> DataFrame:
    """Return the latest complete poll for each of ``files``, selected on metadata to avoid shuffling payloads."""
    file_polls = filter_by_files(polls, files)
    return filter_selected_polls(
        file_polls,
        materialize(get_latest_usable_poll_ids(select_poll_metadata(file_polls))),
    )


def list_expected_files(polls: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Return one row per polled folder and expected file."""
    folders = polls.select("folder_id").distinct()
    return folders.select(
        "folder_id", inline(literal_struct_array(files, SOURCE_FILE_SCHEMA))
    )


def manifest(polls: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """List expected files with their current size, Last-Modified and checksum. Only current copies are hashed."""
    copies = with_poll_metadata(get_latest_complete_polls(polls, files)).select(
        *FILE_KEY, "size_bytes", "last_modified", "sha256"
    )
    return list_expected_files(polls, files).join(copies, FILE_KEY, "left")


def get_last_arrival_time(polls: DataFrame) -> DataFrame:
    """Return a single row with the timestamp of the latest complete poll, or null if there is none."""
    return (
        with_poll_metadata(polls)
        .filter("complete")
        .agg(F.max("polled_at").alias("polled_at"))
    )


def _with_previous_non_null(
    polls: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from the same file's earlier polls.

    The window runs within each bucket and falls back to the last value from preceding buckets.
    """
    bucketed = polls.withColumns(
        {"span": floor(col("poll_id") / POLLS_PER_BUCKET), output_col: value}
    )

    def previous_non_null(partition_cols: list[str], order_col: str) -> Column:
        preceding_rows = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(output_col, ignorenulls=True).over(preceding_rows)

    bucket_key = [*FILE_KEY, "span"]
    last_per_bucket = bucketed.groupBy(bucket_key).agg(
        newest(output_col, among=isnotnull(output_col))[output_col].alias(output_col)
    )
    carryover = last_per_bucket.select(
        *bucket_key, previous_non_null(FILE_KEY, "span").alias("carried")
    )
    joined = bucketed.join(carryover, bucket_key)
    return joined.withColumn(
        output_col, coalesce(previous_non_null(bucket_key, "poll_id"), "carried")
    ).drop("span", "carried")


def classify_polls(polls: DataFrame, force: bool = False) -> DataFrame:
    """Add each poll's ``status``, based on ``available`` (has a payload) and ``usable`` (can be cached).

    The status is 'CACHE' if an available poll matches the cached Last-Modified and ``force`` is off,
    otherwise 'DOWNLOADED' if it is usable, otherwise 'ERROR'. After a usable poll, the cached
    Last-Modified equals that poll's whether or not it was downloaded, so the history does not
    need to be replayed sequentially.
    """
    with_cached = _with_previous_non_null(
        polls, "held", when(col("usable"), struct("last_modified"))
    )
    is_unchanged = matches_last_modified(
        col("last_modified"), col("held.last_modified")
    ) & lit(not force)
    status = when(col("available") & is_unchanged, "CACHE").when(
        col("usable"), "DOWNLOADED"
    )
    return with_cached.withColumn("status", status.otherwise("ERROR")).drop("held")


def get_latest_statuses(classified: DataFrame, expected_files: DataFrame) -> DataFrame:
    """Return each expected file's latest ``poll_id`` and ``status``, or 'MISSING' if it was never polled."""
    latest = classified.groupBy(FILE_KEY).agg(newest("poll_id", "status").alias("last"))
    return (
        expected_files.join(latest, FILE_KEY, "left")
        .select(*FILE_KEY, "last.*")
        .fillna({"status": "MISSING"})
    )


def with_cached_poll_id(classified: DataFrame) -> DataFrame:
    """Add ``held_poll_id``, the id of the copy cached after each poll, or null if there is none."""
    downloaded_poll_id = when(col("status") == "DOWNLOADED", col("poll_id"))
    with_previous = _with_previous_non_null(
        classified, "held_poll_id", downloaded_poll_id
    )
    return with_previous.withColumn(
        "held_poll_id", coalesce(downloaded_poll_id, "held_poll_id")
    )


def get_polls_since_cached(polls: DataFrame, held: DataFrame) -> DataFrame:
    """Return polls newer than each file's cached copy, plus that copy as a seed row with ``new`` false.

    New polls get the cached copy's Last-Modified as ``held_stamp``.
    """
    high_water_marks = held.select(
        *FILE_KEY,
        col("poll_id").alias("held_id"),
        col("last_modified").alias("held_stamp"),
    )
    is_newer = isnull("held_id") | (col("poll_id") > col("held_id"))
    new_polls = (
        polls.join(high_water_marks, FILE_KEY, "left").filter(is_newer).drop("held_id")
    )
    seed_rows = held.withColumns(
        {"available": lit(True), "usable": lit(True), "new": lit(False)}
    )
    return new_polls.withColumn("new", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )


def get_latest_downloads(classified: DataFrame, *columns: str) -> DataFrame:
    """Return ``poll_id`` and ``columns`` of each file's latest new download, which is the copy to cache."""
    downloads = classified.filter(col("new") & (col("status") == "DOWNLOADED"))
    latest = downloads.groupBy(FILE_KEY).agg(newest("poll_id", *columns).alias("last"))
    return latest.select(*FILE_KEY, "last.*")


def current_states(poll_metadata: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Return each file's current copy as a single-``day`` snapshot, with its folder's ``fetch`` flag.

    ``fetch`` is true if the latest poll of every fact file is complete or matches the current
    copy's Last-Modified. Files not in ``files`` are grouped under a null file name, which bounds
    the rows per folder while guaranteeing at least one.
    """
    expected_name = when(
        col("file_name").isin([file.file_name for file in files]), col("file_name")
    )
    per_file = poll_metadata.groupBy("folder_id", expected_name.alias("file_name")).agg(
        newest(
            *COPY_METADATA_COLUMNS, among=col("usable") & expected_name.isNotNull()
        ).alias("copy"),
        newest("usable", "available", "last_modified").alias("last"),
    )
    is_cache_hit = col("last.available") & matches_last_modified(
        col("last.last_modified"), col("copy.last_modified")
    )
    fact_file_names = [file.file_name for file in files if file.grain]
    is_fetched = col("file_name").isin(fact_file_names) & (
        col("last.usable") | is_cache_hit
    )
    all_fetched = count_if(is_fetched).over(Window.partitionBy("folder_id")) == len(
        fact_file_names
    )
    return per_file.select(
        *FILE_KEY, lit(0).alias("day"), "copy.*", all_fetched.alias("fetch")
    )


def daily_states(
    poll_metadata: DataFrame,
    files: Sequence[SourceFile],
    held: DataFrame,
    force: bool = False,
) -> DataFrame:
    """Return each file's cached copy at the end of every UTC ``day`` on which its folder was polled.

    ``held`` is the initial cache state. ``fetch`` is true for a folder and day if none of ``files``
    is missing or had a failed poll that day.
    """
    with_day = poll_metadata.withColumn(
        "day", floor(unix_seconds("polled_at") / SECONDS_PER_DAY)
    )
    classified = classify_polls(
        materialize(get_polls_since_cached(filter_by_files(with_day, files), held)),
        force,
    ).filter("new")
    daily_events = classified.groupBy(*FILE_KEY, "day").agg(
        newest(*COPY_METADATA_COLUMNS, among=col("status") == "DOWNLOADED").alias(
            "download"
        ),
        bool_or(col("status") == "ERROR").alias("failed"),
    )
    file_names = explode(lit([file.file_name for file in files]).cast("array<string>"))
    file_days = (
        with_day.select("folder_id", "day")
        .distinct()
        .withColumn("file_name", file_names)
    )
    file_days = file_days.join(daily_events, [*FILE_KEY, "day"], "left")
    file_days = file_days.join(
        held.select(*FILE_KEY, struct(*COPY_METADATA_COLUMNS).alias("earlier")),
        FILE_KEY,
        "left",
    )

    latest_download = last("download", ignorenulls=True).over(
        Window.partitionBy(FILE_KEY).orderBy("day")
    )
    is_fetched = isnotnull("copy") & ~coalesce("failed", lit(False))
    all_fetched = bool_and(is_fetched).over(Window.partitionBy("folder_id", "day"))
    copies = file_days.withColumn("copy", coalesce(latest_download, "earlier"))
    return copies.select(*FILE_KEY, "day", "copy.*", all_fetched.alias("fetch"))
