"""Sync a cached copy of every published file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from quayside.model import FILE_KEY
from quayside.operators.polls import (
    filter_selected_polls,
    classify_polls,
    with_poll_metadata,
    get_polls_since_cached,
    get_latest_downloads,
    select_poll_metadata,
    with_cached_poll_id,
)
from quayside.runtime import materialize
from quayside.sources.ledger import FileLedger

log = logging.getLogger(__name__)

STATUSES = ("DOWNLOADED", "CACHE", "ERROR")

_COPY_SCHEMA = "poll_id bigint, last_modified string, size_bytes bigint, sha256 string, file_bytes binary"


class SyncReport(NamedTuple):
    """Each new poll with its ``status`` and ``held_poll_id``, and the number of polls per status."""

    outcomes: DataFrame
    counts: dict[str, int]

    @property
    def ok(self) -> bool:
        return self.counts["ERROR"] == 0


def open_copy_ledger(spark: SparkSession, path: str) -> FileLedger:
    """Open the ledger of each file's cached poll. File contents are stored alongside it and written only once."""
    return FileLedger(spark, path, "poll_id bigint, last_modified string")


def held_copies(spark: SparkSession, path: str) -> DataFrame:
    """Return the cached copy of each file with its ``last_modified``, size and checksum."""
    return open_copy_ledger(spark, path).rows("copies", _COPY_SCHEMA)


def sync_files(polls: DataFrame, path: str, force: bool = False) -> SyncReport:
    """Apply polls to the file cache at ``path``.

    A poll with an unchanged ``last_modified`` is skipped unless ``force`` is set, and an unavailable
    or truncated file never replaces a cached copy. Polls no newer than the cached copy have already
    been applied and are ignored. Polls are classified by ``last_modified`` and size alone; only the
    selected copies are transferred and hashed.
    """
    ledger = open_copy_ledger(polls.sparkSession, path)
    history = materialize(
        get_polls_since_cached(
            select_poll_metadata(polls), ledger.read("poll_id", "last_modified")
        )
    )
    classified = materialize(classify_polls(history, force))

    count_aggs = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    counts = classified.filter("new").agg(*count_aggs).first().asDict()
    if counts["DOWNLOADED"]:
        latest_downloads = get_latest_downloads(classified, "last_modified")
        copies = with_poll_metadata(
            filter_selected_polls(polls, latest_downloads, counts["DOWNLOADED"])
        )
        ledger.stage(
            "copies", copies.select(*FILE_KEY, *StructType.fromDDL(_COPY_SCHEMA).names)
        )
        ledger.record(latest_downloads)

    log.info("polls by status: %s", counts)
    outcomes = with_cached_poll_id(classified).filter("new")
    return SyncReport(
        outcomes.select("poll_id", *FILE_KEY, "status", "held_poll_id"), counts
    )
