"""Incrementally update stored facts per file, falling back to each file's last valid copy."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from quayside.jobs.file_store import FileStore
from quayside.model import DEFAULT_YEARS, FILE_KEY, PRODUCT, Grain, fact_files
from quayside.operators.polls import (
    COPY_METADATA_COLUMNS,
    POLL_KEY,
    filter_selected_polls,
    classify_polls,
    get_polls_since_cached,
    get_latest_downloads,
    matches_last_modified,
    filter_by_files,
)
from quayside.runtime import materialize
from quayside.sources import landing

log = logging.getLogger(__name__)


def stage_changed_files(
    store: FileStore,
    polls: DataFrame,
    grain: Grain = PRODUCT,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame | None:
    """Stage the rows of the files changed by ``polls``. Return those files, or None if nothing changed.

    A poll replaces its file if it is complete, has no malformed lines and does not match the stored
    ``last_modified``. Only polls newer than the stored one are hashed, and they are deduplicated by
    checksum before validation. If several polls replace a file, only the latest is parsed and written.
    """
    expected = fact_files([grain], years)
    source = landing.PolledFiles(polls)
    complete_polls = (
        filter_by_files(source.headers(expected), expected)
        .filter("usable")
        .drop("usable")
    )
    history = materialize(
        get_polls_since_cached(
            complete_polls, store.ledger.read(*COPY_METADATA_COLUMNS)
        )
    )
    candidates = materialize(_get_candidate_polls(history))
    if candidates.isEmpty():
        return None

    checksums = materialize(source.checksums(candidates, expected))
    unique_copies = materialize(
        checksums.groupBy(*FILE_KEY, "checksum").agg(F.min("poll_id").alias("poll_id"))
    )
    with source.blocks(unique_copies, expected) as blocks:
        load_checks = blocks.groupBy(POLL_KEY).agg(
            landing.is_loadable().alias("loadable")
        )
        checked_copies = unique_copies.join(load_checks, POLL_KEY).withColumnRenamed(
            "poll_id", "read_from"
        )
        checked_polls = history.join(
            checksums.join(checked_copies, [*FILE_KEY, "checksum"]), POLL_KEY, "left"
        )
        classified = classify_polls(
            materialize(
                checked_polls.withColumn("usable", coalesce("usable", "loadable"))
            )
        )
        latest_downloads = get_latest_downloads(
            classified, "polled_at", "last_modified", "checksum", "read_from"
        )
        changed_files = materialize(landing.with_file_kind(latest_downloads, expected))

        n_changed = changed_files.count()
        log.info("%d %s files changed", n_changed, grain.group)
        if not n_changed:
            return None
        source_polls = changed_files.withColumn("poll_id", col("read_from"))
        store.stage_facts(
            landing.read_facts(
                filter_selected_polls(blocks, source_polls, n_changed), grain
            ),
            grain,
        )
    return changed_files


def _get_candidate_polls(history: DataFrame) -> DataFrame:
    """Return the new polls, excluding files whose new polls all match the stored ``last_modified``."""
    new_polls = history.filter("new")
    modified_files = (
        new_polls.filter(
            ~matches_last_modified(col("last_modified"), col("held_stamp"))
        )
        .select(FILE_KEY)
        .distinct()
    )
    return new_polls.select(POLL_KEY).join(modified_files, FILE_KEY)


def update_facts(
    store: FileStore,
    polls: DataFrame,
    grain: Grain = PRODUCT,
    years: Iterable[int] = DEFAULT_YEARS,
) -> bool:
    """Load the files changed by ``polls``. Return True if any changed.

    Reapplying polls is idempotent, so an interrupted run is safe to retry.
    """
    changed_files = stage_changed_files(store, polls, grain, years)
    if changed_files is not None:
        store.ledger.record(changed_files)
    return changed_files is not None
