"""Monthly update pipeline: fetch, load, validate and enrich every folder of published files.

Each stage processes all folders together. A folder that fails to fetch or load is excluded from
later stages without blocking the others. Processing is incremental: copies that are already stored
or rejected are not hashed, and a new copy whose checksum matches the stored one is not parsed.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
)

from quayside.functions.literals import map_lookup
from quayside.functions.text import clean_control_cell
from quayside.jobs.file_store import FileStore
from quayside.model import (
    ALL_CODE_FILES,
    CODE_TABLES,
    DEFAULT_YEARS,
    FILE_GROUPS,
    FILE_KEY,
    SourceFile,
    control_files,
    expected_files,
    get_grains,
)
from quayside.operators import reconcile
from quayside.operators.dimensions import deduplicate_codes
from quayside.operators.polls import (
    COPY_METADATA_COLUMNS,
    POLL_KEY,
    get_latest_usable_poll_ids,
    current_states,
    daily_states,
    filter_by_files,
)
from quayside.runtime import broadcast_if_small, materialize, run_concurrently
from quayside.sources import landing

log = logging.getLogger(__name__)


class UpdateReport(NamedTuple):
    """Result of an update run.

    ``stages`` has one row per folder and executed stage. ``ok`` is True if at least one stage ran
    and all passed. ``folders`` has each folder's overall result and the freshness of its stored data.
    """

    stages: DataFrame
    folders: DataFrame
    seconds: dict[str, float]
    n_files_loaded: int
    ok: bool


def update_warehouse(
    store: FileStore,
    source: landing.FileSource,
    *,
    groups: Iterable[str] = FILE_GROUPS,
    years: Iterable[int] = DEFAULT_YEARS,
    force: bool = False,
    skip_validation: bool = False,
) -> UpdateReport:
    """Run the full pipeline from ``source``, a directory or a table of polls, to the enriched tables.

    A poll that matches the cached copy's ``last_modified`` is skipped unless ``force`` is set. After
    each UTC day of polls, a folder's cached copies replace its stored data, unless a poll failed that
    day, a fact or code file is missing ('fetch'), or a copy has a malformed line ('load'). A multi-day
    catch-up run reaches the same state as daily runs, but writes only each folder's last successful
    day. Stage results are reported for the folder's last day. A mismatch with the control files
    ('validate') does not roll back the load.

    Reapplying polls is idempotent. Polls whose copies are not stored yet must be passed again.
    """
    expected = expected_files(groups, years, ALL_CODE_FILES)
    fetch = partial(
        daily_states,
        files=expected,
        held=store.ledger.read(*COPY_METADATA_COLUMNS),
        force=force,
    )
    return _run_update_stages(
        store,
        source,
        expected,
        fetch,
        force=force,
        validate=not skip_validation,
        enrich=True,
    )


def run_update(
    store: FileStore,
    polls: DataFrame,
    *,
    groups: Iterable[str] = FILE_GROUPS,
    years: Iterable[int] = DEFAULT_YEARS,
    force: bool = False,
    skip_validation: bool = False,
) -> UpdateReport:
    """Load and validate each file's latest complete poll, for publishers with unreliable ``last_modified`` values.

    'fetch' passes if the latest poll of every fact file succeeded, and code files are loaded when
    present in a folder. The other stages match :func:`update_warehouse`, without enrichment.
    """
    expected = expected_files(groups, years, ALL_CODE_FILES)
    source = landing.PolledFiles(polls)
    fetch = partial(current_states, files=expected)
    return _run_update_stages(
        store,
        source,
        expected,
        fetch,
        force=force,
        validate=not skip_validation,
        enrich=False,
    )


def _run_update_stages(
    store: FileStore,
    source: landing.FileSource,
    expected: Sequence[SourceFile],
    fetch: Callable[[DataFrame], DataFrame],
    *,
    force: bool,
    validate: bool,
    enrich: bool,
) -> UpdateReport:
    """Run the update stages. ``fetch`` maps poll headers to *states*: the copy of each file per folder and day."""
    fact_files = [file for file in expected if file.grain]
    controls = control_files(fact_files) if validate else []
    durations: dict[str, float] = {}
    with _timed("fetch", durations):
        headers = materialize(source.headers([*expected, *controls]))
        states = _with_change_flags(store, source, expected, fetch(headers), force)

    polls_to_read = (
        states.filter("changed")
        .select(POLL_KEY)
        .distinct()
        .union(get_latest_usable_poll_ids(filter_by_files(headers, controls)))
    )
    with source.blocks(materialize(polls_to_read), [*expected, *controls]) as blocks:
        with _timed("load", durations):
            states = materialize(
                _with_load_status(states, filter_by_files(blocks, fact_files))
            )
            n_loaded = _store_accepted_copies(
                store, states.filter(col("accepted") & isnotnull("checksum")), blocks
            )
            if not (
                rejected := states.filter(~col("loadable")).select(store.rejected.key)
            ).isEmpty():
                store.rejected.upsert(rejected.distinct())

        folders = (
            states.filter("is_last_day").select("folder_id", "fetch", "load").distinct()
        )
        if validate:
            with _timed("validate", durations):
                folders = materialize(
                    _with_validation_status(
                        store, folders, filter_by_files(blocks, controls), fact_files
                    )
                )
    if enrich:
        with _timed("enrich", durations):
            store.refresh_enriched()
            folders = folders.withColumn("enrich", when(col("load"), True))

    stages = folders.unpivot("folder_id", list(durations), "stage", "ok").filter(
        isnotnull("ok")
    )
    results = stages.groupBy("folder_id").agg(bool_and("ok").alias("ok"))
    ok = bool(stages.agg(bool_and("ok")).first()[0])
    log.info(
        "update %s after loading %d files", "succeeded" if ok else "failed", n_loaded
    )
    return UpdateReport(
        stages,
        results.join(store.folder_freshness(), "folder_id", "left"),
        durations,
        n_loaded,
        ok,
    )


@contextmanager
def _timed(stage: str, durations: dict[str, float]) -> Iterator[None]:
    start = time.perf_counter()
    yield
    durations[stage] = time.perf_counter() - start
    log.info("%s took %.1f s", stage, durations[stage])


def _with_change_flags(
    store: FileStore,
    source: landing.FileSource,
    expected: Sequence[SourceFile],
    states: DataFrame,
    force: bool,
) -> DataFrame:
    """Add a ``checksum`` for each fetched copy that is not already stored, and a ``changed`` flag.

    A folder's day is flagged ``hopeless`` if it includes a previously rejected copy, and none of its files are read.
    """
    stored = store.ledger.read("poll_id", "checksum", "batch")
    stored = stored.withColumnsRenamed(
        {"poll_id": "stored_poll_id", "checksum": "stored_checksum"}
    )
    states = materialize(
        landing.with_file_kind(states, expected)
        .withColumn("copy_id", col(source.copy_id).cast("string"))
        .join(stored, FILE_KEY, "left")
        .join(
            store.rejected.read().withColumn("hopeless", lit(not force)),
            store.rejected.key,
            "left",
        )
        .withColumn(
            "hopeless",
            count_if("hopeless").over(Window.partitionBy("folder_id", "day")) > 0,
        )
    )
    is_new = isnotnull("poll_id") & (
        lit(force) | ~equal_null("poll_id", "stored_poll_id")
    )
    checksums = source.checksums(
        states.filter(col("fetch") & ~col("hopeless") & is_new), expected
    )
    is_changed = isnotnull("checksum") & (
        lit(force) | ~equal_null("checksum", "stored_checksum")
    )
    return materialize(
        states.join(checksums, POLL_KEY, "left").withColumn("changed", is_changed)
    )


def _with_load_status(states: DataFrame, fact_blocks: DataFrame) -> DataFrame:
    """Add the ``load`` status per folder and day, and flag each folder's last passing day as ``accepted``.

    Only changed copies are checked, since stored copies have already passed.
    """
    load_checks = fact_blocks.groupBy(POLL_KEY).agg(
        landing.is_loadable().alias("loadable")
    )
    day = col("day")
    folder_window = Window.partitionBy("folder_id")
    all_loadable = bool_and(coalesce("loadable", ~col("hopeless"))).over(
        Window.partitionBy("folder_id", "day")
    )
    checked_states = states.join(load_checks, POLL_KEY, "left").repartition("folder_id")
    return checked_states.withColumn(
        "load", when(col("fetch"), all_loadable)
    ).withColumns(
        {
            "accepted": day == F.max(when(col("load"), day)).over(folder_window),
            "is_last_day": day == F.max(day).over(folder_window),
        }
    )


def _store_accepted_copies(
    store: FileStore, copies: DataFrame, blocks: DataFrame
) -> int:
    """Stage the changed ``copies``, record all copies in the ledger, and return the number that changed.

    A copy with unchanged content keeps its existing rows, and is recorded so that it is not hashed again.
    """
    is_changed = col("changed")
    n_copies, n_changed, file_names, groups = copies.agg(
        count("*"),
        count_if(is_changed),
        collect_set(when(is_changed, col("file_name"))),
        collect_set(when(is_changed, col("file_group"))),
    ).first()
    changed_blocks = blocks.join(
        broadcast_if_small(copies.filter(is_changed).select(POLL_KEY), n_changed),
        POLL_KEY,
        "left_semi",
    )

    def stage_codes(name: str) -> None:
        store.stage_codes(
            deduplicate_codes(
                landing.read_code_lines(changed_blocks, name), name, ["folder_id"]
            ),
            name,
        )

    writes = [
        partial(store.stage_facts, landing.read_facts(changed_blocks, grain), grain)
        for grain in get_grains(groups)
    ]
    writes += [
        partial(stage_codes, name)
        for name, table in CODE_TABLES.items()
        if table.file_name in file_names
    ]
    run_concurrently(store.spark, writes)
    if n_copies:
        store.ledger.record(copies.withColumn("batch", when(~is_changed, col("batch"))))
    return n_changed


def _with_validation_status(
    store: FileStore,
    folders: DataFrame,
    control_blocks: DataFrame,
    fact_files: Sequence[SourceFile],
) -> DataFrame:
    """Add the ``validate`` status of each folder's stored facts, or null if the folder did not pass ``load``."""
    if not fact_files:
        return folders.withColumn("validate", when(col("load"), True))

    recorded_totals = reduce(
        DataFrame.union,
        map(store.recorded_totals, dict.fromkeys(file.grain for file in fact_files)),
    )
    totals = recorded_totals.withColumns(
        {
            "dataset": map_lookup(
                "file_name", {file.file_name: file.dataset for file in fact_files}
            ),
            "year": map_lookup(
                "file_name", {file.file_name: file.year for file in fact_files}
            ),
        }
    )
    control_file_names = {file.file_name: file.control_file_name for file in fact_files}
    in_expected_control_file = col("file_name") == map_lookup(
        clean_control_cell(col("fact_file")), control_file_names
    )
    control_lines = landing.read_control_lines(control_blocks).filter(
        in_expected_control_file
    )

    check_summary = reconcile.summarize_checks(
        reconcile.reconcile(totals, control_lines, fact_files, volume="folder_id"),
        ["folder_id"],
    )
    is_valid = when(col("load"), coalesce("all_ok", lit(False)))
    return folders.join(check_summary, "folder_id", "left").select(
        *folders.columns, is_valid.alias("validate")
    )
