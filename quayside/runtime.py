"""Session configuration and helpers for caching, checkpointing, broadcasting and concurrent Spark actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, zeroifnull

from quayside.filesystem import get_shared_dir

T = TypeVar("T")

# These settings do not affect results; they only improve performance and output readability.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Broadcast thresholds: a row count for narrow tables and a size in bytes for dimensions.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Memory overhead per value, in addition to its string length.
_BYTES_PER_VALUE = 24

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_changed_settings: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("quayside")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Reference-counted :func:`session_setting` for threads that need the same value. The last to exit restores it."""
    setting_key = (spark, key)
    with _settings_lock:
        if not _setting_ref_counts[setting_key]:
            _changed_settings[setting_key] = ExitStack()
            _changed_settings[setting_key].enter_context(
                session_setting(spark, key, value)
            )
        _setting_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[setting_key] -= 1
            if not _setting_ref_counts[setting_key]:
                del _setting_ref_counts[setting_key]
                _changed_settings.pop(setting_key).close()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss.

    The columns are re-aliased to their own names so the result can be joined to its source unambiguously.
    """
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within ``MAX_BROADCAST_ROWS``; otherwise fall back to a shuffle join.

    Omitting ``n_rows`` triggers a count, so ``rows`` should already be materialized.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def estimate_row_bytes(columns: Iterable[str]) -> Column:
    """Estimate the in-memory size of a row of ``columns``, regardless of on-disk compression."""
    return sum(
        zeroifnull(octet_length(col(name).cast("string"))) + _BYTES_PER_VALUE
        for name in columns
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
