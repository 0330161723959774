"""A summary table per flow, year and product that is updated as files are republished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import editions
from quayside.sources.versioned import SnapshotTable

_SCHEMA = """
    flow string, year int, product_code string, n_records bigint, net_kg double, fob_usd double,
    changed_at timestamp, released_at timestamp
"""


class ProductSummary:
    """Yearly product totals, updated incrementally from new editions without rescanning the facts."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def rebuild(self, lines: DataFrame) -> None:
        """Rebuild the summary from the initial publication of the product facts."""
        self._table.publish(editions.product_summary(lines))

    def merge(self, revisions: DataFrame) -> bool:
        """Merge editions newer than those already merged, in release order. Return True if there were any."""
        summary = self._table.read()
        pending = revisions.filter(
            editions.is_newer_edition(editions.get_latest_releases(summary))
        )
        if pending.isEmpty():
            return False
        self._table.publish(editions.merge_editions(summary, pending))
        return True

    def read(self) -> DataFrame:
        """Return the summary. ``changed_at`` is the release that last changed a row, or null if none has."""
        return self._table.read().drop("released_at")
