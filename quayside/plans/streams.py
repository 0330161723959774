"""Plans that run the streaming jobs over all available files of the published tables.

Tables are streamed in place, in micro-batches limited by size or by ``max_files``. Rerunning a job with
the same ``out`` resumes from its checkpoint, whether the previous run finished, failed or was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import new_scratch_path
from quayside.functions.measures import record_count, sum_measures
from quayside.sources.published import PublishedStreams, PublishedTables
from quayside.streaming.editions import LatestEditions
from quayside.streaming.enrichment import EnrichedLines
from quayside.streaming.manifest import SourceManifest
from quayside.streaming.totals import CustomsTopProducts, MonthlyTotals


def stream_monthly_series(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain monthly totals per flow and partner country, including arbitrarily late data."""
    job = MonthlyTotals(spark, out or new_scratch_path(spark, "monthly_totals"))
    return job.catch_up(
        PublishedStreams(spark, data_dir, max_files).lines.select(*job.INPUT_COLUMNS)
    )


def stream_customs_leaders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the top ten products by weight per customs office, flow and year."""
    job = CustomsTopProducts(spark, out or new_scratch_path(spark, "customs_leaders"))
    return job.catch_up(
        PublishedStreams(spark, data_dir, max_files).lines.select(*job.INPUT_COLUMNS)
    )


def stream_enrich_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files: int | None = None,
    code_dir: str | None = None,
) -> DataFrame:
    """Enrich incoming rows from the code tables in ``code_dir`` (default ``data_dir``) and write them exactly once."""
    dimensions = PublishedTables(spark, code_dir or data_dir).dimensions
    job = EnrichedLines(
        spark, out or new_scratch_path(spark, "enriched_stream"), dimensions
    )
    return job.catch_up(
        PublishedStreams(spark, data_dir, max_files).lines.select(*job.INPUT_COLUMNS)
    )


def stream_revised_years(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep only the latest edition of each republished year and return its monthly totals."""
    job = LatestEditions(spark, out or new_scratch_path(spark, "latest_editions"))
    latest = job.catch_up(PublishedStreams(spark, data_dir, max_files).revisions)
    return latest.groupBy("flow", "year", "month", "released_at").agg(
        record_count(), *sum_measures("fob_usd", "net_kg")
    )


def stream_source_manifest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a manifest entry for each source file, counting how often its content changed."""
    job = SourceManifest(spark, out or new_scratch_path(spark, "live_manifest"))
    return job.catch_up(PublishedStreams(spark, data_dir, max_files).polls)
