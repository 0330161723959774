"""Test that streaming jobs neither lose nor duplicate records across failures and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from quayside import PublishedTables
from quayside.plans import streams
from quayside.plans.sql import plan_sql, with_shared_tables
from quayside.sources.parquet import read_parquet_stream
from quayside.streaming.editions import LatestEditions
from quayside.streaming.enrichment import EnrichedLines
from quayside.streaming.manifest import SourceManifest
from quayside.streaming.totals import CustomsTopProducts, MonthlyTotals
from tests.tables import assert_matches_sql, assert_rows, day, record


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batch(job, df, stop_before_commit=False):
        """Append ``df`` to the source directory and run ``job`` on the available data.

        With ``stop_before_commit``, the batch is written but its commit log entry is
        deleted, so Spark replays it on the next run.
        """
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        job.catch_up(read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema))
        if stop_before_commit:
            commits_dir = Path(job.root, "progress", "commits")
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()

    return run_batch


@pytest.mark.parametrize(
    ("name", "table", "make_job"),
    [
        (
            "stream_monthly_series",
            "lines",
            lambda tables, root: MonthlyTotals(tables.spark, root, 2),
        ),
        (
            "stream_customs_leaders",
            "lines",
            lambda tables, root: CustomsTopProducts(tables.spark, root, 2),
        ),
        (
            "stream_source_manifest",
            "polls",
            lambda tables, root: SourceManifest(tables.spark, root, 2),
        ),
        (
            "stream_enrich_lines",
            "lines",
            lambda tables, root: EnrichedLines(tables.spark, root, tables.dimensions),
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, folders, deliver, tmp_path, name, table, make_job
):
    tables = PublishedTables(spark, folders["awkward"])
    first, second, third = getattr(tables, table).randomSplit([1.0, 1.0, 1.0], seed=7)
    root = str(tmp_path / "job")
    deliver(make_job(tables, root), first)
    deliver(make_job(tables, root), second, stop_before_commit=True)
    deliver(make_job(tables, root), third)
    assert_matches_sql(make_job(tables, root).read(), tables.folder, plan_sql()[name])


def test_keeps_only_latest_edition_when_data_arrives_out_of_order(
    spark, folders, deliver, tmp_path
):
    revisions = PublishedTables(spark, folders["awkward"]).revisions
    job = LatestEditions(spark, str(tmp_path / "job"))
    released_at = col("released_at")
    is_early_month = col("month") < 3
    deliver(job, revisions.filter(released_at == day(1)))
    deliver(
        job,
        revisions.filter((released_at == day(3)) & is_early_month),
        stop_before_commit=True,
    )
    deliver(
        job,
        revisions.filter((released_at == day(3)) & ~is_early_month),
        stop_before_commit=True,
    )
    deliver(job, revisions.filter(released_at.isin(day(0), day(2))))

    query = with_shared_tables(
        "SELECT released_at, flow, year, month, product_code, fob_usd FROM latest_editions"
    )
    stored = job.read().select(
        "released_at", "flow", "year", "month", "product_code", "fob_usd"
    )
    assert_matches_sql(stored, folders["awkward"], query)
    active_partitions = {
        file.rpartition("/flow=")[2].partition("/batch=")[0]
        for file in job.read().inputFiles()
    }
    superseded_partitions = {
        folder.rpartition("/flow=")[2] for folder in job.superseded_folders()
    }
    assert superseded_partitions and superseded_partitions.isdisjoint(active_partitions)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_monthly_series", "trade_lines"),
        ("stream_customs_leaders", "trade_lines"),
        ("stream_enrich_lines", "trade_lines"),
        ("stream_revised_years", "trade_revisions"),
        ("stream_source_manifest", "landing_files"),
    ],
)
def test_failed_job_resumes_from_checkpoint(spark, folders, tmp_path, name, table):
    rows = pq.read_table(f"{folders['awkward']}/{table}.parquet")
    source_dir = tmp_path / "tables" / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    pq.write_table(rows[: len(rows) // 2], source_dir / "first")
    os.utime(source_dir / "first", (10**9, 10**9))
    (source_dir / "second").write_text("made up: a delivery that cannot be read yet")
    options = {"code_dir": folders["awkward"]} if name == "stream_enrich_lines" else {}

    def run_job():
        return getattr(streams, name)(
            spark, str(source_dir.parent), str(tmp_path / "job"), max_files=1, **options
        )

    with pytest.raises(StreamingQueryException):
        run_job()
    assert [path.name for path in tmp_path.glob("job/progress/commits/[0-9]*")] == ["0"]
    pq.write_table(rows[len(rows) // 2 :], source_dir / "second")
    assert_matches_sql(run_job(), folders["awkward"], plan_sql()[name])


def test_batch_reranks_only_affected_customs_offices(spark, publish, deliver, tmp_path):
    job = CustomsTopProducts(spark, str(tmp_path / "job"), state_partitions=1)
    for offices in ("12", "2"):
        deliver(
            job,
            publish(
                trade_lines=[
                    record(co_urf=office, co_ncm="a", kg_liquido=1)
                    for office in offices
                ]
            ).lines,
        )
    assert_rows(
        spark.read.parquet(f"{job.table.path}/version=1").select("customs_code"),
        [("2",)],
    )
    assert_rows(job.read().select("customs_code", "net_kg"), [("1", 1.0), ("2", 2.0)])


def test_product_reenters_top_n_with_cumulative_weight(
    spark, publish, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(CustomsTopProducts, "BOARD_SIZE", 1)
    job = CustomsTopProducts(spark, str(tmp_path / "job"), state_partitions=1)
    for product, kg, expected_top in [
        ("a", 10, ("a", 10.0)),
        ("b", 15, ("b", 15.0)),
        ("a", 6, ("a", 16.0)),
    ]:
        deliver(
            job,
            publish(
                trade_lines=[record(co_urf="1", co_ncm=product, kg_liquido=kg)]
            ).lines,
        )
        assert_rows(job.read().select("product_code", "net_kg"), [expected_top])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
