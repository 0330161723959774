"""Test incrementally updated tables: the warehouse, the product summary, and keyed tables."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from quayside import PublishedTables, Warehouse
from quayside.functions.literals import create_literal_df
from quayside.jobs.edition_archive import EditionArchive
from quayside.jobs.summary import ProductSummary
from quayside.model import MUNICIPAL, PRODUCT
from quayside.plans.sql import plan_sql
from quayside.sources.ledger import FileLedger
from quayside.sources.parquet import write_table
from quayside.sources.versioned import KeyedTable
from tests.tables import (
    assert_matches_sql,
    assert_rows,
    day,
    list_file_mtimes,
    record,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, publish, tmp_path):
    tables = publish(
        trade_lines=[
            record(year=year, co_pais="07", vl_fob=1) for year in (2024, 2025, 2025)
        ],
        trade_municipal=[record(co_pais="07")],
        countries=[{"co_pais": "07", "no_pais_esp": "Norlandia"}],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(
        lines=tables.lines, municipal=tables.municipal, dimensions=tables.dimensions
    )
    return warehouse


def test_apply_editions_overwrites_only_affected_partitions_and_ignores_stale_editions(
    warehouse, publish
):
    def make_edition(day_number, year):
        return publish(
            trade_revisions=[
                record(year=year, released_at=day(day_number), vl_fob=day_number)
            ]
        ).revisions

    mtimes_2024 = list_file_mtimes(f"{warehouse.fact_path(PRODUCT)}/flow=exp/year=2024")
    assert warehouse.apply_editions(make_edition(5, 2025)) == [("exp", 2025)]
    assert (
        warehouse.apply_editions(make_edition(5, 2025).union(make_edition(4, 2025)))
        == []
    )
    assert warehouse.apply_editions(make_edition(3, 2026)) == [("exp", 2026)]
    assert_rows(
        warehouse.lines.select("year", "fob_usd"),
        [(2024, 1.0), (2025, 5.0), (2026, 3.0)],
    )
    assert (
        mtimes_2024 and mtimes_2024.items() <= list_file_mtimes(warehouse.root).items()
    )


def test_enriched_tables_are_rebuilt_only_when_stale(spark, warehouse, publish):
    assert warehouse.refresh_enriched()
    mtimes_before = list_file_mtimes(warehouse.root)
    assert not Warehouse(spark, warehouse.root).refresh_enriched()
    assert list_file_mtimes(warehouse.root) == mtimes_before

    updated_tables = publish(countries=[{"co_pais": "07", "no_pais_esp": "Surlandia"}])
    warehouse.store(dimensions=updated_tables.dimensions, only_dimensions=["country"])
    assert warehouse.refresh_enriched()
    assert_rows(
        warehouse.enriched(PRODUCT).select("country_name"), [("Surlandia",)] * 3
    )


def test_incomplete_enriched_table_is_rebuilt(warehouse):
    warehouse.refresh_enriched()
    write_table(
        warehouse.municipal.limit(0),
        warehouse.enriched_path(MUNICIPAL),
        replace="table",
    )
    assert warehouse.refresh_enriched()
    assert_rows(warehouse.enriched(MUNICIPAL).select("country_name"), [("Norlandia",)])


def test_freshness_reports_last_write_time_or_unknown(spark, warehouse, tmp_path):
    label, *coverage = warehouse.freshness().first()
    written_at = datetime.strptime(label, "%d/%m/%Y %H:%M").replace(tzinfo=UTC)
    assert timedelta(0) <= datetime.now(UTC) - written_at < timedelta(minutes=30)
    assert coverage == [2024, 2025, 202501]
    assert_rows(
        Warehouse(spark, str(tmp_path / "nothing")).freshness(),
        [("desconocida", None, None, None)],
    )


def test_incremental_merge_matches_batch_merge_and_is_idempotent(
    spark, folders, tmp_path
):
    tables = PublishedTables(spark, folders["awkward"])
    ProductSummary(spark, str(tmp_path)).rebuild(tables.lines)
    for day_number in range(4):
        release = tables.revisions.filter(
            tables.revisions.released_at == day(day_number)
        )
        assert ProductSummary(spark, str(tmp_path)).merge(release)

    summary = ProductSummary(spark, str(tmp_path))
    mtimes_before = list_file_mtimes(tmp_path)
    assert not summary.merge(tables.revisions)
    assert list_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(
        summary.read(), tables.folder, plan_sql()["merge_product_summary"]
    )


def test_upserts_accumulate_across_snapshots_and_skip_uncommitted_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 3)
    table = KeyedTable(
        spark, str(tmp_path / "table"), "code string, value int", ["code"]
    )
    expected = {}
    for value, code in enumerate(["a", None, "a", "b", None, "c", "b"]):
        uncommitted_dir = Path(table.path, f"version={table.next_version()}")
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text(
            "made up: a file that was cut short"
        )
        assert_rows(table.read(), expected.items())
        table.upsert(create_literal_df(spark, [(code, value)], table.schema))
        expected[code] = value
    assert_rows(table.read(), expected.items())

    shutil.copytree(f"{table.path}/version=6", tmp_path / "pruned" / "version=6")
    pruned = KeyedTable(spark, str(tmp_path / "pruned"), table.schema, table.key)
    pruned.upsert(create_literal_df(spark, [("a", 7)], table.schema))
    assert_rows(pruned.read(), (expected | {"a": 7}).items())


def test_removing_superseded_folders_preserves_ledger_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FULL_EVERY", 2)
    ledger = FileLedger(spark, str(tmp_path / "full"), "value int")
    for value, name in enumerate("abb"):
        df = create_literal_df(
            spark, [(1, name, value)], "folder_id bigint, file_name string, value int"
        )
        ledger.stage("table", df)
        ledger.record(df)
    superseded = [Path(folder).name for folder in ledger.superseded_folders()]
    assert superseded == ["batch=1", "version=0", "version=1"]

    shutil.copytree(
        ledger.root, tmp_path / "pruned", ignore=shutil.ignore_patterns(*superseded)
    )
    pruned = FileLedger(spark, str(tmp_path / "pruned"), "value int")
    assert_rows(pruned.rows("table", "value int"), [(1, "a", 0), (1, "b", 2)])


def test_interrupted_purge_preserves_current_facts_and_can_be_retried(
    spark, folders, tmp_path, monkeypatch
):
    archive = EditionArchive(spark)
    archive.add(PublishedTables(spark, folders["awkward"]).revisions)
    current_rows = collect_tuples(archive.current())
    allowed_removals = [archive.folder.remove]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            archive.folder, "remove", lambda path: allowed_removals.pop()(path)
        )
        archive.purge()
    assert_rows(archive.current(), current_rows)

    assert min(archive.purge()) > 0 and archive.purge() == (0, 0, 0)
    assert_rows(archive.current(), current_rows)
    assert spark.read.parquet(archive.folder.path).count() == len(current_rows)
    for external_path in (str(tmp_path), f"{archive.folder.path}/../elsewhere"):
        with pytest.raises(ValueError, match="is not in"):
            archive.folder.remove(external_path)
