"""Test the physical plan properties and runtime behaviour that jobs need to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest

from quayside import (
    Dashboard,
    PublishedTables,
    TradeFilter,
    Warehouse,
    filesystem,
    runtime,
)
from quayside.jobs.load import current_blocks
from quayside.model import expected_files
from quayside.operators import polls, series
from quayside.operators.dimensions import Dimensions
from quayside.operators.enrichment import enriched_lines
from quayside.plans import all_plans
from quayside.plans.sql import plan_sql
from tests.tables import assert_matches_sql

SINGLE_SCAN_PLANS = [
    "kpi_header",
    "trade_balance",
    "trailing_periods",
    "filter_options",
    "top_by_dimension",
    "customs_top_heading",
    "product_search",
    "saved_filter_kpis",
    "saved_filter_rankings",
    "orphan_codes",
    "grain_consistency",
    "revision_history",
    "hs_rollup",
    "market_concentration",
]


@pytest.mark.parametrize("name", SINGLE_SCAN_PLANS)
def test_facts_are_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, folders, plan_of, name
):
    plan = plan_of(all_plans()[name](spark, folders["realistic"]))
    assert plan.count("trade_lines.parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_unused_columns_and_dimensions_are_pruned(spark, folders, plan_of):
    tables = PublishedTables(spark, folders["realistic"])
    plan = plan_of(Dashboard(tables, TradeFilter(factors=["01"])).trade_balance())
    scans = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert scans == [
        {"flow", "co_ano", "co_mes", "co_ncm", "vl_fob"},
        {"line_no", "co_ncm", "co_fat_agreg"},
    ]


def test_period_range_filter_prunes_partitions(spark, folders, plan_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(lines=PublishedTables(spark, folders["awkward"]).lines)
    plan = plan_of(
        Dashboard(warehouse, TradeFilter(period_start=202511, period_end=202602)).lines
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ >= 2025[^\]]*flow#\d+ = exp", plan
    )


def test_dimensions_are_broadcast_only_within_size_limit(
    spark, folders, plan_of, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = PublishedTables(spark, folders["awkward"])
    assert (
        plan_of(enriched_lines(tables.lines, tables.dimensions)).count(
            "BroadcastHashJoin"
        )
        == 7
    )

    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in plan_of(enriched_lines(tables.lines, tables.dimensions))
    assert_matches_sql(
        all_plans()["enrich_lines"](spark, tables.folder),
        tables.folder,
        plan_sql()["enrich_lines"],
    )


def test_lookup_is_not_broadcast_if_any_table_in_join_chain_is_large(
    spark, folders, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = PublishedTables(spark, folders["awkward"])
    dimensions = Dimensions(
        lambda name: tables.dimensions[name], lambda name: 10**12 if name == "hs" else 1
    )
    assert "Broadcast" not in plan_of(dimensions.attach(tables.lines, "hs4_name"))
    assert "Broadcast" in plan_of(dimensions.attach(tables.lines, "factor_name"))


def test_trailing_totals_prune_partitions_to_last_two_years(
    spark, folders, plan_of, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(lines=PublishedTables(spark, folders["realistic"]).lines)
    plan = plan_of(series.compute_trailing_totals(warehouse.lines))
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ >= 2025[^\]]*year#\d+ <= 2026", plan
    )


@pytest.mark.parametrize("read", [current_blocks, polls.manifest])
def test_file_contents_are_not_sorted_or_shuffled(spark, folders, plan_of, read):
    plan = plan_of(
        read(PublishedTables(spark, folders["realistic"]).polls, expected_files()),
        "formatted",
    )
    sort_and_exchange_nodes = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) \w*(Sort|Exchange)", node)
    ]
    assert sort_and_exchange_nodes and not any(
        "file_bytes" in node for node in sort_and_exchange_nodes
    )
    assert "In(file_name" in plan


def session_without_shared_folder(spark, master):
    """Return a stub session with no checkpoint directory, since Spark cannot change this on a running session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_cluster_session_requires_checkpoint_dir(spark):
    cluster_session = session_without_shared_folder(spark, "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        filesystem.get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert filesystem.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/job-"
    )


def test_local_session_falls_back_to_warehouse_dir(spark):
    local_session = session_without_shared_folder(spark, "local[2]")
    assert (
        filesystem.get_shared_dir(local_session)
        == "file:/warehouse/quayside-shared"
        == local_session.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("name", ["unit_price_outliers", "sync_source_files"])
def test_checkpoint_self_joins_work_without_adaptive_execution(
    spark, folders, configure, name
):
    configure("spark.sql.adaptive.enabled", "false")
    assert_matches_sql(
        all_plans()[name](spark, folders["awkward"]),
        folders["awkward"],
        plan_sql()[name],
    )


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), filesystem.scratch_folder(
        spark, "test"
    ) as folder:
        assert filesystem.exists(spark, folder)
        raise ZeroDivisionError
    assert not filesystem.exists(spark, folder)
    assert filesystem.exists(spark, filesystem.get_shared_dir(spark))
