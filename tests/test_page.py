"""Test that the materialized dashboard page matches the standalone panel queries and uses a fixed number of scans."""

import pytest
from pyspark.sql import functions as F

from quayside import Dashboard, PublishedTables, TradeFilter, write_page
from quayside.dashboard import MARKET_RANKINGS, PRODUCT_RANKINGS
from quayside.operators import customs, headline, rankings, series
from quayside.plans import panels
from tests.tables import assert_rows, collect_tuples

SELECTIONS = [
    TradeFilter(flows=["exp", "imp"], years=[2025, 2026]),
    TradeFilter(
        flows=["imp"], period_start=202411, period_end=202502, factors=["01", "02"]
    ),
]


@pytest.mark.parametrize(
    ("name", "selection"), list(zip(["awkward", "realistic"], SELECTIONS))
)
def test_stored_panels_match_standalone_queries(
    spark, folders, tmp_path, name, selection
):
    tables = PublishedTables(spark, folders[name])
    dashboard = Dashboard(tables, selection)
    rankings_df = dashboard.top({**PRODUCT_RANKINGS, **MARKET_RANKINGS})
    municipalities_df = dashboard.top_municipalities()
    expected = {
        "freshness": series.freshness(tables.lines, tables.updated_at()),
        "filter_options": panels.filter_options(spark, tables.folder),
        "office_options": panels.customs_labels(spark, tables.folder),
        "product_options": panels.traded_products(spark, tables.folder),
        "kpis": dashboard.kpis(),
        "kpi_tiles": headline.kpi_tiles(dashboard.kpis()),
        "monthly_series": dashboard.monthly_series(),
        "yoy_growth": dashboard.yoy_growth(),
        "trade_balance": dashboard.trade_balance(),
        "rankings": rankings_df,
        "ranking_bars": rankings.build_chart_bars(
            rankings_df.unionByName(rankings.with_state_suffix(municipalities_df), True)
        ),
        "factor_composition": dashboard.factor_composition(),
        "office_products": dashboard.office_products(n_months=3),
        "office_summary": customs.summarize_top_products(
            dashboard.office_products(n_months=3)
        ),
        "office_comparison": dashboard.office_comparison(),
        "office_headings": dashboard.office_headings(),
        "top_municipalities": municipalities_df,
        "truckloads": dashboard.truckloads(),
        "top_records": dashboard.top_records(7),
    }
    stored = write_page(
        tables, selection, str(tmp_path), office_months=3, record_limit=7
    )
    assert list(stored) == list(expected)
    for panel, expected_df in expected.items():
        assert_rows(
            stored[panel].select(*expected_df.columns), collect_tuples(expected_df)
        )
    values = [
        value
        for (value,) in collect_tuples(
            stored["top_records"].orderBy("position").select("fob_usd")
        )
    ]
    assert len(values) == 7 and values == sorted(values, reverse=True)


def test_write_page_scans_product_facts_three_times(spark, folders, tmp_path):
    tables = PublishedTables(spark, folders["awkward"])
    rows_read = spark.sparkContext.accumulator(0)
    n_rows = tables.lines.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables.lines = tables.lines.mapInArrow(count_rows, tables.lines.schema)
    write_page(tables, SELECTIONS[0], str(tmp_path))
    assert rows_read.value == 3 * n_rows


def test_empty_input_yields_only_freshness_and_kpi_panels(spark, folders):
    page_df = panels.dashboard_page(spark, folders["empty"])
    assert_rows(
        page_df.groupBy("panel").agg(F.max("position")),
        [("freshness", 1), ("kpis", 2), ("kpi_tiles", 2)],
    )
