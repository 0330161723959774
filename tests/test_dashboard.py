"""Tests for dashboard edge cases, using a nine-record dataset small enough to verify by hand."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quayside import Dashboard, PublishedTables, TradeFilter
from quayside.operators import customs, headline, saved_filters
from quayside.operators.filters import ALL_TRADE, filter_lines
from quayside.plans import panels
from tests.tables import assert_rows, record, collect_tuples, write_tables

GRAIN = "11110000"
BEEF = "22220000"
TRACTORS = "33330000"
SPECIAL_CHARS_NAME = ' Beef, "chilled"; ñ \\ '

_COLUMNS = (
    "co_ncm",
    "co_pais",
    "co_urf",
    "kg_liquido",
    "vl_fob",
    "vl_frete",
    "vl_seguro",
)
_RECORDS = [
    ("exp", 2025, 1, GRAIN, "160", "0007800", 30000, 1000, None, None),
    ("exp", 2025, 2, GRAIN, "160", "0007800", 7500, 500, None, None),
    ("exp", 2025, 3, BEEF, "063", "0007503", 2500, 700, None, None),
    ("exp", 2026, 1, GRAIN, "160", "0007800", 15000, 1200, None, None),
    ("exp", 2026, 2, BEEF, "063", "0007500", 500, 600, None, None),
    ("exp", 2026, 2, "11119999", "999", "0007503", 0, 50, None, None),
    ("imp", 2025, 1, TRACTORS, "063", "0007503", 4000, 800, 40, 10),
    ("imp", 2026, 1, TRACTORS, "063", "0007503", 6000, 900, None, 5),
    ("imp", 2026, 3, TRACTORS, "249", "0007500", 1000, 300, 20, 0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    names = {GRAIN: "Grain", BEEF: SPECIAL_CHARS_NAME, TRACTORS: "Tractors"}
    offices = {
        "0007800": "0007800 - DOCA",
        "0007503": "0007503 - IRF - PONTE",
        "0007500": "0007500 - ALF - PONTE",
    }
    folder = write_tables(
        tmp_path_factory.mktemp("nine"),
        trade_lines=[
            record(*row[:3], **dict(zip(_COLUMNS, row[3:], strict=True)))
            for row in _RECORDS
        ],
        trade_municipal=[
            record(sh4="1111", co_pais=country, co_mun="7", vl_fob=5)
            for country in ("160", "063")
        ],
        products=[
            {"co_ncm": code, "co_sh6": code[:6], "no_ncm_esp": name}
            for code, name in names.items()
        ],
        hs_codes=[{"co_sh6": code[:6], "co_sh4": code[:4]} for code in names],
        code_lists=[
            {"list_name": "customs", "entry_code": code, "entry_name": name}
            for code, name in offices.items()
        ],
    )
    return PublishedTables(spark, folder)


@pytest.fixture
def page(tables):
    return lambda **filters: Dashboard(tables, replace(ALL_TRADE, **filters))


def read_csv(folder):
    (part_file,) = Path(folder).glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_null_freight_records_are_excluded_from_cif_but_not_fob(page):
    kpis_df = (
        page()
        .kpis()
        .select("flow", "fob_usd", "cif_usd", "freight_insurance_usd", "balance_usd")
    )
    assert_rows(
        kpis_df,
        [("exp", 4050.0, None, None, 2050.0), ("imp", 2000.0, 1170.0, -830.0, 2050.0)],
    )


def test_kpis_treat_empty_and_unselected_flows_as_zero(page):
    unknown_country_df = (
        page(countries=["999"])
        .kpis()
        .select("flow", "n_records", "fob_usd", "avg_price")
    )
    assert_rows(unknown_country_df, [("exp", 1, 50.0, 0.0), ("imp", 0, 0.0, 0.0)])
    imports_df = (
        page(flows=["imp"])
        .kpis()
        .select("flow", "balance_usd", "turnover_usd", "is_surplus")
    )
    assert_rows(imports_df, [("imp", -2000.0, 2000.0, False)])


def test_kpi_tiles_format_metrics_as_text(spark, tables, page):
    shared_values = "2,0 k US$", "Superávit", "6,0 k US$"
    assert_rows(
        panels.kpi_tiles(spark, tables.folder),
        [
            (
                "exp",
                "Exportación",
                "4,0 k US$",
                "56 t",
                "0,07 US$/kg",
                "6",
                None,
                None,
                *shared_values,
            ),
            (
                "imp",
                "Importación",
                "2,0 k US$",
                "11 t",
                "0,18 US$/kg",
                "3",
                "1,2 k US$",
                "-830 US$",
                *shared_values,
            ),
        ],
    )
    no_cif_df = headline.kpi_tiles(page(flows=["imp"], years=[2026], months=[1]).kpis())
    assert_rows(no_cif_df.select("cif_text", "balance_label"), [(None, "Déficit")])


def test_missing_flow_is_null_unless_absent_from_all_months(page):
    assert_rows(
        page(flows=["exp"]).trade_balance().select("balance_usd"),
        [(200.0,), (300.0,), *[(None,)] * 4],
    )
    assert_rows(
        page(countries=["160"]).trade_balance().select("balance_usd"),
        [(1000.0,), (500.0,), (1200.0,)],
    )
    assert (
        page().trade_balance(fill_missing=True).filter("balance_usd IS NULL").isEmpty()
    )


def test_yoy_growth_compares_only_common_months(page):
    growth_df = (
        page()
        .yoy_growth()
        .select("flow", "common_months", "prev_usd", "curr_usd", "growth_text")
    )
    assert_rows(
        growth_df,
        [
            ("exp", "Ene, Feb", 1500.0, 1850.0, "+23.3%"),
            ("imp", "Ene", 800.0, 900.0, "+12.5%"),
        ],
    )
    assert page(years=[2026]).yoy_growth().isEmpty()


def test_rankings_combine_flows_and_do_not_match_on_code_prefix(page):
    top_df = (
        page().top({"country": 2, "hs4": 1}).select("rank", "code", "flow", "fob_usd")
    )
    countries = [
        (1, "063", "exp", 1300.0),
        (1, "063", "imp", 1700.0),
        (2, "160", "exp", 2700.0),
    ]
    assert_rows(top_df, [*countries, (1, "1111", "exp", 2700.0)])
    with pytest.raises(ValueError, match="unknown dimensions"):
        page().top({"planet": 3})


def test_office_window_ends_at_latest_export_month_and_overrides_period_filter(page):
    recent_df = page(customs=["0007500", "0007503"], years=[2025]).office_products(
        n_months=3
    )
    expected = [
        ("0007500", "exp", 1.0),
        ("0007503", "exp", 0.0),
        ("0007503", "imp", 6.0),
    ]
    assert_rows(recent_df.select("customs_code", "flow", "tonnes"), expected)
    summary_df = customs.summarize_top_products(recent_df).filter("flow = 'exp'")
    assert_rows(
        summary_df, [("PONTE", "exp", 1.0, 650.0, 2, "Exportación", "1", "650 US$")]
    )


def test_office_labels_disambiguate_duplicate_names(tables):
    labels_df = customs.build_office_labels(tables.lines, tables.dimensions).select(
        "label"
    )
    assert_rows(labels_df, [("DOCA",), ("PONTE (7500)",), ("PONTE (7503)",)])


def test_filter_options_drop_null_names_and_rankings_drop_null_codes(spark, publish):
    headings = [(None, "Roots"), ("0102", "Roots"), ("0103", None), ("0103", "0103")]
    tables = publish(
        trade_lines=[record(co_ncm=str(n), vl_fob=1) for n in range(4)],
        products=[{"co_ncm": str(n), "co_sh6": str(n)} for n in range(4)],
        hs_codes=[
            {"co_sh6": str(n), "co_sh4": code, "no_sh4_esp": name}
            for n, (code, name) in enumerate(headings)
        ],
    )
    options_df = (
        panels.filter_options(spark, tables.folder)
        .filter("dimension = 'hs4'")
        .drop("dimension")
    )
    assert_rows(
        options_df, [("0103", "0103", 1), ("0102", "Roots", 2), (None, "Roots", 3)]
    )
    ranking_df = Dashboard(tables).top({"hs4": 5}).select("code", "name", "fob_usd")
    assert_rows(ranking_df, [("0103", "0103", 2.0), ("0102", "Roots", 1.0)])


def test_top_municipalities_ignores_and_logs_product_filters(page, caplog):
    top_df = page(
        countries=["160"], headings=["9999"], modes=["01"]
    ).top_municipalities()
    assert_rows(top_df.select("code", "fob_usd"), [("7", 5.0)])
    assert "not filtered by headings, modes" in caplog.text


def test_truckloads_export_preserves_order_and_special_characters(page, tmp_path):
    page().export_truckloads(str(tmp_path / "report"))
    rows = read_csv(tmp_path / "report")
    assert [row["product_name"] for row in rows] == [
        "Grain",
        "Tractors",
        SPECIAL_CHARS_NAME,
        "",
    ]
    formatted = [
        rows[0][f"{name}_text"] for name in ("tonnes", "trucks", "fob", "records")
    ]
    assert formatted == ["53", "4", "2,7 k US$", "3"]


def test_top_records_export_sorts_by_value_and_rounds_half_to_even(publish, tmp_path):
    rows = [
        record(vl_fob=0.125, kg_liquido=2.5),
        record(),
        record(vl_fob=12_345_678.375, kg_liquido=3.5),
    ]
    Dashboard(publish(trade_lines=rows)).export_top_records(str(tmp_path / "report"))
    formatted = [
        (row["fob_shown"], row["kg_shown"]) for row in read_csv(tmp_path / "report")
    ]
    assert formatted == [("12345678.38", "4"), ("0.12", "2"), ("", "")]


def test_export_does_not_overwrite_existing_folder(page, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        page().export_truckloads(str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_filters_are_normalized_and_validated():
    assert TradeFilter() == TradeFilter(flows=["exp", "exp"], years=None)
    assert TradeFilter(years=[2025], period_start=202601).allowed == {
        "flow": ("exp",),
        "year": (2025,),
    }
    assert (
        "year"
        not in TradeFilter(years=[2025], period_start=202601, period_end=202602).allowed
    )
    with pytest.raises(ValueError, match="unknown flow"):
        TradeFilter(flows=["both"])
    with pytest.raises(TypeError, match="list"):
        TradeFilter(countries="160")


def test_filters_spanning_multiple_bitmask_words_match_individual_results(
    tables, publish
):
    cases = [
        ALL_TRADE,
        TradeFilter(headings=["1111"]),
        TradeFilter(flows=["imp"], period_start=202512, period_end=202603),
        TradeFilter(products=[BEEF, *map(str, range(100))]),
        TradeFilter(countries=[None]),
    ]
    counts = [
        filter_lines(tables.lines, tables.dimensions, case).count() for case in cases
    ]
    assert counts == [9, 3, 2, 2, 0]

    column_to_field = {
        "flows": "flows",
        "sh4": "headings",
        "ncms": "products",
        "countries": "countries",
    }
    filter_rows = [
        {
            "ym_start": case.period_start,
            "ym_end": case.period_end,
            **{
                column: getattr(case, column_to_field[column])
                for column in column_to_field
            },
        }
        for case in cases
    ]
    filter_ids = range(2 * saved_filters.FILTERS_PER_WORD + 5)
    filters_df = publish(
        saved_filters=[
            filter_rows[n % len(cases)] | {"filter_id": n} for n in filter_ids
        ]
    ).saved_filters
    batch_df = saved_filters.aggregate_by_filter(
        tables.lines, tables.dimensions, filters_df, by=(), measures=()
    )
    assert dict(collect_tuples(batch_df)) == {
        n: counts[n % len(cases)] for n in filter_ids if counts[n % len(cases)]
    }
