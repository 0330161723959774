"""Test that any number of saved filters is evaluated in one scan, without collecting filters to the driver."""

import pytest

from quayside.operators.saved_filters import aggregate_by_filter
from quayside.plans import all_plans, saved
from quayside.plans.sql import plan_sql
from tests.awkward import generate_edge_case_tables
from tests.tables import assert_rows, record, run_sql, collect_tuples, write_tables

N_FILTERS = 10_050
QUERIES = [
    name for name, plan in all_plans().items() if plan.__module__ == saved.__name__
]


@pytest.fixture(scope="module")
def many_filters(tmp_path_factory):
    """Write the edge-case tables with their filters replicated under new IDs.

    Return the output folder and a mapping from each new ID to its original filter.
    """
    tables = generate_edge_case_tables(seed=1)
    originals = {
        n: tables["saved_filters"][n % len(tables["saved_filters"])]
        for n in range(N_FILTERS)
    }
    tables["saved_filters"] = [
        original | {"filter_id": n} for n, original in originals.items()
    ]
    return write_tables(tmp_path_factory.mktemp("many"), **tables), originals


@pytest.mark.parametrize("name", QUERIES)
def test_evaluates_ten_thousand_filters_in_one_scan(
    spark, folders, many_filters, plan_of, name
):
    folder, originals = many_filters
    reference_rows = collect_tuples(run_sql(folders["awkward"], plan_sql()[name]))
    expected = [
        (n, *row[1:])
        for n, original in originals.items()
        for row in reference_rows
        if row[0] == original["filter_id"]
    ]
    result = all_plans()[name](spark, folder)
    assert expected and plan_of(result).count("/trade_") == 1
    assert_rows(result, expected)


def test_list_range_and_flow_filters_return_expected_counts(publish, monkeypatch):
    monkeypatch.setattr("quayside.runtime.MAX_BROADCAST_ROWS", 0)
    filters = [
        {},
        {"flows": ["imp", "both"], "countries": ["07", None]},
        {"year_list": [1999], "ym_start": 202412, "ym_end": 202501},
        {"year_list": [2024], "ym_start": 202501},
        {"ym_start": 202501, "ym_end": 202412},
        {"countries": [None]},
    ]
    tables = publish(
        trade_lines=[
            record(year=2024, month=12),
            record(),
            record(month=2),
            record("imp", co_pais="07"),
            record("imp"),
        ],
        saved_filters=[
            {"filter_id": filter_id, **fields}
            for filter_id, fields in enumerate(filters)
        ],
    )
    counts = aggregate_by_filter(
        tables.lines,
        tables.dimensions,
        tables.saved_filters.repartition(3),
        by=(),
        measures=(),
    )
    assert_rows(counts, [(0, 3), (1, 1), (2, 2), (3, 1)])


def test_product_search_returns_expected_matches(spark, publish):
    names = {
        "0101": "Café 100%",
        "0102": "CAFE " + "x" * 70,
        "0201": "😀😀 té",
        "0301": None,
    }
    search_texts = [" CAFÉ ", "caf", "01", "0%", "c", None, "😀😀", "c.f", "1 c"]
    tables = publish(
        trade_lines=[record(co_ncm=code) for code in names],
        products=[
            {"co_ncm": code, "no_ncm_esp": name}
            for code, name in {**names, "0999": "Café, untraded"}.items()
        ],
        saved_filters=[
            {"filter_id": filter_id, "search_text": text}
            for filter_id, text in enumerate(search_texts)
        ],
    )
    result = saved.product_search(spark, tables.folder)
    expected = [
        (0, "0101"),
        (1, "0101"),
        (1, "0102"),
        (2, "0101"),
        (2, "0102"),
        (2, "0201"),
        (3, "0101"),
        (6, "0201"),
    ]
    expected_with_labels = [
        (filter_id, code, f"{code} — {names[code][:60]}")
        for filter_id, code in expected
    ]
    assert_rows(result.drop("product_name"), expected_with_labels)
