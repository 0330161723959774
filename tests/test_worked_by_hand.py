"""Small test cases with hand-computed expected values, for results that are otherwise compared against SQL."""

import csv
from hashlib import sha256

from quayside import TradeFilter, Warehouse
from quayside.plans import fitted, ingest, panels, quality, star
from tests.tables import SCHEMAS, assert_rows, day, make_poll, record, collect_tuples


def test_reconciliation_reports_all_six_statuses(spark, publish):
    tables = publish(
        trade_lines=[
            record(qt_estat=1, kg_liquido=1e12, vl_fob=10),
            record("imp", 2024),
        ],
        trade_municipal=[record()],
        control_totals=[
            {
                "volume_id": 1,
                "arquivo": ' "EXP_2025.csv"',
                "numero_linhas": "1",
                "kg_liquido": "1000000000001",
                "vl_fob": "11",
            },
            {"volume_id": 1, "arquivo": "EXP_2025.csv", "vl_fob": "10"},
            {"volume_id": 1, "arquivo": "IMP_2025.csv", "numero_linhas": "0"},
        ],
    )
    checks_df = quality.reconcile_totals(spark, tables.folder, years=[2025])
    filtered_df = checks_df.filter("dataset = 'exp_ncm' or metric = 'numero_linhas'")
    assert_rows(
        filtered_df.select("dataset", "metric", "status", "delta"),
        [
            ("exp_ncm", "numero_linhas", "OK", 0.0),
            ("exp_ncm", "kg_liquido", "OK_APPROX", -1.0),
            ("exp_ncm", "vl_fob", "MISMATCH", -1.0),
            ("exp_ncm", "qt_estat", "MISMATCH", None),
            ("imp_ncm", "numero_linhas", "NO_DATA", None),
            ("exp_mun", "numero_linhas", "NO_CONTROL", None),
            ("imp_mun", "numero_linhas", "NO_TABLE", None),
        ],
    )


def test_trailing_windows_cross_year_boundary_and_end_at_latest_export(spark, publish):
    exports = [
        record(year=year, month=month, vl_fob=1)
        for year, month in [(2026, 2), (2025, 12), (2025, 3), (2025, 2)]
    ]
    tables = publish(
        trade_lines=[*exports, record("imp", 2026, 3), record("imp", 2025, 9)]
    )
    totals_df = panels.trailing_periods(spark, tables.folder).select(
        "period_start", "flow", "n_records", "fob_usd"
    )
    counts = {202602: (1, 0), 202512: (2, 0), 202509: (2, 1), 202503: (3, 1)}
    expected = [
        row
        for start, (n_exp, n_imp) in counts.items()
        for row in [(start, "exp", n_exp, float(n_exp)), (start, "imp", n_imp, 0.0)]
    ]
    assert_rows(totals_df, expected)


def test_ranking_aggregates_codes_with_same_label(spark, publish):
    tables = publish(
        trade_lines=[
            record(co_pais=code, vl_fob=value)
            for code, value in [("1", 2e9), ("2", 2e9), ("3", 3e9)]
        ],
        countries=[{"co_pais": code, "no_pais_esp": "Twin"} for code in "12"],
        trade_municipal=[
            record(co_mun="7", sg_uf_mun="NA", vl_fob=5e8),
            record(co_mun="7", vl_fob=9e9),
        ],
    )
    expected = [
        ("country", "3", 3.0, 1),
        ("country", "Twin", 4.0, 2),
        ("municipality", "7 (NA)", 0.5, 1),
    ]
    assert_rows(panels.ranking_by_label(spark, tables.folder), expected)


def test_customs_report_round_trips_through_csv(spark, publish, tmp_path):
    lines = [
        record(co_urf="01", co_ncm=code, kg_liquido=kg)
        for code, kg in [("a", 1400), ("b", 2500)]
    ]
    tables = publish(
        trade_lines=lines, products=[{"co_ncm": "b", "no_ncm_esp": ' Té, "verde"'}]
    )
    panels.customs_top_products(spark, tables.folder, str(tmp_path / "report"))
    with next(tmp_path.glob("report/*.csv")).open(encoding="utf-8", newline="") as file:
        rows = [
            (row["rank"], row["customs_code"], row["product_name"], row["tonnes"])
            for row in csv.DictReader(file)
        ]
    assert rows == [("1", "01", ' Té, "verde"', "3.0"), ("2", "01", "", "1.0")]


def test_dashboard_snapshot_applies_filter(spark, publish):
    tables = publish(
        trade_lines=[
            record("imp", 2023, 4, co_pais="07", vl_fob=3),
            record(co_pais="07", vl_fob=5),
        ]
    )
    snapshot_df = panels.dashboard_snapshot(
        spark, tables.folder, selection=TradeFilter(flows=["imp"], countries=["07"])
    )
    expected = [("kpi", "all", 3.0), ("month", "202304", 3.0), ("country", "07", 3.0)]
    assert_rows(snapshot_df.select("panel", "item", "fob_usd"), expected)


def test_manifest_lists_requested_groups_and_years(spark, publish):
    tables = publish(
        landing_files=[
            make_poll(1, "EXP_2019_MUN.csv", "old"),
            make_poll(2, "EXP_2019_MUN.csv", "new"),
        ]
    )
    manifest_df = ingest.source_manifest(
        spark, tables.folder, groups=["mun"], years=[2019]
    )
    expected = [
        ("EXP_2019_MUN.csv", sha256(b"new").hexdigest()),
        ("IMP_2019_MUN.csv", None),
    ]
    assert_rows(manifest_df.select("file_name", "sha256"), expected)


def test_stored_dimensions_preserve_classification_keys_and_state_numbers(
    spark, publish, tmp_path
):
    columns = SCHEMAS["products"].names[1:]
    state = {
        "list_name": "state",
        "entry_code": "NA",
        "entry_name": "Norte Alto",
        "entry_group": "Norte",
        "co_uf": "09",
    }
    tables = publish(
        products=[{column: column for column in columns}], code_lists=[state]
    )
    star.build_dimensions(spark, tables.folder, str(tmp_path))
    dimensions = Warehouse(spark, str(tmp_path)).dimensions
    assert_rows(dimensions["product"], [columns])
    assert_rows(dimensions["state"], [("NA", "09", "Norte Alto", "Norte")])


def test_holdout_year_labels_do_not_leak_into_predictions(spark, publish):
    def predict(freight, mode):
        features = {
            "co_ncm": "1",
            "co_pais": "07",
            "co_urf": "1",
            "kg_liquido": 10,
            "vl_fob": 100,
        }
        train_rows = [
            record("imp", 2025, co_via="01", vl_frete=5 + i % 3, **features)
            for i in range(12)
        ]
        holdout_rows = [
            record("imp", 2026, co_via="01", vl_frete=freight, **features),
            record("exp", 2026, co_via=mode, **features),
        ]
        modes = [{"list_name": "mode", "entry_code": code} for code in ("01", "02")]
        folder = publish(
            trade_lines=train_rows + holdout_rows * 40, code_lists=modes
        ).folder
        imputed_df = fitted.impute_freight(spark, folder)
        return imputed_df.drop("freight_usd"), fitted.infer_transport_mode(
            spark, folder
        ).drop("mode_code")

    for baseline_df, relabeled_df in zip(
        predict(5, "01"), predict(90, "02"), strict=True
    ):
        assert collect_tuples(baseline_df)
        assert_rows(relabeled_df, collect_tuples(baseline_df))


def revised_store(publish):
    """Publish two revisions: one updates, deletes and inserts a January record each; the next deletes February."""
    original = [record(co_ncm=code, vl_fob=1) for code in "abc"] + [
        record(month=2, co_ncm="a", vl_fob=7)
    ]
    january = [
        record(co_ncm=code, vl_fob=value)
        for code, value in [("a", 1), ("b", 2), ("d", 4)]
    ]
    first_revision = [row | {"released_at": day(1)} for row in [*january, original[-1]]]
    return publish(
        trade_lines=original,
        trade_revisions=first_revision
        + [row | {"released_at": day(2)} for row in january],
    )


def test_purge_retains_only_latest_edition(spark, publish):
    stored_df = star.purge_old_editions(spark, revised_store(publish).folder).drop(
        "flow", "year"
    )
    assert_rows(
        stored_df, [(None, 4, 0, None), (day(1), 4, 0, None), (day(2), 3, 3, 7.0)]
    )


def test_revision_changes_reflect_latest_edition(spark, publish):
    changes_df = star.revision_changes(spark, revised_store(publish).folder)
    assert_rows(
        changes_df.select("month", "product_code", "change_type", "old_usd", "new_usd"),
        [
            (1, "b", "CHANGED", 1.0, 2.0),
            (1, "c", "REMOVED", 1.0, None),
            (1, "d", "ADDED", None, 4.0),
            (2, "a", "REMOVED", 7.0, None),
        ],
    )


def test_revision_history_ends_with_zero_totals_for_deleted_month(spark, publish):
    assert_rows(
        star.revision_history(spark, revised_store(publish).folder).drop(
            "flow", "year"
        ),
        [
            (1, 0, None, day(1), 3, 3.0, None),
            (1, 1, day(1), day(2), 3, 7.0, 4.0),
            (1, 2, day(2), None, 3, 7.0, 0.0),
            (2, 0, None, day(1), 1, 7.0, None),
            (2, 1, day(1), day(2), 1, 7.0, 0.0),
            (2, 2, day(2), None, 0, 0.0, -7.0),
        ],
    )
