"""End-to-end CLI tests, from a folder of synthetic CSV files to a dashboard page."""

from pathlib import Path

import pytest

from quayside import FileStore, FolderFiles, Warehouse, update_warehouse
from quayside.cli import main
from quayside.model import MUNICIPAL, PRODUCT
from tests.tables import assert_rows, list_file_mtimes, record

PRODUCT_HEADER = "CO_ANO;CO_MES;CO_NCM;CO_PAIS;SG_UF_NCM;QT_ESTAT;KG_LIQUIDO;VL_FOB"
CONTROL_HEADER = "ARQUIVO;NUMERO_LINHAS;QT_ESTAT;KG_LIQUIDO;VL_FOB"

CODE_FILES = {
    "NCM.csv": "CO_NCM;CO_SH6;CO_FAT_AGREG;NO_NCM_ESP\n01020304;010203;01;Ñame",
    "NCM_SH.csv": "CO_SH6;CO_SH4;NO_SH4_ESP;CO_NCM_SECROM;NO_SEC_ESP\n010203;0102;Raíces;II;Plantas",
    "NCM_FAT_AGREG.csv": "CO_FAT_AGREG;NO_FAT_AGREG\n01;Básicos",
    "PAIS.csv": "CO_PAIS;NO_PAIS_ESP\n007;Norlandia",
    "UF.csv": "SG_UF;NO_UF\nNA;Nordeste Alto",
    "UF_MUN.csv": "CO_MUN_GEO;NO_MUN\n0000001;Vila Um",
    "PAIS_BLOCO.csv": "CO_PAIS;NO_BLOCO\n007;Norte\n007;Sur",
    "VIA.csv": "CO_VIA;NO_VIA;Observação\n01;Mar;lenta",
    "URF.csv": "CO_URF;NO_URF",
    "NCM_UNIDADE.csv": "CO_UNID;NO_UNID",
}


@pytest.fixture
def csv_dir(tmp_path):
    files = dict(CODE_FILES)
    for flow in ("EXP", "IMP"):
        files[f"{flow}_2025.csv"] = f"{PRODUCT_HEADER}\n2025;01;01020304;007;NA;1;2;30"
        files[f"{flow}_2025_MUN.csv"] = (
            "CO_ANO;CO_MES;CO_MUN;KG_LIQUIDO;VL_FOB\n2025;01;0000001;2;30"
        )
        for suffix in ("", "_MUN"):
            files[f"{flow}_TOTAIS_CONFERENCIA{suffix}.csv"] = (
                f"{CONTROL_HEADER}\n{flow}_2025{suffix}.csv;1;1;2;30"
            )
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, encoding="latin-1")
    return str(folder)


def test_builds_dashboard_page_from_csv_files(spark, csv_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    page_dir = str(tmp_path / "page")
    assert main(["update", csv_dir, tables_dir, "--years", "2025"]) == 0
    assert main(["page", tables_dir, page_dir, "--sections", "II"]) == 0

    def read_panel(name):
        return spark.read.parquet(f"{page_dir}/{name}").drop("position")

    names = ["Raíces", "Plantas", "Norlandia", "Nordeste Alto"]
    assert_rows(
        read_panel("rankings").select("name", "flow", "fob_usd"),
        [(name, "exp", 30.0) for name in names],
    )
    assert_rows(read_panel("factor_composition"), [("Básicos", 30.0, 1.0)])
    assert_rows(read_panel("top_municipalities").select("name"), [("Vila Um",)])
    assert_rows(read_panel("trade_balance"), [(2025, 1, 30.0, 30.0, 0.0)])
    assert_rows(
        spark.read.csv(f"{page_dir}/top_records.csv", header=True).select(
            "product_name"
        ),
        [("Ñame",)],
    )


def test_incremental_update_loads_only_changed_files(
    spark, csv_dir, tmp_path, monkeypatch
):
    store = FileStore(spark, str(tmp_path / "tables"))
    exports_csv = Path(csv_dir, "EXP_2025.csv")

    def run_update():
        return update_warehouse(
            store, FolderFiles(spark, csv_dir), years=[2025], skip_validation=True
        )

    assert run_update().n_files_loaded == 14
    assert store.dimensions["mode"].first().other_columns == {"Observação": "lenta"}
    mtimes_before = list_file_mtimes(store.root)
    with monkeypatch.context() as patch:
        patch.delattr(FolderFiles, "_lines")
        assert run_update().ok and list_file_mtimes(store.root) == mtimes_before

    exports_csv.touch()
    assert run_update().n_files_loaded == 0
    assert all(
        "ledger" in path.parts
        for path, _ in list_file_mtimes(store.root).items() ^ mtimes_before.items()
    )

    exports_csv.write_text(PRODUCT_HEADER)
    Path(csv_dir, "IMP_2025.csv").write_text(
        f"{PRODUCT_HEADER}\n2019;01;01020304;007;NA;1;2;30"
    )
    report = run_update()
    assert report.n_files_loaded == 2 and list(report.seconds) == [
        "fetch",
        "load",
        "enrich",
    ]
    assert_rows(
        store.enriched(PRODUCT).select("flow", "year", "hs4_name", "bloc_name"),
        [("imp", 2019, "Raíces", "Norte")],
    )
    assert (
        store.enriched(MUNICIPAL).count() == 2
        and len(list(tmp_path.glob("tables/enriched/mun/batch=*"))) == 1
    )


def test_update_fails_when_year_is_missing(spark, csv_dir, tmp_path):
    assert (
        main(
            [
                "update",
                csv_dir,
                str(tmp_path / "tables"),
                "--years",
                "2025",
                "2026",
                "--groups",
                "mun",
            ]
        )
        == 1
    )


def test_refresh_skips_up_to_date_warehouse(spark, publish, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    Warehouse(spark, tables_dir).store(lines=publish(trade_lines=[record()]).lines)
    assert main(["refresh", tables_dir]) == main(["refresh", tables_dir]) == 0
    assert capsys.readouterr().out.splitlines() == ["rebuilt", "up to date"]


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_validation_fails_on_mismatched_totals_or_empty_input(spark, folders, name):
    assert (
        main(["validate", folders[name]])
        == main(["query", "reconcile_verdict", folders[name]])
        == 1
    )


@pytest.mark.parametrize(
    ("name", "first_cells"),
    [
        ("market_rankings", [["country", "1"], ["country", "1"], ["country", "2"]]),
        ("trade_balance", [["2022", "1"], ["2022", "2"], ["2022", "3"]]),
    ],
)
def test_query_shows_first_rows_in_sort_order(
    spark, folders, capsys, name, first_cells
):
    assert main(["query", name, folders["realistic"], "--rows", "3"]) == 0
    rows = [
        line.replace(" ", "").split("|")[1:3]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == "|"
    ]
    assert rows[1:] == first_cells


def test_queries_can_be_listed_shown_and_saved(spark, folders, tmp_path, capsys):
    assert main(["list"]) == main(["query", "kpi_header", folders["awkward"]]) == 0
    stdout = capsys.readouterr().out
    assert "trade_balance" in stdout and "turnover_usd" in stdout
    assert (
        main(
            [
                "query",
                "kpi_header",
                folders["awkward"],
                "--save",
                str(tmp_path / "kpis"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 2
