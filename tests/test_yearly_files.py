"""Tests for bulk loading yearly CSV files from a folder. All file contents, including the corrupt ones, are synthetic."""

import pytest

from quayside import FileStore
from quayside.jobs.bulk_load import load_yearly_files
from tests.tables import assert_rows, list_file_mtimes


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))


@pytest.fixture
def load(store, tmp_path):
    def write_and_load(files, years=(2024, 2025)):
        for name, content in files.items():
            path = tmp_path / "csv" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return load_yearly_files(str(tmp_path / "csv"), store, years)

    return write_and_load


def test_columns_are_mapped_by_header_regardless_of_order_and_encoding(store, load):
    exports = (
        '"CO_ANO";CO_MES;CO_PAIS;VL_FOB;VL_FRETE\r\n2024;"01";"ã;""x""";5;9\r\n\r\n'
    )
    imports = 'VL_FRETE;OBSERVAÇÃO;CO_PAIS;CO_MES;CO_ANO\n1.5;;NA;2;2025\n"";; ã;2;2025'
    result = load(
        {
            "EXP_2024.csv": exports.encode("utf-8-sig"),
            "IMP_2025.csv": imports.encode("latin-1"),
            "IMP_2024.csv": b"CO_ANO;CO_MES\n",
        }
    )
    assert_rows(
        store.lines.select(
            "flow", "year", "month", "country_code", "fob_usd", "freight_usd"
        ),
        [
            ("exp", 2024, 1, 'ã;"x"', 5.0, None),
            ("imp", 2025, 2, "NA", None, 1.5),
            ("imp", 2025, 2, " ã", None, None),
        ],
    )
    assert result.rows_per_file == {
        "EXP_2024.csv": 1,
        "IMP_2024.csv": 0,
        "IMP_2025.csv": 2,
    }
    assert result.skipped_files == ["EXP_2025.csv"]


def test_non_utf8_byte_in_last_part_file_determines_encoding_of_all_splits(
    store, load, configure
):
    ambiguous_csv = "CO_ANO;CO_MES;CO_PAIS\n" + "2025;1;Ã£\n" * 1000
    part_files = {
        "EXP_2025.csv/a": ambiguous_csv,
        "EXP_2025.csv/b": ambiguous_csv + "2025;1;é",
    }
    configure("spark.sql.files.maxPartitionBytes", "2000")
    load({name: text.encode("latin-1") for name, text in part_files.items()})
    assert_rows(store.lines.groupBy("country_code").count(), [("Ã£", 2000), ("é", 1)])


def test_loading_one_year_preserves_other_years(store, load):
    load(
        {
            f"EXP_{year}.csv": f"CO_ANO;CO_MES\n{year};1\n".encode()
            for year in (2024, 2025)
        }
    )
    load({"EXP_2025.csv": b"CO_ANO;CO_MES\n2025;2\n"}, years=[2025])
    assert_rows(store.lines.select("year", "month"), [(2024, 1), (2025, 2)])


def test_reloading_file_overwrites_its_rows_across_years_even_when_empty(store, load):
    load(
        {
            "EXP_2024.csv": b"CO_ANO;CO_MES\n2024;1\n",
            "EXP_2025.csv": b"CO_ANO;CO_MES\n2025;2\n2024;3\n",
        }
    )
    assert_rows(store.lines.select("year", "month"), [(2024, 1), (2025, 2), (2024, 3)])
    assert load({"EXP_2025.csv": b"CO_ANO;CO_MES\n"}, years=[2025]).rows_per_file == {
        "EXP_2025.csv": 0
    }
    assert_rows(store.lines.select("year", "month"), [(2024, 1)])


@pytest.mark.parametrize(
    "line", ["2025;1;1e3", "2025;;1", "99999999999;1;1", "CO_ANO;CO_MES;VL_FOB"]
)
def test_invalid_value_fails_load_and_leaves_table_unchanged(store, load, line):
    load({"EXP_2025.csv": b"CO_ANO;CO_MES;VL_FOB\n2025;1;7\n"})
    with pytest.raises(ValueError, match=f"bad line in EXP_2025.csv: {line}"):
        load({"EXP_2025.csv": f"CO_ANO;CO_MES;VL_FOB\n2025;1;1\n{line}\n".encode()})
    assert_rows(store.lines.select("fob_usd"), [(7.0,)])


def test_load_without_input_files_writes_nothing(store, load):
    result = load({})
    assert (
        result.written is None
        and not list_file_mtimes(store.root)
        and len(result.skipped_files) == 4
    )
