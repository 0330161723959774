"""Helpers to read and write the published Parquet tables without Spark and to compare results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_MEASURES = "qt_estat kg_liquido vl_fob vl_frete vl_seguro"
_CODE_LISTS = "flows countries ufs sections sh4 vias fat_agreg urfs ncms"


def _schema(*groups):
    return pa.schema(
        [(name, data_type) for names, data_type in groups for name in names.split()]
    )


def _facts(leading_field, codes, measures):
    period = ("co_ano co_mes", pa.int32())
    return _schema(
        leading_field,
        ("flow", pa.string()),
        period,
        (codes, pa.string()),
        (measures, pa.float64()),
    )


def _code_table_schema(columns):
    return _schema(("line_no", pa.int64()), (columns, pa.string()))


_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PRODUCT_CODE_COLUMNS = "co_ncm co_unid co_pais sg_uf_ncm co_via co_urf"

SCHEMAS = {
    "trade_lines": _facts(("volume_id", pa.int64()), _PRODUCT_CODE_COLUMNS, _MEASURES),
    "trade_revisions": _facts(
        ("released_at", _TIMESTAMP_TYPE), _PRODUCT_CODE_COLUMNS, _MEASURES
    ),
    "trade_municipal": _facts(
        ("volume_id", pa.int64()), "sh4 co_pais sg_uf_mun co_mun", "kg_liquido vl_fob"
    ),
    "control_totals": _schema(
        ("line_no volume_id", pa.int64()),
        ("arquivo numero_linhas qt_estat kg_liquido vl_fob", pa.string()),
    ),
    "landing_files": _schema(
        ("poll_id folder_id content_length", pa.int64()),
        ("file_name last_modified", pa.string()),
        ("polled_at", _TIMESTAMP_TYPE),
        ("file_bytes", pa.binary()),
    ),
    "products": _code_table_schema(
        "co_ncm co_unid co_sh6 co_ppe co_ppi co_fat_agreg co_cuci_item co_cgce_n3 co_isic_classe no_ncm_esp"
    ),
    "hs_codes": _code_table_schema(
        "co_sh6 no_sh6_esp co_sh4 no_sh4_esp co_sh2 no_sh2_esp co_ncm_secrom no_sec_esp"
    ),
    "countries": _code_table_schema("co_pais co_pais_isoa3 no_pais no_pais_esp"),
    "country_blocs": _code_table_schema("co_pais no_bloco no_bloco_esp"),
    "municipalities": _code_table_schema("co_mun_geo no_mun sg_uf"),
    "code_lists": _code_table_schema(
        "list_name entry_code entry_name entry_group co_uf"
    ),
    "saved_filters": _schema(
        ("filter_id", pa.int64()),
        ("year_list month_list", pa.list_(pa.int32())),
        (_CODE_LISTS, pa.list_(pa.string())),
        ("ym_start ym_end", pa.int32()),
        ("search_text", pa.string()),
    ),
}
SCHEMAS["release_files"] = SCHEMAS["landing_files"]


def day(offset_days):
    """Return the UTC timestamp ``offset_days`` days after a fixed base timestamp."""
    return datetime(2026, 7, 1, 1, 30, 45, tzinfo=UTC) + timedelta(days=offset_days)


def record(flow="exp", year=2025, month=1, **columns):
    """Build a row for any fact table. Omitted columns are null."""
    return {"volume_id": 1, "flow": flow, "co_ano": year, "co_mes": month, **columns}


def make_poll(
    poll_id, file_name, content, last_modified=None, folder_id=1, announced=None
):
    return {
        "poll_id": poll_id,
        "folder_id": folder_id,
        "file_name": file_name,
        "polled_at": day(0) + timedelta(minutes=poll_id),
        "last_modified": last_modified,
        "content_length": announced,
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def write_tables(folder, **rows):
    """Write every table as Parquet, empty unless rows are given. ``line_no`` defaults to the row's position."""
    for name, schema in SCHEMAS.items():
        numbered_rows = [
            {"line_no": line_no, **row}
            for line_no, row in enumerate(rows.pop(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema),
            Path(folder) / f"{name}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def read_rows(folder, table_name):
    table = pq.read_table(Path(folder) / f"{table_name}.parquet")
    return [
        dict(zip(table.column_names, row, strict=True)) for row in collect_tuples(table)
    ]


def list_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time, for asserting that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(folder, query):
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(_TIMESTAMP_TYPE) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [float(f"{value:.9g}") for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_rows(result, expected):
    """Assert that ``result`` contains exactly the ``expected`` rows, including duplicates, in any order."""
    actual = _sort_rows(collect_tuples(result))
    expected = _sort_rows(expected)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, folder, query):
    expected = run_sql(folder, query)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))
