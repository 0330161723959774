"""Data model: trade flows, fact grains, code tables and source column mappings.

All stages after ingestion use the English column names (the keys of these mappings). The
upper-case values are the column headers of the source files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

EXPORTS = "exp"
IMPORTS = "imp"
FLOWS = (EXPORTS, IMPORTS)

DEFAULT_YEARS = (2025, 2026)

PERIOD_COLUMNS = {"year": "CO_ANO", "month": "CO_MES"}
IMPORT_ONLY_MEASURES = ("freight_usd", "insurance_usd")
PARTITION_COLUMNS = ("flow", "year")


@dataclass(frozen=True, eq=False)
class Grain:
    """One of the two levels of detail at which the same trade data is published."""

    group: str
    file_suffix: str
    codes: Mapping[str, str]
    measures: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return ["flow", *PERIOD_COLUMNS, *self.codes, *self.measures]

    @property
    def schema(self) -> str:
        code_fields = [f"{name} string" for name in self.codes]
        measure_fields = [f"{name} double" for name in self.measures]
        return ", ".join(
            ["flow string", "year int", "month int", *code_fields, *measure_fields]
        )

    def layout(self, flow: str = IMPORTS) -> dict[str, str]:
        """Map each column of a yearly file to its source header, in file order."""
        headers = {**PERIOD_COLUMNS, **self.codes, **self.measures}
        excluded = IMPORT_ONLY_MEASURES if flow == EXPORTS else ()
        return {
            name: header for name, header in headers.items() if name not in excluded
        }

    def file_name(self, flow: str, year: int) -> str:
        return f"{flow.upper()}_{year}{self.file_suffix}.csv"


PRODUCT = Grain(
    group="ncm",
    file_suffix="",
    codes={
        "product_code": "CO_NCM",
        "unit_code": "CO_UNID",
        "country_code": "CO_PAIS",
        "state_code": "SG_UF_NCM",
        "mode_code": "CO_VIA",
        "customs_code": "CO_URF",
    },
    measures={
        "stat_qty": "QT_ESTAT",
        "net_kg": "KG_LIQUIDO",
        "fob_usd": "VL_FOB",
        "freight_usd": "VL_FRETE",
        "insurance_usd": "VL_SEGURO",
    },
)

MUNICIPAL = Grain(
    group="mun",
    file_suffix="_MUN",
    codes={
        "hs4_code": "SH4",
        "country_code": "CO_PAIS",
        "state_code": "SG_UF_MUN",
        "municipality_code": "CO_MUN",
    },
    measures={"net_kg": "KG_LIQUIDO", "fob_usd": "VL_FOB"},
)

GRAINS = (PRODUCT, MUNICIPAL)

# Natural key of a product record. The publisher does not guarantee that it is unique.
RECORD_KEY = ("flow", *PERIOD_COLUMNS, *PRODUCT.codes)

# Control totals that a control file reports for each fact file.
CONTROL_METRICS = {
    "n_records": "NUMERO_LINHAS",
    "stat_qty": "QT_ESTAT",
    "net_kg": "KG_LIQUIDO",
    "fob_usd": "VL_FOB",
}
CONTROL_COLUMNS = {"fact_file": "ARQUIVO", **CONTROL_METRICS}

OTHER_COLUMNS = "other_columns"


@dataclass(frozen=True, eq=False)
class CodeTable:
    """A published lookup table, keyed by its first column. Columns mapped to None are absent from raw files.

    If ``passes_through`` is set, unmapped source columns are also retained. They vary between folders
    and may have arbitrary names, so they are stored in a single map column.
    """

    file_name: str
    columns: Mapping[str, str | None]
    passes_through: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return text_schema(self.columns) + (
            f", {OTHER_COLUMNS} map<string, string>" if self.passes_through else ""
        )


CODE_TABLES = {
    "product": CodeTable(
        "NCM.csv",
        {
            "product_code": "CO_NCM",
            "usual_unit_code": "CO_UNID",
            "hs6_code": "CO_SH6",
            "export_list_code": "CO_PPE",
            "import_list_code": "CO_PPI",
            "factor_code": "CO_FAT_AGREG",
            "sitc_code": "CO_CUCI_ITEM",
            "end_use_code": "CO_CGCE_N3",
            "isic_code": "CO_ISIC_CLASSE",
            "product_name": "NO_NCM_ESP",
        },
    ),
    "hs": CodeTable(
        "NCM_SH.csv",
        {
            "hs6_code": "CO_SH6",
            "hs6_name": "NO_SH6_ESP",
            "hs4_code": "CO_SH4",
            "hs4_name": "NO_SH4_ESP",
            "hs2_code": "CO_SH2",
            "hs2_name": "NO_SH2_ESP",
            "section_code": "CO_NCM_SECROM",
            "section_name": "NO_SEC_ESP",
        },
    ),
    "factor": CodeTable(
        "NCM_FAT_AGREG.csv",
        {
            "factor_code": "CO_FAT_AGREG",
            "factor_name": "NO_FAT_AGREG",
            "factor_group": "NO_FAT_AGREG_GP",
        },
        passes_through=True,
    ),
    "unit": CodeTable(
        "NCM_UNIDADE.csv",
        {"unit_code": "CO_UNID", "unit_name": "NO_UNID", "unit_group": None},
        passes_through=True,
    ),
    "country": CodeTable(
        "PAIS.csv",
        {
            "country_code": "CO_PAIS",
            "country_iso3": "CO_PAIS_ISOA3",
            "country_name": "NO_PAIS_ESP",
        },
    ),
    "bloc": CodeTable(
        "PAIS_BLOCO.csv", {"country_code": "CO_PAIS", "bloc_name": "NO_BLOCO_ESP"}
    ),
    "state": CodeTable(
        "UF.csv",
        {
            "state_code": "SG_UF",
            "state_number": "CO_UF",
            "state_name": "NO_UF",
            "region_name": "NO_REGIAO",
        },
    ),
    "municipality": CodeTable(
        "UF_MUN.csv",
        {
            "municipality_code": "CO_MUN_GEO",
            "municipality_name": "NO_MUN",
            "home_state_code": "SG_UF",
        },
    ),
    "mode": CodeTable(
        "VIA.csv",
        {"mode_code": "CO_VIA", "mode_name": "NO_VIA", "mode_group": None},
        passes_through=True,
    ),
    "customs": CodeTable(
        "URF.csv",
        {"customs_code": "CO_URF", "customs_name": "NO_URF", "customs_group": None},
        passes_through=True,
    ),
}

# Columns of the nine dimensions, key first. Blocs are denormalized into the country dimension.
# Each dimension is listed after the one it is joined through.
DIMENSIONS = {
    name: (*table.columns, "bloc_name") if name == "country" else tuple(table.columns)
    for name, table in CODE_TABLES.items()
    if name != "bloc"
}


def text_schema(columns: Iterable[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros in codes and names."""
    return ", ".join(f"{name} string" for name in columns)


CODE_GROUP = "tabelas"
CONTROL_GROUP = "control"
FILE_GROUPS = (PRODUCT.group, MUNICIPAL.group, CODE_GROUP)

ALL_CODE_FILES = tuple(table.file_name for table in CODE_TABLES.values())

# Code files expected in every folder. The others are optional and loaded when present.
CORE_CODE_FILES = ("NCM.csv", "PAIS.csv", "PAIS_BLOCO.csv", "URF.csv")

# A folder is a self-contained set of source files, so files are keyed by folder and name.
FILE_KEY = ["folder_id", "file_name"]


class SourceFile(NamedTuple):
    """A file that the publisher is expected to serve."""

    file_name: str
    file_group: str
    flow: str | None = None
    year: int | None = None

    @property
    def grain(self) -> Grain | None:
        """The grain of a fact file, otherwise None. The other properties apply to fact files only."""
        return next((grain for grain in GRAINS if grain.group == self.file_group), None)

    @property
    def dataset(self) -> str:
        return f"{self.flow}_{self.file_group}"

    @property
    def layout(self) -> dict[str, str]:
        return self.grain.layout(self.flow)

    @property
    def control_file_name(self) -> str:
        return f"{self.flow.upper()}_TOTAIS_CONFERENCIA{self.grain.file_suffix}.csv"


SOURCE_FILE_SCHEMA = "file_name string, file_group string, flow string, year int"


def get_grains(groups: Iterable[str]) -> list[Grain]:
    """Return the fact grains for the given file groups."""
    groups = set(groups)
    if unknown := groups - set(FILE_GROUPS):
        raise ValueError(
            f"unknown file groups {sorted(unknown)}; choose from {FILE_GROUPS}"
        )
    return [grain for grain in GRAINS if grain.group in groups]


def fact_files(
    grains: Iterable[Grain] = GRAINS, years: Iterable[int] = DEFAULT_YEARS
) -> list[SourceFile]:
    """Return one fact file per grain, flow and year."""
    years = sorted(set(years))
    return [
        SourceFile(grain.file_name(flow, year), grain.group, flow, year)
        for grain in grains
        for flow in FLOWS
        for year in years
    ]


def control_files(files: Iterable[SourceFile]) -> list[SourceFile]:
    """Return the files that contain the control totals for the given fact files."""
    return [
        SourceFile(name, CONTROL_GROUP)
        for name in sorted({file.control_file_name for file in files})
    ]


def expected_files(
    groups: Iterable[str] = FILE_GROUPS,
    years: Iterable[int] = DEFAULT_YEARS,
    code_files: Iterable[str] = CORE_CODE_FILES,
) -> list[SourceFile]:
    """Return the fact and code files for the given groups and years."""
    groups = set(groups)
    code_sources = (
        [SourceFile(name, CODE_GROUP) for name in code_files]
        if CODE_GROUP in groups
        else []
    )
    return fact_files(get_grains(groups), years) + code_sources
