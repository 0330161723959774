"""Pure-Python reference implementations of the ingestion jobs, processing files and polls sequentially."""

import csv
import re
from collections import defaultdict

FACT_FILES = [
    f"{flow}_{year}{suffix}.csv"
    for suffix in ("", "_MUN")
    for flow in ("EXP", "IMP")
    for year in (2025, 2026)
]
PRODUCT_FILES = FACT_FILES[:4]
MUNICIPAL_FILES = FACT_FILES[4:]
CODE_FILES = ["NCM.csv", "PAIS.csv", "PAIS_BLOCO.csv", "URF.csv"]
CONTROL_FILES = {
    f"{flow}_TOTAIS_CONFERENCIA{suffix}.csv": [
        f"{flow}_{year}{suffix}.csv" for year in (2025, 2026)
    ]
    for suffix in ("", "_MUN")
    for flow in ("EXP", "IMP")
}
MEASURES = ["QT_ESTAT", "KG_LIQUIDO", "VL_FOB", "VL_FRETE", "VL_SEGURO"]
DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_file_columns(name):
    if "_MUN" in name:
        return [
            "CO_ANO",
            "CO_MES",
            "SH4",
            "CO_PAIS",
            "SG_UF_MUN",
            "CO_MUN",
            "KG_LIQUIDO",
            "VL_FOB",
        ]
    codes = ["CO_NCM", "CO_UNID", "CO_PAIS", "SG_UF_NCM", "CO_VIA", "CO_URF"]
    return [
        "CO_ANO",
        "CO_MES",
        *codes,
        *(MEASURES if name.startswith("IMP") else MEASURES[:3]),
    ]


def parse_csv(content):
    """Parse CSV bytes and return the detected encoding, header and rows."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *lines = csv.reader(filter(None, re.split("\r?\n", text)), delimiter=";")
    return (
        encoding,
        header,
        [
            {name: cell or None for name, cell in zip(header, line, strict=True)}
            for line in lines
        ],
    )


def is_invalid_row(row, name):
    has_invalid_period = not all(
        re.fullmatch("[0-9]+", row.get(column) or "") for column in ("CO_ANO", "CO_MES")
    )
    measures = [
        row.get(column) for column in get_file_columns(name) if column in MEASURES
    ]
    return has_invalid_period or any(
        cell and not DECIMAL.fullmatch(cell) for cell in measures
    )


def is_loadable(poll):
    return not any(
        is_invalid_row(row, poll["file_name"])
        for row in parse_csv(poll["file_bytes"])[2]
    )


def is_complete(poll):
    return poll["file_bytes"] is not None and poll["content_length"] in (
        None,
        0,
        len(poll["file_bytes"]),
    )


def group_polls_by_file(polls):
    return group_rows(
        sorted(polls, key=lambda poll: poll["poll_id"]), "folder_id", "file_name"
    )


def get_latest_complete_polls(polls, names):
    complete_polls = [
        poll for poll in polls if is_complete(poll) and poll["file_name"] in names
    ]
    return {
        file_key: history[-1]
        for file_key, history in group_polls_by_file(complete_polls).items()
    }


def compute_file_totals(content):
    rows = parse_csv(content)[2]
    values_by_column = {
        column: [float(row[column]) for row in rows if row.get(column)]
        for column in MEASURES[:3]
    }
    return {
        "NUMERO_LINHAS": len(rows),
        **{
            column: sum(values) if values else None
            for column, values in values_by_column.items()
        },
    }


def typed_facts(polls, names):
    columns = get_file_columns(names[-1])
    for (folder_id, name), poll in get_latest_complete_polls(polls, names).items():
        types = dict.fromkeys(get_file_columns(name), str) | {
            "CO_ANO": int,
            "CO_MES": int,
        }
        types |= {column: float for column in MEASURES if column in types}
        for row in parse_csv(poll["file_bytes"])[2] if is_loadable(poll) else ():
            values = [
                (
                    types[column](row[column])
                    if row.get(column) and column in types
                    else None
                )
                for column in columns
            ]
            yield folder_id, name[:3].lower(), *values


def code_cells(polls):
    for (folder_id, name), poll in get_latest_complete_polls(polls, CODE_FILES).items():
        encoding, _, rows = parse_csv(poll["file_bytes"])
        for line_no, row in enumerate(rows, start=1):
            yield from [
                (folder_id, name, line_no, column, cell, encoding)
                for column, cell in row.items()
            ]


def countries(polls):
    rows_by_file = {
        file_key: parse_csv(poll["file_bytes"])[2]
        for file_key, poll in get_latest_complete_polls(polls, CODE_FILES).items()
    }
    for (folder_id, name), rows in rows_by_file.items():
        blocs = group_rows(
            rows_by_file.get((folder_id, "PAIS_BLOCO.csv"), ()), "CO_PAIS"
        )
        for (code,), (row, *_) in (
            group_rows(rows, "CO_PAIS").items() if name == "PAIS.csv" else ()
        ):
            bloc = blocs.get((code,), [{}])[0]
            names = row.get("NO_PAIS_ESP", row.get("NO_PAIS")), bloc.get(
                "NO_BLOCO_ESP", bloc.get("NO_BLOCO")
            )
            if code is not None:
                yield folder_id, code, row.get("CO_PAIS_ISOA3", ""), *names


def audits(polls):
    for (folder_id, name), poll in get_latest_complete_polls(polls, FACT_FILES).items():
        encoding, header, rows = parse_csv(poll["file_bytes"])
        expected_columns = set(get_file_columns(name))
        missing = ",".join(sorted(expected_columns - set(header)))
        extra = ",".join(sorted(set(header) - expected_columns))
        invalid_lines = [
            line_no
            for line_no, row in enumerate(rows, start=1)
            if is_invalid_row(row, name)
        ]
        yield folder_id, name, encoding, missing, extra, len(rows), len(
            invalid_lines
        ), min(invalid_lines, default=None), not invalid_lines


def matches_last_modified(poll, held):
    return bool(
        held
        and poll["last_modified"]
        and poll["last_modified"] == held["last_modified"]
    )


def compute_stored_totals(polls):
    """Yield each product file's totals after applying its polls in order."""
    for (folder_id, name), history in group_polls_by_file(polls).items():
        stored_poll = None
        for poll in history if name in PRODUCT_FILES else ():
            if (
                is_complete(poll)
                and is_loadable(poll)
                and not matches_last_modified(poll, stored_poll)
            ):
                stored_poll = poll
        if stored_poll:
            totals = compute_file_totals(stored_poll["file_bytes"])
            yield folder_id, name, stored_poll["poll_id"], totals[
                "NUMERO_LINHAS"
            ], totals["KG_LIQUIDO"], totals["VL_FOB"]


def _was_fetched(history, stored_poll):
    last_poll = history[-1] if history else {"file_bytes": None}
    return last_poll["file_bytes"] is not None and (
        is_complete(last_poll) or matches_last_modified(last_poll, stored_poll)
    )


def _matches_control_totals(fact_poll, control_poll):
    name = fact_poll["file_name"]
    totals = compute_file_totals(fact_poll["file_bytes"])
    raw_rows = parse_csv(control_poll["file_bytes"])[2] if control_poll else []
    control_rows = [
        {column: (cell or "").strip().strip('"') for column, cell in row.items()}
        for row in raw_rows
    ]
    control_row = next((row for row in control_rows if row.get("ARQUIVO") == name), {})

    def metric_matches(metric):
        if totals[metric] is None or not DECIMAL.fullmatch(control_row.get(metric, "")):
            return False
        return (
            abs(totals[metric] - float(control_row[metric]))
            / max(abs(float(control_row[metric])), 1)
            < 1e-9
        )

    metrics = [
        metric for metric in totals if metric != "QT_ESTAT" or name in PRODUCT_FILES
    ]
    return totals["NUMERO_LINHAS"] > 0 and all(map(metric_matches, metrics))


def update_stages(polls):
    history = group_polls_by_file(polls)
    latest_polls = get_latest_complete_polls(polls, [*FACT_FILES, *CONTROL_FILES])
    for folder_id in {poll["folder_id"] for poll in polls}:
        ok = all(
            _was_fetched(history[folder_id, name], latest_polls.get((folder_id, name)))
            for name in FACT_FILES
        )
        yield folder_id, "fetch", ok
        if ok:
            ok = all(is_loadable(latest_polls[folder_id, name]) for name in FACT_FILES)
            yield folder_id, "load", ok
        if ok:
            file_pairs = [
                (name, control_file)
                for control_file, names in CONTROL_FILES.items()
                for name in names
            ]
            yield folder_id, "validate", all(
                _matches_control_totals(
                    latest_polls[folder_id, n], latest_polls.get((folder_id, c))
                )
                for n, c in file_pairs
            )
