"""Generate synthetic folders containing every raw source file of the star schema, polled over several days."""

import random

from tests.by_hand import FACT_FILES, get_file_columns
from tests.tables import day, make_poll

CODE_LAYOUTS = {
    "NCM.csv": "CO_NCM CO_UNID CO_SH6 CO_PPE CO_PPI CO_FAT_AGREG CO_CUCI_ITEM CO_CGCE_N3 CO_ISIC_CLASSE NO_NCM_ESP",
    "NCM_SH.csv": "CO_SH6 NO_SH6_ESP CO_SH4 NO_SH4_ESP CO_SH2 NO_SH2_ESP CO_NCM_SECROM NO_SEC_ESP",
    "PAIS.csv": "CO_PAIS CO_PAIS_ISOA3 NO_PAIS NO_PAIS_ESP",
    "PAIS_BLOCO.csv": "CO_PAIS NO_BLOCO NO_BLOCO_ESP",
    "UF.csv": "SG_UF CO_UF NO_UF NO_REGIAO",
    "UF_MUN.csv": "CO_MUN_GEO NO_MUN SG_UF",
    "VIA.csv": "CO_VIA NO_VIA",
    "URF.csv": "CO_URF NO_URF",
    "NCM_FAT_AGREG.csv": "CO_FAT_AGREG NO_FAT_AGREG NO_FAT_AGREG_GP",
    "NCM_UNIDADE.csv": "CO_UNID NO_UNID",
}


def _generate_file_content(rng, file_name):
    columns = (
        CODE_LAYOUTS[file_name].split()
        if file_name in CODE_LAYOUTS
        else get_file_columns(file_name)
    )
    columns = [
        column
        for column in columns
        if column in ("CO_ANO", "CO_MES") or rng.random() > 0.1
    ]
    columns += ["Obs. técnica"] * (rng.random() < 0.3)
    rng.shuffle(columns)

    def generate_value(column):
        if column in ("CO_ANO", "CO_MES"):
            return rng.choice(["2025", "2024"] if column == "CO_ANO" else ["1", '"02"'])
        if column[:2] in ("QT", "KG", "VL"):
            return "oops" if rng.random() < 0.003 else rng.choice(["", "1", "-2.5"])
        return rng.choice(
            ["", "01", "01", "NA"]
            if column[:2] in ("CO", "SG", "SH")
            else ["", "Ñ", '" a;""b"""']
        )

    lines = [
        columns,
        *([*map(generate_value, columns)] for _ in range(rng.randrange(4))),
    ]
    text = "\r\n".join(";".join([*line, "x"]) for line in lines)
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


def generate_edge_case_releases(seed, n_folders=10, n_days=4):
    """Generate polls that include missing and truncated files.

    Content may also change without a new version stamp, or stay the same under a new one.
    """
    rng, polls = random.Random(seed), []
    for folder_id in range(n_folders):
        for file_name in [*FACT_FILES, *CODE_LAYOUTS]:
            content = _generate_file_content(rng, file_name)
            for day_index in range(n_days):
                if rng.random() < (0.5 if day_index else 0.02):
                    continue
                content = (
                    content
                    if rng.random() < 0.3
                    else _generate_file_content(rng, file_name)
                )
                response_body = None if rng.random() < 0.02 else content
                declared_size = 10**6 if rng.random() < 0.02 else None
                poll = make_poll(
                    len(polls),
                    file_name,
                    response_body,
                    rng.choice(["a", "b", "", None]),
                    folder_id,
                    declared_size,
                )
                polls.append(poll | {"polled_at": day(day_index)})
    return polls
