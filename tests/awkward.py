"""Generate small random tables full of edge cases: nulls, ties, duplicates and malformed files.

All names and files, including the corrupt ones, are synthetic test data.
"""

import random

from tests import by_hand
from tests.tables import SCHEMAS, day, make_poll

PRODUCTS = [
    "07031327",
    "14011327",
    "60151327",
    "99999999",
    *[f"0{n}020304" for n in range(10)],
    "7031327",
    "",
]
SUBHEADINGS = ["070313", "140113", "601513", "010203", "020304", "030405", "999999"]
HEADINGS = ["0703", "1401", "6015", "0102", "0203", "0304", "9999", "703"]
SECTIONS = ["II", "III", "IV", "XVI"]
COUNTRIES = ["123", "219", "999", "NA", *[f"0{n}" for n in range(10, 26)]]
STATES = ["ZL", "KU", "NA", "zl", "ZL "]
MODES = ["01", "04", "07", "1"]
OFFICES = ["1275435", "0244849", "0363126", "0575435", "77", "0999999"]
FACTORS = [f"{n:02}" for n in range(1, 14)]
UNITS = ["10", "11"]
MUNICIPALITIES = [f"{n:07}" for n in range(1, 21)]
NAMES = [
    "Ñandú",
    "ñandu",
    ' "Um"; dois, três ',
    "Zebra",
    "Émile",
    "😀 cara",
    "～ onda",
    "NA",
    "5% x_y",
    "a" * 70,
]
OFFICE_NAMES = [
    "0140000 - ALF - CAIS",
    " 12 - irf/CAIS\t",
    "1 - ALF - IRF - X",
    "7 - ",
    " ALF - Y",
    "ALF/Z",
]
AMOUNTS = [0.0, 1.0, 2.0, 100.0, 500.0, 500.0, 1500.0, 7500.0, 2.5e6, 4e9, -500.0]

CODE_FILES = {
    "NCM.csv": {
        "CO_NCM": PRODUCTS,
        "CO_UNID": UNITS,
        "CO_SH6": SUBHEADINGS,
        "NO_NCM_ESP": NAMES,
    },
    "PAIS.csv": {
        "CO_PAIS": COUNTRIES[:4],
        "CO_PAIS_ISOA3": ["AAA"],
        "NO_PAIS": NAMES,
        "NO_PAIS_ESP": NAMES,
    },
    "PAIS_BLOCO.csv": {
        "CO_PAIS": COUNTRIES[:5],
        "NO_BLOCO": NAMES,
        "NO_BLOCO_ESP": NAMES,
    },
    "URF.csv": {"CO_URF": OFFICES, "NO_URF": [*OFFICE_NAMES, "next\x85line", '"', ";"]},
}


class _EdgeCaseGenerator(random.Random):
    def pick(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def rows(self, count, **columns):
        return [
            {name: self.pick(values) for name, values in columns.items()}
            for _ in range(count)
        ]

    def code_lines(self, rows):
        return [
            {**row, "line_no": n}
            for row, n in zip(rows, self.sample(range(9999), len(rows)), strict=True)
        ]

    def facts(self, count, years, **columns):
        rows = self.rows(
            count,
            **columns,
            kg_liquido=AMOUNTS,
            vl_fob=AMOUNTS,
            co_pais=COUNTRIES[:3] * 6 + COUNTRIES,
        )
        for row in rows:
            row.update(
                volume_id=self.choice([1, 1, 2, 3]), flow=self.choice(["exp", "imp"])
            )
            row.update(
                co_ano=self.choice(years), co_mes=self.choice([1, 1, 2, 3, 7, 11, 12])
            )
        conflicting_rows = [
            {**row, "vl_fob": self.pick(AMOUNTS)} for row in rows[: count // 20]
        ]
        return rows + rows[: count // 10] + conflicting_rows

    def product_facts(self, count, years):
        codes = {
            "co_ncm": PRODUCTS[:3] * 3 + PRODUCTS,
            "co_unid": UNITS,
            "sg_uf_ncm": STATES,
            "co_via": MODES,
        }
        measures = {"qt_estat": AMOUNTS, "vl_frete": AMOUNTS, "vl_seguro": AMOUNTS}
        return self.facts(
            count, years, **codes, co_urf=OFFICES[:1] * 4 + OFFICES, **measures
        )

    def revisions(self, product_rows):
        rows = []
        for release_index in range(4):
            base_rows = [
                row
                for row in product_rows
                if row["co_ano"] >= 2025
                and row["co_ncm"] != PRODUCTS[release_index + 4]
            ]
            edition = [
                row for row in base_rows if self.random() < 0.95
            ] + self.product_facts(12, [2026, 2027])
            skipped_partition = (self.choice(["exp", "imp"]), self.choice([2025, 2026]))
            rows += [
                {**r, "released_at": day(release_index)}
                for r in edition
                if (r["flow"], r["co_ano"]) != skipped_partition
            ]
        return self.sample(rows, len(rows))

    def padded(self, text):
        return self.choice(["{}", "{}", ' "{}"', "{}\t", '""{}"" ', " {}"]).format(text)

    def control_totals(self, product_rows, municipal_rows):
        control_rows = [{"volume_id": 9, "arquivo": None}]
        for suffix, facts in (("", product_rows), ("_MUN", municipal_rows)):
            for (volume, flow, year), rows in by_hand.group_rows(
                facts, "volume_id", "flow", "co_ano"
            ).items():
                for _ in range(self.choice([0, 1, 1, 1, 2])):
                    totals = {
                        m: sum(r.get(m) or 0 for r in rows)
                        for m in ("qt_estat", "kg_liquido", "vl_fob")
                    }
                    control_row = {
                        "arquivo": self.padded(f"{flow.upper()}_{year}{suffix}.csv"),
                        "volume_id": volume,
                    }
                    for metric, actual in {
                        **totals,
                        "numero_linhas": len(rows),
                    }.items():
                        reported_values = [f"{actual:.0f}"] * 4 + [
                            f"{actual + 0.001:.3f}",
                            f"{actual + 7:.0f}",
                            "n/d",
                            "1e3",
                        ]
                        control_row[metric] = self.pick(
                            [self.padded(text) for text in reported_values]
                        )
                    control_rows.append(control_row)
        return self.code_lines(
            [*control_rows, {"volume_id": 1, "arquivo": "EXP_2023.csv", "vl_fob": "1"}]
        )

    def saved_filters(self):
        filter_values = {
            "flows": ["exp", "imp", "imp", "both"],
            "year_list": [2022, 2024, 2025, 2026],
            "month_list": [1, 2, 12],
            "countries": COUNTRIES[:4],
            "ufs": STATES,
            "sections": SECTIONS,
            "sh4": HEADINGS,
            "vias": MODES,
            "fat_agreg": FACTORS,
            "urfs": OFFICES,
            "ncms": PRODUCTS[:4],
        }
        search_terms = ["ÑAN", " an\t", "a", "0", "07", "5%", "x_", "😀 ", "😀 C", ""]
        filters = self.rows(
            25,
            ym_start=[None, 202411, 202512],
            ym_end=[None, 202502, 202602],
            search_text=search_terms,
        )
        for filter_id, row in enumerate(filters):
            row["filter_id"] = filter_id
            for name in ["flows", "year_list", *self.sample(sorted(filter_values), 2)]:
                row[name] = self.pick(
                    [[self.pick(filter_values[name]) for _ in range(self.randrange(4))]]
                )
        return filters

    def csv(self, rows, columns, optional=()):
        header = [
            name for name in columns if name not in optional or self.random() < 0.75
        ]
        header += self.sample(["OBSERVAÇÃO", 'NOTA; "B"'], self.choice([0, 0, 1]))
        self.shuffle(header)
        always_quote = self.random() < 0.5

        def format_field(text):
            return (
                '"' + text.replace('"', '""') + '"'
                if always_quote or set(text) & set('";')
                else text
            )

        table = [
            header,
            *[[row.get(name, "é;") or "" for name in header] for row in rows],
        ]
        lines = [";".join(map(format_field, line)) for line in table]
        lines.insert(self.randrange(len(lines) + 1), "")
        text = self.choice(["\n", "\r\n"]).join(lines)
        return text.encode(
            self.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace"
        )

    def fact_file(self, name, force_valid):
        expected_columns = by_hand.get_file_columns(name)
        numbers = ["0", "12", "007", "-3", "1.5", "250000"]
        values = {
            c: numbers if c in by_hand.MEASURES else ["007", "NA", " x", 'a;"b"']
            for c in expected_columns
        }
        rows = self.rows(self.randint(force_valid, 6), **values)
        for row in rows:
            row.update(
                CO_ANO=self.choice([name[4:8]] * 9 + ["2019"]),
                CO_MES=self.choice(["01", "2", "12"]),
            )
        if force_valid:
            rows[0].update(dict.fromkeys(by_hand.MEASURES, "5"))
            return self.csv(rows, expected_columns)
        if rows and self.random() < 0.3:
            self.choice(rows)[self.choice(["CO_MES", "VL_FOB"])] = self.choice(
                ["", " 1", "1e3", "1.", "1,5", "٣"]
            )
        extra_columns = (
            ["VL_FRETE"]
            if "VL_FRETE" not in expected_columns and self.random() < 0.3
            else []
        )
        return self.csv(
            rows,
            expected_columns + extra_columns,
            optional=self.sample(expected_columns, 2),
        )

    def folder(self, folder_id):
        """Yield a folder's poll responses. IDs below 4 have valid fact files; lower IDs have fewer other faults."""
        versions = {
            name: [self.fact_file(name, folder_id < 4) for _ in range(2)]
            for name in by_hand.FACT_FILES
        }
        for name, columns in CODE_FILES.items():
            optional = ["CO_UNID", "CO_PAIS_ISOA3", "NO_PAIS_ESP", "NO_BLOCO_ESP"]
            versions[name] = [
                self.csv(self.rows(self.randrange(8), **columns), columns, optional)
                for _ in range(2)
            ]
        for control_file, names in by_hand.CONTROL_FILES.items():
            control_rows = [
                {"ARQUIVO": name, **by_hand.compute_file_totals(versions[name][-1])}
                for name in names
                if folder_id < 4
            ]
            control_rows = [
                {metric: self.padded(value) for metric, value in row.items()}
                for row in control_rows
            ]
            stale_rows = [{**row, "VL_FOB": "1234567"} for row in control_rows]
            lines = (
                stale_rows + control_rows
                if folder_id == 2
                else control_rows + stale_rows
            )
            versions[control_file] = [
                self.csv(
                    lines,
                    ["ARQUIVO", "NUMERO_LINHAS", "QT_ESTAT", "KG_LIQUIDO", "VL_FOB"],
                )
            ]

        for name, contents in versions.items():
            for _ in range(self.randrange(4)):
                content = self.pick(contents)
                last_modified = self.pick(["a", "b", ""])
                truncate = content is not None and self.random() < 0.25
                yield name, (
                    content[:-3] if truncate else content
                ), last_modified, folder_id, (len(content) if truncate else None)
            if folder_id < 6:
                yield name, contents[-1], "c", folder_id, self.choice(
                    [0, None, len(contents[-1])]
                )
            if folder_id in (1, 3):
                yield name, contents[-1][:5], (
                    "c" if folder_id == 1 else "d"
                ), folder_id, 99


def generate_edge_case_tables(seed):
    """Generate rows for each published table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    years = [2022, 2024, 2025, 2025, 2026]
    product_rows = generator.product_facts(700, years)
    municipal_rows = generator.facts(
        300, years, sh4=HEADINGS, sg_uf_mun=STATES, co_mun=MUNICIPALITIES
    )
    municipal_rows = [
        row for row in municipal_rows if (row["volume_id"], row["flow"]) != (3, "imp")
    ]

    code_lists = {
        "state": STATES[:3],
        "mode": MODES[:3],
        "customs": OFFICES[:5],
        "factor": FACTORS,
        "unit": UNITS,
    }
    entries = [
        {**row, "list_name": name}
        for name, codes in code_lists.items()
        for row in generator.rows(
            3 * len(codes),
            entry_code=codes,
            entry_name=OFFICE_NAMES if name == "customs" else NAMES,
            entry_group=NAMES,
        )
    ]
    hierarchy = {
        "co_sh4": HEADINGS[:4],
        "co_sh2": ["07", "14"],
        "co_ncm_secrom": SECTIONS,
    }
    hs_names = {
        name: NAMES for name in SCHEMAS["hs_codes"].names if name.startswith("no_")
    }
    code_tables = {
        "products": generator.rows(
            50,
            co_ncm=PRODUCTS[:-3],
            co_unid=UNITS,
            co_sh6=SUBHEADINGS,
            co_fat_agreg=FACTORS,
            no_ncm_esp=NAMES,
        ),
        "hs_codes": generator.rows(
            20, co_sh6=SUBHEADINGS[:-1], **hierarchy, **hs_names
        ),
        "countries": generator.rows(
            30,
            co_pais=COUNTRIES,
            co_pais_isoa3=["AAA"],
            no_pais=NAMES,
            no_pais_esp=NAMES,
        ),
        "country_blocs": generator.rows(
            30, co_pais=COUNTRIES, no_bloco=NAMES, no_bloco_esp=NAMES[:3]
        ),
        "municipalities": generator.rows(
            30, co_mun_geo=MUNICIPALITIES, no_mun=NAMES, sg_uf=STATES
        ),
        "code_lists": entries,
    }
    responses = [
        response for folder_id in range(9) for response in generator.folder(folder_id)
    ]
    responses.append(("AVISO.txt", b"", None, 99, None))
    return {
        "trade_lines": product_rows,
        "trade_municipal": municipal_rows,
        "trade_revisions": generator.revisions(product_rows),
        "control_totals": generator.control_totals(product_rows, municipal_rows),
        "saved_filters": generator.saved_filters(),
        "landing_files": generator.sample(
            [make_poll(n * 30_000, *response) for n, response in enumerate(responses)],
            len(responses),
        ),
        **{name: generator.code_lines(rows) for name, rows in code_tables.items()},
    }
