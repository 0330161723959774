"""Unit tests for column expressions. The malformed byte strings are synthetic."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from quayside.functions import csv_text, display, text
from quayside.functions.periods import window_start


@pytest.fixture
def evaluate(spark):
    def apply_function(function, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply_function


EXAMPLES = {
    "money": (
        display.money_text,
        "double",
        {
            7.25e9: "7,2 B US$",
            1e6: "1,0 M US$",
            -1500.0: "-1,5 k US$",
            999_960.0: "1.000,0 k US$",
            -0.2: "-0 US$",
        }
        | {999.0: "999 US$", None: "—"},
    ),
    "money to two places": (
        lambda usd: display.money_text(usd, 2),
        "double",
        {1234.0: "1,23 k US$", 12.0: "12 US$"},
    ),
    "weight": (
        display.weight_text,
        "double",
        {
            2.5e9: "2,5 M t",
            1.5e6: "1,5 k t",
            2500.0: "2 t",
            3500.0: "4 t",
            -2e6: "-2.000 t",
            None: "—",
        },
    ),
    "price": (
        display.price_text,
        "double",
        {1234.5: "1.234,50 US$/kg", 0.001: "0,00 US$/kg", 0.0: "—", None: "—"},
    ),
    "count": (
        display.count_text,
        "double",
        {1234567.9: "1.234.567", -0.4: "0", 1e20: "100" + ".000" * 6, None: "—"},
    ),
    "signed": (
        lambda value: display.format_signed(value, 1),
        "double",
        {1.25: "+1.2", -1234.0: "-1,234.0", None: None},
    ),
    "month": (display.month_name, "int", {1: "Ene", 12: "Dic", 0: None, 13: None}),
    "time": (
        display.time_label,
        "timestamp",
        {
            datetime(2026, 6, 5, 1, 4, 59, 999_999, tzinfo=UTC): "05/06/2026 01:04",
            None: "desconocida",
        },
    ),
    "office": (
        text.clean_office_name,
        "string",
        {
            "0140000 - IRF - CAIS VELHO": "CAIS VELHO",
            "  12-alf/Doca Sul \t": "Doca Sul",
            "7\xa0-\xa0PONTE\xa0": "PONTE",
            "1 - ALF - IRF - X": "IRF - X",
            "1 - 2 - X": "2 - X",
            " ALF - X": "ALF - X",
            "ALF-X": "ALF-X",
            "0140000": "0140000",
            "5 - ": "",
            None: None,
        },
    ),
    "control figure": (
        lambda cell: text.decimal_or_null(text.clean_control_cell(cell)),
        "string",
        {
            ' "12"\t': 12.0,
            '""-1.5""': -1.5,
            '" 3"': None,
            "1e3": None,
            "1,5": None,
            '"4\n"': None,
            "": None,
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_function_returns_expected_values(evaluate, name):
    function, data_type, examples = EXAMPLES[name]
    assert evaluate(function, data_type, examples) == list(examples.values())


def test_price_text_rounds_exact_binary_value(evaluate):
    prices = [thousandths / 1000 for thousandths in range(5, 20_000, 10)]
    expected = [f"{price:.2f} US$/kg".replace(".", ",") for price in prices]
    assert evaluate(display.price_text, "double", prices) == expected


def test_invalid_utf8_falls_back_to_latin1(evaluate):
    rng = random.Random(0)
    edge_bytes = bytes(
        [
            0x41,
            0x7F,
            0x80,
            0x8F,
            0x90,
            0x9F,
            0xA0,
            0xBF,
            0xC0,
            0xC2,
            0xE0,
            0xED,
            0xEF,
            0xF0,
            0xF4,
            0xF5,
        ]
    )
    contents = [
        bytes(rng.choices(edge_bytes, k=rng.randint(1, 4))) for _ in range(5000)
    ]

    def reference_decode(content):
        try:
            return content.decode("utf-8")
        except UnicodeDecodeError:
            return content.decode("latin-1")

    actual = evaluate(
        lambda content: csv_text.decoded(content, csv_text.detect_encoding(content)),
        "binary",
        contents,
    )
    assert actual == [reference_decode(content) for content in contents]


def test_split_fields_handles_quoted_delimiters_escaped_quotes_and_long_fields(
    evaluate,
):
    lines = {
        "a; b ;": ["a", " b ", ""],
        '"a;b";"";"say ""x"""': ["a;b", "", 'say "x"'],
        '";";"""";5" disk': [";", '"', '5" disk'],
        'x;"' + '"";' * 100_000 + '";y': ["x", '";' * 100_000, "y"],
    }
    assert evaluate(
        lambda line: csv_text.split_fields(line, lit(3)), "string", lines
    ) == list(lines.values())


@pytest.mark.parametrize(
    ("last", "n_months", "first"),
    [
        (202602, 3, 202512),
        (202612, 12, 202601),
        (202605, 1, 202605),
        (202601, 25, 202401),
    ],
)
def test_window_start_handles_year_boundaries(last, n_months, first):
    assert window_start(last, n_months) == first
