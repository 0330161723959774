"""Clean and parse names and numbers in the published data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, when

# The publisher's number formats. Years and months are limited to nine significant digits to fit in an int.
DIGITS = "(?=[0-9])0*+[0-9]{0,9}+"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"

# Office type prefixes that may precede a customs office name.
CUSTOMS_OFFICE_PREFIXES = ("ALF - ", "IRF - ", "ALF/", "IRF/")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def decimal_or_null(text: Column) -> Column:
    return when(matches_fully(text, DECIMAL), text.try_cast("double"))


def clean_control_cell(cell: Column) -> Column:
    """Strip surrounding whitespace, then surrounding quotes, from a control file cell."""
    return btrim(strip(cell), lit('"'))


def clean_office_name(name: Column) -> Column:
    """Remove the leading office code and at most one type prefix, e.g. '0140000 - IRF - X' -> 'X'."""
    code_pattern = r"\s*\d+\s*-\s*"
    prefix_pattern = "|".join(CUSTOMS_OFFICE_PREFIXES)
    return strip(
        regexp_replace(name, rf"(?iU)\A(?:{code_pattern})?(?:{prefix_pattern})?", "")
    )
