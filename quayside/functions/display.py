"""Labels and number formatting for the Spanish-language reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    format_number,
    lit,
    regexp_replace,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from quayside.functions.literals import map_lookup
from quayside.functions.measures import KG_PER_TONNE
from quayside.model import EXPORTS, FLOWS, IMPORTS

# Display labels and units used in reports.
MONTH_NAMES = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
FLOW_LABELS = {EXPORTS: "Exportación", IMPORTS: "Importación"}
MONEY_UNITS = ((1e9, "B US$"), (1e6, "M US$"), (1e3, "k US$"))
WEIGHT_UNITS = ((1e6, "M t"), (1e3, "k t"))
NULL_PLACEHOLDER = "—"
UNKNOWN_TIME = "desconocida"


def month_name(month: Column) -> Column:
    return map_lookup(month, dict(enumerate(MONTH_NAMES, start=1)))


def period_label(year: Column, month: Column) -> Column:
    """Format a year and month, e.g. 'may 2026'."""
    month_names = {
        number: name.lower() for number, name in enumerate(MONTH_NAMES, start=1)
    }
    return concat_ws(" ", map_lookup(month, month_names), year)


def flow_label(flow: Column) -> Column:
    return map_lookup(flow, FLOW_LABELS)


def flow_tag(flow: Column) -> Column:
    return map_lookup(flow, {name: name.upper() for name in FLOWS})


def time_label(timestamp: Column) -> Column:
    """Format a timestamp in UTC regardless of the session time zone, e.g. '05/06/2026 17:04'."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("MINUTE", floor(unix_seconds(timestamp) / 60), epoch)
    text = regexp_replace(
        utc_timestamp.cast("string"), r"(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )
    return coalesce(text, lit(UNKNOWN_TIME))


def _format_number(value: Column, decimals: int) -> Column:
    """Format with '.' as the thousands separator and ',' as the decimal separator, rounding half to even."""
    return translate(format_number(value, decimals), ",.", ".,")


def _format_quantity(value: Column, decimals: int, unit: str) -> Column:
    return concat(_format_number(value, decimals), lit(f" {unit}"))


def _format_scaled(
    value: Column,
    magnitude: Column,
    units: Sequence[tuple[float, str]],
    decimals: int,
    base_unit: str,
) -> Column:
    """Format ``value`` in the largest unit that ``magnitude`` reaches. The unit is chosen before rounding."""
    candidates = [
        when(magnitude >= scale, _format_quantity(value / scale, decimals, unit))
        for scale, unit in units
    ]
    return coalesce(
        *candidates, _format_quantity(value, 0, base_unit), lit(NULL_PLACEHOLDER)
    )


def money_text(usd: Column, decimals: int = 1) -> Column:
    """Format a USD amount, e.g. '7,2 B US$' or '-1,5 k US$'."""
    return _format_scaled(usd, F.abs(usd), MONEY_UNITS, decimals, "US$")


def weight_text(kg: Column) -> Column:
    """Format a weight in tonnes, e.g. '2,5 M t'. Negative weights are not scaled to larger units."""
    tonnes = kg / KG_PER_TONNE
    return _format_scaled(tonnes, tonnes, WEIGHT_UNITS, 1, "t")


def price_text(usd_per_kg: Column) -> Column:
    """Like '1.234,50 US$/kg'. A price of 0 means that there is none."""
    return when(usd_per_kg != 0, _format_quantity(usd_per_kg, 2, "US$/kg")).otherwise(
        NULL_PLACEHOLDER
    )


def count_text(value: Column) -> Column:
    """Format a count, truncating any fractional part, e.g. '1.234.567'."""
    return coalesce(
        _format_number(value.try_cast("long"), 0),
        _format_number(value, 0),
        lit(NULL_PLACEHOLDER),
    )


def format_signed(value: Column, decimals: int) -> Column:
    """Format with an explicit sign and the English separators used in logs and captions, e.g. '+1,234.5'."""
    return concat(
        when(value >= 0, "+").otherwise(""), format_number(value + 0.0, decimals)
    )
