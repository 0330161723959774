"""Parse the publisher's CSV dialect from binary columns rather than file paths.

The delimiter is ``;``. Double-quoted fields may contain ``;`` and escaped (doubled) quotes, but not
line breaks. Each file has its own header and encoding, which Spark's CSV reader cannot vary per
row, so these expressions take the header as a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    btrim,
    concat,
    decode,
    get,
    is_valid_utf8,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from quayside.functions.text import DECIMAL, DIGITS
from quayside.model import PERIOD_COLUMNS

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_QUOTED_FIELD = r'"(?:[^"\n]++|"")*+"(?![^;\n])'
_ANY_FIELD = rf"(?>{_QUOTED_FIELD}|[^;\n]*+)"
_DIGITS_FIELD = rf'(?:"{DIGITS}"|{DIGITS})'
_MEASURE_FIELD = rf'(?:{DECIMAL}|"(?:{DECIMAL})?"|)'
_FIELD_END = r"(?:;|(?![^\n]))"


def detect_encoding(content: Column) -> Column:
    """Return 'utf-8' if the whole file is valid UTF-8, otherwise 'latin-1'."""
    return when(is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")


def decoded(content: Column, encoding: Column) -> Column:
    """Decode a file, dropping any UTF-8 BOM, converting CRLF to LF and trimming surrounding newlines."""
    has_bom = substring(content, 1, len(_BYTE_ORDER_MARK)) == lit(_BYTE_ORDER_MARK)
    without_bom = when(has_bom, substr(content, lit(len(_BYTE_ORDER_MARK) + 1)))
    as_utf8 = without_bom.otherwise(content).cast("string")
    text = when(encoding == "utf-8", as_utf8).otherwise(decode(content, "ISO-8859-1"))
    return btrim(replace(text, lit("\r\n"), lit("\n")), lit("\n"))


def parse_header(text: Column) -> Column:
    """Return the column names of a decoded file."""
    return transform(_split_quoted_line(substring_index(text, "\n", 1)), _unquote)


def split_into_blocks(text: Column, n_lines: int) -> Column:
    """Split a decoded file's data into blocks of up to ``n_lines`` non-empty lines, each preceded by a newline."""
    return regexp_extract_all(text, lit(rf"(?:\n++[^\n]++){{1,{n_lines}}}+"), 0)


def split_lines(block: Column) -> Column:
    return array_remove(split(block, "\n"), "")


def split_fields(line: Column, n_columns: Column) -> Column:
    """Split a line into unquoted fields without trimming them.

    A plain split is correct unless it yields more parts than the header's ``n_columns``, so the
    slower regex runs only on lines with a quoted delimiter.
    """
    parts = split(line, ";")
    n_separators = octet_length(line) - octet_length(replace(line, lit(";")))
    quoted_fields = when(n_separators < n_columns, parts).otherwise(
        _split_quoted_line(line)
    )
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(parts)


def cell(fields: Column, index: Column) -> Column:
    """Return the field at the zero-based ``index``. The result is null only if the field is empty or missing."""
    return nullif(get(fields, index), lit(""))


def _split_quoted_line(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(";")), lit(f"({_ANY_FIELD});"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def bad_line_pattern(header: Column, measures: Column) -> Column:
    """Build a regex that matches the newline preceding a malformed line.

    A line is malformed if its year or month is not all digits, or if one of ``measures`` is neither
    empty nor a decimal number. If the header lacks the year or month column, every line is malformed.
    A single search with this regex validates a whole block without splitting it.
    """
    period_columns = list(PERIOD_COLUMNS.values())
    field_patterns = transform(
        header,
        lambda name: when(name.isin(period_columns), _DIGITS_FIELD + _FIELD_END)
        .when(array_contains(measures, name), _MEASURE_FIELD + _FIELD_END)
        .otherwise(_ANY_FIELD + _FIELD_END),
    )
    negative_lookahead = concat(lit("(?!"), array_join(field_patterns, ""), lit(")"))
    has_period = size(array_except(lit(period_columns), header)) == 0
    return concat(
        lit(r"\n(?=[^\n])"), when(has_period, negative_lookahead).otherwise("")
    )
