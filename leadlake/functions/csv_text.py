"""Column expressions for the CSV export format: UTF-8 with BOM, commas, CRLF, doubled quotes.

Spark's CSV source is avoided because reads and writes must be lossless. Its writer rewrites line
breaks inside values. Its reader skips blank lines, pads short rows and applies one header to all
files, which hides the malformed data that audits must count and loads must reject.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions import times
from leadlake.functions.text import null_if_empty
from leadlake.model import Field, Kind, Table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_END = "\r\n"

# An opening quote only counts at the start of a cell. A truncated file may lack the closing quote.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_QUOTED_CELL_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_ROW_PATTERN = (
    rf'(?!\z)((?:[^"\r\n]+|(?<![^,\n]){_QUOTED_CELL_PATTERN}|"|\r(?!\n))*+)(?:\r?\n|\z)'
)
_CELL_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_CELL_PATTERN})?+[^,]*)"
_QUOTED_PREFIX_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def has_byte_order_mark(content: Column) -> Column:
    return F.substring(content, 1, 3) == F.lit(BYTE_ORDER_MARK.encode())


def count_bytes(content: Column, sequence: str) -> Column:
    """Count occurrences of an ASCII ``sequence`` in binary content, even if it is invalid UTF-8."""
    stripped = F.replace(content.cast("string"), F.lit(sequence), F.lit(""))
    return ((F.octet_length(content) - F.octet_length(stripped)) / len(sequence)).cast(
        "long"
    )


def _decode_content(content: Column) -> Column:
    """Strip the BOM and cast to string. Regex matching treats each invalid byte as U+FFFD."""
    body = F.substr(content, F.when(has_byte_order_mark(content), 4).otherwise(1))
    return body.cast("string")


def split_rows(content: Column) -> Column:
    """Split file content into rows, including the header, without line terminators."""
    return F.regexp_extract_all(_decode_content(content), F.lit(_ROW_PATTERN), 1)


def header_cells(content: Column) -> Column:
    return split_cells(F.regexp_extract(_decode_content(content), _ROW_PATTERN, 1))


def split_cells(row: Column) -> Column:
    """Split a row into unquoted cells. A blank row returns an empty array."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), row), F.lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return (
        F.when(row.contains('"'), F.transform(raw_cells, _unquote))
        .when(row != "", F.split(row, ","))
        .otherwise(F.array())
    )


def first_cell(row: Column) -> Column:
    return _unquote(
        F.regexp_extract(F.concat(F.lit(","), row), _CELL_AFTER_COMMA_PATTERN, 1)
    )


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, _QUOTED_PREFIX_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def parse_cell(cell: Column, field: Field) -> Column:
    """Cast a cell to its field's type, or null if empty or invalid. Non-empty text is unchanged."""
    match field.kind:
        case Kind.FLAG:
            return F.when(cell.isin("0", "1"), cell == "1")
        case Kind.INTEGER | Kind.COUNT:
            return F.when(cell.rlike(r"\A[+-]?\d+\z"), cell.try_cast(field.type))
        case Kind.MONEY:
            return F.when(
                cell.rlike(r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"), cell.try_cast(field.type)
            )
        case Kind.TIME:
            return times.parse_iso_time(cell)
        case Kind.DATE:
            return times.parse_day(cell)
    return null_if_empty(cell)


@cache
def format_row(table: Table) -> Column:
    """Format a row of ``table`` as a CSV line with minimal quoting and no line terminator."""
    return F.array_join(
        F.array(*(_format_cell(field) for field in table.fields)), ",", ""
    )


def quote_if_needed(cell: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(cell, quote, F.lit('""')), quote)
    return F.when(cell.rlike(r'\A(?>[^,"\r\n]*)(?!\z)'), quoted).otherwise(cell)


def _format_cell(field: Field) -> Column:
    value = F.col(field.name)
    if field.is_text:
        return quote_if_needed(value)
    if field.kind is Kind.TIME:
        return times.format_iso_timestamp(value)
    return (value.cast("int") if field.kind is Kind.FLAG else value).cast("string")
