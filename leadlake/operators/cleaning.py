"""Shuffle-free column cleaning and PII masking."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadlake.functions import json_values, text, times
from leadlake.model import Field, Kind

# Columns that contain personally identifiable information (PII).
PII_COLUMNS = (
    "email",
    "phone",
    "contact_email",
    "contact_phone",
    "body",
    "last_message_body",
    "address1",
)

# The raw-value parser and optional post-processing step for each field kind.
_PARSERS: dict[Kind, Callable[[Column], Column]] = {
    Kind.TEXT: json_values.flat_text,
    Kind.ID: json_values.flat_text,
    Kind.EMAIL: json_values.flat_text,
    Kind.DATE: json_values.flat_text,
    Kind.PHONE: json_values.phone,
    Kind.FLAG: json_values.flag,
    Kind.INTEGER: json_values.whole_number,
    Kind.COUNT: json_values.whole_number,
    Kind.MONEY: json_values.whole_number,
    Kind.TIME: json_values.instant,
}
_POSTPROCESSORS: dict[Kind, Callable[[Column], Column]] = {
    Kind.ID: text.id_characters,
    Kind.EMAIL: text.lower_case,
    Kind.DATE: times.parse_day,
}


def clean_values(
    df: DataFrame, raw_values: Mapping[Field, Column], keep_cents: bool = False
) -> DataFrame:
    """Add or replace one typed, cleaned column per field, parsed from its JSON value.

    Unparseable values become null and never fail the job. Monetary amounts are truncated to whole
    units unless ``keep_cents`` is set.

    Values that share a parser are batched into one array. Each parser then appears in the query
    plan once rather than once per column, making planning and compilation several times faster.
    """
    parsers = _PARSERS | ({Kind.MONEY: json_values.number} if keep_cents else {})
    fields_by_parser = defaultdict(list)
    for field in raw_values:
        fields_by_parser[parsers[field.kind]].append(field)

    raw_cols, parsed_cols, cleaned_cols = {}, {}, {}
    for parser, fields in fields_by_parser.items():
        array_col = f"_{parser.__name__}"
        raw_cols[array_col] = F.array(*(raw_values[field] for field in fields))
        parsed_cols[array_col] = _parse_array(array_col, parser)
        for position, field in enumerate(fields):
            cleaned_cols[field.name] = _finalise_value(array_col, position, field)
    return (
        df.withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumns(cleaned_cols)
        .drop(*parsed_cols)
    )


@cache
def _parse_array(array: str, reader: Callable[[Column], Column]) -> Column:
    return F.transform(array, reader)


@cache
def _finalise_value(readings: str, position: int, field: Field) -> Column:
    value = F.get(readings, position)
    if field.kind in _POSTPROCESSORS:
        value = _POSTPROCESSORS[field.kind](value)
    return (
        text.truncate_text(value, field.cap)
        if field.is_text
        else value.try_cast(field.type)
    )


def clean_columns(df: DataFrame, *fields: Field, keep_cents: bool = False) -> DataFrame:
    """Replace columns of any DataFrame with cleaned values, using the rules for API records.

    Columns may have any Spark type: ``clean_columns(df, Field("tags"), Field("seen",
    Kind.TIME))`` flattens an array of tags and parses ``seen`` from strings or epoch values.
    """
    names = [field.name for field in fields]
    json_col = F.to_json(
        F.struct(*names), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    schema = ", ".join(f"`{name}` string" for name in names)
    parsed_df = df.withColumn(
        "_values", F.from_json(json_values.add_type_markers(json_col), schema)
    )
    raw_values = {field: F.col("_values")[field.name] for field in fields}
    return clean_values(parsed_df, raw_values, keep_cents).select(*df.columns)


def mask_pii_columns(
    df: DataFrame, pii_cols: Collection[str] = PII_COLUMNS, keep: Collection[str] = ()
) -> DataFrame:
    """Mask PII columns and truncate other long strings for safe display.

    Columns in ``keep``, such as join keys, are left unchanged.
    """
    string_cols = [
        f.name for f in df.schema if f.dataType == StringType() and f.name not in keep
    ]
    return df.withColumns(
        {
            name: (text.mask if name in pii_cols else text.abridge)(F.col(name))
            for name in string_cols
        }
    )
