"""Parse loosely typed JSON values as strings, booleans, numbers and timestamps.

The CRM may send the same field as a number, a string or an object. Records are therefore parsed
with an all-string schema, which accepts any type and preserves the key order of objects. On its
own, that would lose two things: whether ``2``, ``true`` or ``[1]`` was quoted, and the original
formatting of floats, since Spark turns ``12500000.50`` into ``1.25000005E7``.

:func:`add_type_markers` preprocesses JSON to preserve both. In this module, a *value* is a string
parsed from that preprocessed JSON. It is an array, object, boolean or number if and only if it
looks like one; otherwise it is text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions import times
from leadlake.functions.binding import let
from leadlake.functions.text import (
    CLEAN_LINE_PATTERN,
    clean_phone,
    clean_text,
    null_if_empty,
    strip,
)

# Accepted boolean literals, in lowercase.
TRUE_LITERALS = ("1", "true", "t", "yes", "y")
FALSE_LITERALS = ("0", "false", "f", "no", "n")

# Prefix for strings that could be mistaken for another JSON type. It is a whitespace character,
# so every parser trims it without special handling.
_STRING_MARKER = "\N{OGHAM SPACE MARK}"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NON_STRING_PATTERN = rf"[\[{{]|(?:true|false|{_NUMBER_PATTERN})\z"
_LENIENT_NUMBER_PATTERN = (
    r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?0*\d{1,3}))?\z"
)
_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'

# Only punctuation can follow a closing quote, so in these patterns this matches an opening quote.
_QUOTE_PATTERN = r'"(?<!\\")'
_AMBIGUOUS_STRING_PATTERN = rf'{_QUOTE_PATTERN}(?=[\[{{{_STRING_MARKER}]|\\u1680|(?:true|false|{_NUMBER_PATTERN})")'
_UNAMBIGUOUS_QUOTE_PATTERN = (
    rf'"(?![-0123456789tf\[{{\\{_STRING_MARKER}])|(?!{_AMBIGUOUS_STRING_PATTERN})"'
)
_NEXT_AMBIGUOUS_STRING_PATTERN = (
    rf'\G(?>[^"]*)(?:(?:{_UNAMBIGUOUS_QUOTE_PATTERN})[^"]*)*+"'
)
_NEXT_FLOAT_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]+|-?(?>\d+)(?![.eE]))*+)({_NUMBER_PATTERN})(?!\s*:)'


def add_type_markers(json: Column | str) -> Column:
    """Prefix ambiguous strings with a marker and quote floats. Invalid JSON stays invalid."""
    marked_json = F.regexp_replace(
        json, _NEXT_AMBIGUOUS_STRING_PATTERN, f"$0{_STRING_MARKER}"
    )
    return F.regexp_replace(marked_json, _NEXT_FLOAT_PATTERN, '$1"$2"')


def _compact_json(container: Column) -> Column:
    """Return the original array or object as compact JSON, with non-ASCII characters unescaped."""
    unquoted_floats = F.regexp_replace(
        container, f'{_QUOTE_PATTERN}({_NUMBER_PATTERN})"', "$1"
    )
    unmarked = F.regexp_replace(unquoted_floats, _QUOTE_PATTERN + _STRING_MARKER, '"')

    # Spark escapes characters above U+FFFF and writes other Unicode escapes in uppercase.
    def normalize_escape(token: Column) -> Column:
        character = F.decode(
            F.unhex(F.replace(token, F.lit("\\u"), F.lit(""))), "UTF-16BE"
        )
        normalized = F.when(F.length(token) == 12, character).otherwise(F.lower(token))
        return F.when(token.startswith("\\u"), normalized).otherwise(token)

    token_pattern = r"[^\\]++|\\uD[89AB]\w\w\\uD[C-F]\w\w|\\u\w{4}|\\."
    return F.array_join(
        F.transform(
            F.regexp_extract_all(unmarked, F.lit(token_pattern), 0), normalize_escape
        ),
        "",
    )


def _to_raw_text(value: Column) -> Column:
    """Return the source text of a value, or null if it is empty."""
    return F.when(is_object(value) | is_array(value), _compact_json(value)).when(
        value != "", value
    )


def from_text(text: Column) -> Column:
    """Convert plain text to a value, adding the string marker if its type is ambiguous."""
    return F.regexp_replace(text, rf"\A(?={_NON_STRING_PATTERN})", _STRING_MARKER)


def is_array(value: Column) -> Column:
    return value.startswith("[")


def is_non_empty_array(value: Column) -> Column:
    """Check whether a value is a non-empty array. Null input returns false, never null."""
    return F.coalesce(value.rlike(r"\A\[[^\]]"), F.lit(False))


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_number(value: Column) -> Column:
    return value.rlike(rf"\A{_NUMBER_PATTERN}\z")


def is_non_empty_text(value: Column) -> Column:
    return ~value.rlike(rf"\A(?:\z|{_NON_STRING_PATTERN})")


def coalesce_empty(value: Column, fallback: Column) -> Column:
    """Replace a missing, null or empty value with ``fallback``. Zero and invalid values are kept."""
    return F.when(value != "", value).otherwise(fallback)


def get_member(value: Column, name: str) -> Column:
    """Return the named member of a JSON object, or null if the value is not an object."""
    return F.when(is_object(value), F.from_json(value, f"`{name}` string")[name])


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.when(is_array(value), F.from_json(value, "array<string>"))


def join_non_empty(*values: Column) -> Column:
    """Concatenate the non-empty values into one space-separated text value."""
    return from_text(F.array_join(F.transform(F.array(*values), _to_raw_text), " "))


def flat_text(value: Column) -> Column:
    """Flatten any value to a single line of cleaned text, or null.

    Booleans become 1 or 0, and objects become compact JSON. Array elements are joined with ``|``.
    Null and empty elements are dropped, but one that is empty only after cleaning keeps its position.
    """
    joined = F.array_join(F.transform(_flatten_array(value), _scalar_to_text), "|", "")
    return F.when(is_array(value), let(joined, null_if_empty)).otherwise(
        _scalar_to_text(value)
    )


def _scalar_to_text(value: Column) -> Column:
    is_clean = value.rlike(rf"\A(?!\{{|(?:true|false)\z){CLEAN_LINE_PATTERN}")
    return F.when(is_clean, value).otherwise(
        F.coalesce(_boolean_to_bit(value), let(_to_raw_text(value), clean_text))
    )


def _boolean_to_bit(value: Column) -> Column:
    return F.when(value == "true", "1").when(value == "false", "0")


def _flatten_array(array: Column) -> Column:
    """Flatten nested arrays of any depth in order, dropping null and empty elements."""

    def unnest(value: Column) -> Column:
        non_empty = F.filter(items(value), lambda item: item != "")
        # An empty nested array still contributes one empty string.
        elements = let(
            non_empty, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(F.lit([""]))
        )
        return F.when(is_array(value), elements).otherwise(F.array(value))

    def update_max_depth(suffix_depth: Column, bracket: Column) -> Column:
        return F.greatest(
            suffix_depth + F.when(bracket == "[", 1).otherwise(-1), F.lit(0)
        )

    # Each pass flattens one level and scans every element, so run only one pass per nesting level.
    brackets = F.regexp_extract_all(
        F.regexp_replace(array, _STRING_PATTERN, ""), F.lit(r"[\[\]]"), 0
    )
    passes = F.array_repeat(
        F.lit(0), F.aggregate(F.reverse(brackets), F.lit(0), update_max_depth)
    )
    initial = F.array(array).cast("array<string>")
    return F.aggregate(
        passes, initial, lambda acc, _: F.flatten(F.transform(acc, unnest))
    )


def phone(value: Column) -> Column:
    return let(_to_raw_text(value), clean_phone)


def flag(value: Column) -> Column:
    """Parse a value as a boolean, or null. Any nonzero number is true, but the string "2" is null."""

    def parse_literal(literal: Column) -> Column:
        return F.when(literal.isin(*FALSE_LITERALS), False).when(
            literal.isin(*TRUE_LITERALS), True
        )

    is_nonzero = value.try_cast("double") != 0
    return F.when(is_number(value), is_nonzero).otherwise(
        let(F.lower(_trim_value(value)), parse_literal)
    )


def number(value: Column) -> Column:
    """Parse a number, numeric string or boolean as a decimal; null otherwise (e.g. "1,500")."""
    numeric_text = F.regexp_extract(_trim_value(value), _LENIENT_NUMBER_PATTERN, 0)
    return F.coalesce(_boolean_to_bit(value), numeric_text).try_cast("decimal(38,18)")


def whole_number(value: Column) -> Column:
    """Parse like :func:`number`, truncating toward zero on the string because a cast would round."""

    def truncate(text: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            F.regexp_extract(text, _LENIENT_NUMBER_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        n_digits = F.length(integer_part) + F.coalesce(
            exponent.try_cast("int"), F.lit(0)
        )
        digits = F.concat(
            sign, F.lit("0"), F.rpad(F.concat(integer_part, fraction), n_digits, "0")
        )
        is_integer = text.rlike(r"\A-?\d++\z")
        return F.when(is_integer, text).when(
            text.rlike(_LENIENT_NUMBER_PATTERN), digits
        )

    return F.coalesce(
        _boolean_to_bit(value), let(_trim_value(value), truncate)
    ).try_cast("long")


def instant(value: Column) -> Column:
    """Parse ISO 8601 text, epoch seconds or epoch milliseconds as a timestamp; null otherwise."""

    def parse_timestamp(text: Column) -> Column:
        is_epoch = text.rlike(r"\A-?\d++\z") | is_number(value)
        epoch_timestamp = let(
            text.try_cast("decimal(38,18)").try_cast("long"), times.from_epoch
        )
        return F.when(is_epoch, epoch_timestamp).otherwise(times.parse_iso_time(text))

    return let(_trim_value(value), parse_timestamp)


def _trim_value(value: Column) -> Column:
    return F.when(value.rlike(r"\A[!-~]*\z"), value).otherwise(strip(value))
