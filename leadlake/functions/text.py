"""Sanitize and validate text for CSV files and bulk loaders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.binding import let

# Placeholder strings that source systems use for null.
NULL_LITERALS = ("none", "null", "nan", "undefined")

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Control characters other than tab, LF and CR.
_CONTROL_CHAR_PATTERN = r"[\x00-\x1F&&[^\t\n\r]]"
_NULL_LITERAL_PATTERN = rf"(?i:{'|'.join(NULL_LITERALS)})\z"

# Visible non-ASCII characters that NFC normalization leaves unchanged: Latin, Greek and Cyrillic
# letters, punctuation, symbols, common CJK ideographs and emoji.
NFC_STABLE_CHAR_PATTERN = (
    r"[\u00A1-\u02FF\u0391-\u0481\u2010-\u2027\u20A0-\u20BF\u2600-\u27BF\u4E00-\u9FFF\uFE0F"
    r"\x{1F300}-\x{1FAFF}]"
)

# Fast path: most values are single-spaced words of ASCII or these characters and need no cleaning.
_WORD_PATTERN = rf"(?:[!-~]+|{NFC_STABLE_CHAR_PATTERN})++"
CLEAN_LINE_PATTERN = (
    rf"(?!{_NULL_LITERAL_PATTERN}){_WORD_PATTERN}(?: {_WORD_PATTERN})*+\z"
)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. The input must not be null.

    Spark has no built-in function for this, but it bundles ICU for collations, and calling ICU
    keeps the data inside the JVM.
    """
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )


def clean_text(text: Column, collapse_spaces: bool = True) -> Column:
    """Return one trimmed, NFC-normalized line, or null if it is empty or a null placeholder."""
    printable = F.regexp_replace(text, _CONTROL_CHAR_PATTERN, "")
    line = normalize_nfc(F.regexp_replace(printable, r"[\t\n\r]+", " "))
    if collapse_spaces:
        line = F.regexp_replace(line, WHITESPACE_PATTERN + "{2,}", " ")
    cleaned = let(
        strip(line),
        lambda trimmed: F.when(
            trimmed.rlike(rf"\A(?!{_NULL_LITERAL_PATTERN}|\z)"), trimmed
        ),
    )
    return F.when(text.rlike(rf"\A{CLEAN_LINE_PATTERN}"), text).when(
        text != "", cleaned
    )


def truncate_text(text: Column, max_length: int | None) -> Column:
    """Truncate cleaned text to ``max_length`` code points and trim any trailing whitespace."""
    if max_length is None:
        return text
    return F.when(
        F.length(text) > max_length, strip(F.substring(text, 1, max_length))
    ).otherwise(text)


def id_characters(text: Column) -> Column:
    """Keep only letters, numbers, hyphens and underscores, returning null if none remain."""
    sanitized = normalize_nfc(F.regexp_replace(text, r"[^\p{L}\p{N}_-]+", ""))
    return F.when(text.rlike(r"\A(?:\w+|-)++\z"), text).when(
        text != "", null_if_empty(sanitized)
    )


def lower_case(text: Column) -> Column:
    """Lowercase cleaned text and reapply NFC, as some accents compose only with lowercase letters."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(~is_ascii, normalize_nfc(F.lower(text))).otherwise(F.lower(text))


def clean_id(text: Column) -> Column:
    return let(clean_text(text), id_characters)


def clean_email(text: Column) -> Column:
    """Clean and lowercase an email without validating it; a malformed address is still useful."""
    return let(clean_text(text), lower_case)


def clean_phone(text: Column) -> Column:
    """Normalize a phone number to its digits and any leading plus; null if it has no digits."""
    digits = null_if_empty(F.regexp_replace(text, r"\P{Nd}+", ""))
    normalized = F.concat(
        F.regexp_extract(text, rf"\A{WHITESPACE_PATTERN}*+(\+?)", 1), digits
    )
    return F.when(text.rlike(r"\A\+?\d+\z"), text).otherwise(normalized)


# Maps each issue that makes a cell unsafe to load to the predicate that detects it.
ISSUE_CHECKS: dict[str, Callable[[Column], Column]] = {
    "newline": lambda cell: cell.rlike(r"[\r\n]"),
    "tab": lambda cell: cell.contains("\t"),
    "control": lambda cell: cell.rlike(_CONTROL_CHAR_PATTERN),
    "untrimmed": lambda cell: cell.rlike(
        rf"\A{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}\z"
    ),
    "not_nfc": lambda cell: F.when(cell.isNotNull(), normalize_nfc(cell) != cell),
}


def issue_names(cell: Column) -> Column:
    """Return an array with the names of the issues found in a cell."""
    return F.array_compact(
        F.array(*(F.when(check(cell), name) for name, check in ISSUE_CHECKS.items()))
    )


def may_have_issues(cell: Column) -> Column:
    """Cheaply prefilter cells for issues, with no false negatives and few false positives."""
    return (cell != "") & ~cell.rlike(rf"\A{CLEAN_LINE_PATTERN}")


def mask(text: Column, visible: int = 4, most_stars: int = 12) -> Column:
    """Mask PII after the first ``visible`` characters, using at most ``most_stars`` asterisks."""
    mask_length = F.least(F.length(text) - visible, F.lit(most_stars))
    return F.concat(F.substring(text, 1, visible), F.repeat(F.lit("*"), mask_length))


def abridge(text: Column, width: int = 80) -> Column:
    """Truncate long text for display and append an ellipsis."""
    truncated = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(text)
