"""Keyset pagination, time range filters and optional column filters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.crm import is_any_of
from leadlake.functions.times import DAY
from leadlake.operators.ranking import top_k
from leadlake.params import as_utc, validate_positive

FilterValue = str | Collection[str] | None


def paginate_by_keyset(
    rows: DataFrame,
    time_col: str,
    key: str,
    cursor: tuple[datetime | str, str] | None = None,
    max_rows: int = 1_000,
    page_size: int = 100,
) -> DataFrame:
    """Return the next timestamped rows after ``cursor``, with ``row_no`` and ``page_no``.

    The cursor is a (timestamp, key) pair, so rows that share a timestamp are neither skipped nor
    repeated when the last row of one batch becomes the cursor for the next.
    """
    rows = rows.filter(F.isnotnull(time_col))
    if cursor:
        last_time, last_key = as_utc(cursor[0]), cursor[1]
        # The first predicate is logically redundant but enables Parquet data skipping.
        rows = rows.filter(F.col(time_col) >= last_time).filter(
            (F.col(time_col) > last_time) | (F.col(key) > last_key)
        )
    page_no = F.ceil(F.col("row_no") / validate_positive(page_size, "page_size")).cast(
        "int"
    )
    ranked_df = top_k(rows, [time_col, key], max_rows, "row_no")
    return ranked_df.select("row_no", page_no.alias("page_no"), *rows.columns)


def changed_since(rows: DataFrame, time_col: str, since: datetime | str) -> DataFrame:
    """Return rows where ``time_col`` is at or after ``since``, excluding null timestamps."""
    return rows.filter(F.col(time_col) >= as_utc(since))


def filter_time_range(
    rows: DataFrame,
    time_col: str,
    since: datetime | str | None,
    until: datetime | str | None,
) -> DataFrame:
    """Return timestamped rows from ``since`` to ``until``, inclusive. ``None`` means unbounded."""
    rows = (
        changed_since(rows, time_col, since)
        if since
        else rows.filter(F.isnotnull(time_col))
    )
    return rows.filter(F.col(time_col) <= as_utc(until)) if until else rows


def filter_recent_appointments(
    appointments_df: DataFrame,
    days: int = 90,
    calendar_ids: Collection[str] | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Return appointments with a calendar ID that start in the ``days`` days up to ``until``.

    Both bounds are inclusive. ``until`` defaults to each row's extraction timestamp.
    """
    end = F.col("extracted_at_utc") if until is None else F.lit(as_utc(until))
    start = F.timestamp_micros(F.unix_micros(end) - days * DAY * 1_000_000)
    in_window = F.isnotnull("calendar_id") & F.col("start_time_utc").between(start, end)
    return matching(appointments_df.filter(in_window), calendar_id=calendar_ids)


def matching(rows: DataFrame, **filters: FilterValue) -> DataFrame:
    """Return rows that match every filter that is not ``None``. Null values never match.

    Each filter maps a column to one or more values. IDs must match exactly, whereas statuses,
    types and names are case-insensitive.
    """
    for column, filter_value in filters.items():
        if filter_value is not None:
            values = (
                [filter_value] if isinstance(filter_value, str) else list(filter_value)
            )
            is_id_col = column.endswith("_id")
            rows = rows.filter(
                F.col(column).isin(values) if is_id_col else is_any_of(column, *values)
            )
    return rows
