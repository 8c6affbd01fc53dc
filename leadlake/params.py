"""Fixed run timestamps and parameter validation for reports and jobs."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import UTC, date, datetime

# Fixed run timestamps make the predefined queries reproducible. The CLI defaults to the
# current time.
REPORT_TIME = datetime(2024, 1, 31, 6, 30, tzinfo=UTC)
UPSERT_RUN_TIME = datetime(2024, 1, 31, 10, 0, tzinfo=UTC)
REFRESH_TIME = datetime(2024, 2, 1, 6, 30, tzinfo=UTC)
MAINTENANCE_TIME = datetime(2024, 2, 3, 6, 30, tzinfo=UTC)


def clamp(limit: int, max_limit: int) -> int:
    """Clamp a row limit to between 1 and ``max_limit``."""
    return max(1, min(limit, max_limit))


def validate_choice(value: str, choices: Collection[str], param_name: str) -> str:
    """Return ``value`` if it is in ``choices``; otherwise raise ``ValueError`` listing them."""
    if value not in choices:
        raise ValueError(
            f"{param_name} must be one of {', '.join(choices)}; got {value!r}"
        )
    return value


def validate_positive(value: int, param_name: str) -> int:
    """Return ``value`` if it is at least 1; otherwise raise ``ValueError``."""
    if value < 1:
        raise ValueError(f"{param_name} must be at least 1; got {value}")
    return value


def parse_date(value: date | str) -> date:
    """Parse a calendar date from a ``date`` or a YYYY-MM-DD string."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"a day must be written YYYY-MM-DD; got {value!r}")
    return date.fromisoformat(text)


def as_utc(moment: datetime | str | None = None) -> datetime:
    """Convert a timestamp to UTC. Naive values are treated as UTC; defaults to the current time."""
    if moment is None:
        return datetime.now(UTC)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.strip())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)
