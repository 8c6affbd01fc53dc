"""CRM definitions shared across reports: directions, statuses, tags and buckets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import null_if_empty

UNKNOWN = "(unknown)"

# Appointment statuses that count as attended, and deal statuses that count as closed.
SHOWED_STATUSES = ("showed", "confirmed", "completed")
CLOSED_STATUSES = ("won", "lost", "abandoned")

# Contact columns that search terms are matched against.
SEARCH_COLUMNS = ("full_name", "email", "phone")


def is_any_of(column: str, *values: str) -> Column:
    """Check whether a column is in ``values``, ignoring case since CRM casing is inconsistent."""
    return F.lower(column).isin(*(value.lower() for value in values))


def is_inbound() -> Column:
    return is_any_of("direction", "inbound")


def is_outbound() -> Column:
    return is_any_of("direction", "outbound")


def is_outbound_sms() -> Column:
    return is_outbound() & is_any_of("message_type", "TYPE_SMS")


def is_won() -> Column:
    return is_any_of("opp_status", "won")


def has_showed() -> Column:
    return is_any_of("appointment_status", *SHOWED_STATUSES)


def default_if_empty(column: str, default: str = UNKNOWN) -> Column:
    """Replace null and empty values in a string column with ``default``."""
    return F.coalesce(null_if_empty(F.col(column)), F.lit(default))


def tag_slugs(column: str = "tag_list") -> Column:
    """Split a contact's pipe-delimited tag list into distinct, lowercase, space-trimmed tags."""
    tags = F.col(column)
    is_padded = tags.contains(" |") | tags.contains("| ")
    trimmed = F.when(is_padded, F.regexp_replace(tags, r" *\| *", "|")).otherwise(tags)
    return F.array_distinct(
        F.array_remove(F.split(F.lower(F.trim(trimmed)), r"\|"), "")
    )


@dataclass(frozen=True)
class Buckets:
    """Labelled integer ranges, in display order."""

    up_to: Mapping[str, int]
    beyond: str
    missing: str | None = None

    @property
    def labels(self) -> list[str]:
        return [*self.up_to, self.beyond, *([self.missing] if self.missing else [])]

    def of(self, value: Column) -> Column:
        """Return the label of the first bucket whose upper bound is at least ``value``."""
        label = F.when(value.isNull(), self.missing)
        for name, upper_bound in self.up_to.items():
            label = label.when(value <= upper_bound, name)
        return label.otherwise(self.beyond)

    def order(self, label_column: str) -> Column:
        """Return the 1-based display position of the label in ``label_column``."""
        return F.array_position(F.lit(self.labels), F.col(label_column)).cast("int")


# Buckets for seconds to first response, days since last activity, and texts sent per contact.
RESPONSE_BUCKETS = Buckets(
    {"<1min": 59, "<5min": 299, "<1hr": 3_599, "<1day": 86_399}, ">=1day", "no_reply"
)
DECAY_BUCKETS = Buckets(
    {"Hot": 7, "Warm": 30, "Cooling": 90, "Cold": 180}, "Dormant", "NoActivity"
)
TOUCH_BUCKETS = Buckets(
    {"0_no_msgs": 0, "1_msg": 1, "2_3_msgs": 3, "4_5_msgs": 5, "6_10_msgs": 10},
    "over_10",
)
