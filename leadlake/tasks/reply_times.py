"""Streaming state for computing a conversation's first response with late-arriving data.

The timestamps needed are the first and last inbound, the last outbound, and every outbound up to
and including the first response, since a late inbound message can make any of those the response.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

HOUR_STATE_SCHEMA = "inbound array<bigint>, outbound array<bigint>"
# ``lone`` holds standalone outbound timestamps that are not tracked in any hourly state.
CONVERSATION_STATE_SCHEMA = f"{HOUR_STATE_SCHEMA}, lone array<bigint>"
OUTPUT_SCHEMA = f"conversation_id string, {CONVERSATION_STATE_SCHEMA}"
HOUR_MICROS = 3_600_000_000

_OUTPUT_COLUMNS = pd.Index(["conversation_id", "inbound", "outbound", "lone"])


def drop_settled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop ``(conversation_id, is_inbound, micros)`` rows that cannot affect the result."""
    for batch in batches:
        # Sort outbound first on ties, since a response must be strictly after the inbound message.
        rows = batch.drop_duplicates().sort_values(["micros", "is_inbound"])
        keys = rows[["conversation_id", "is_inbound"]]
        seen_inbound = rows.groupby("conversation_id")["is_inbound"].cumsum() > 0
        is_first = ~keys.assign(is_open=seen_inbound).duplicated()
        yield rows[~seen_inbound | is_first | ~keys.duplicated(keep="last")]


def gather_hours(rows: pa.Table) -> pa.Table:
    """Collect distinct ``inbound`` and ``outbound`` timestamps per conversation and hour."""
    keys = ["conversation_id", "hour"]
    directions = ["inbound", "outbound"]
    hourly = rows.group_by(keys, use_threads=False).aggregate(
        [(col, "distinct") for col in directions]
    )
    return hourly.rename_columns(
        [name.removesuffix("_distinct") for name in hourly.column_names]
    )


def remember_hour(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a conversation's hourly state. Bucketing by hour bounds state size for hot keys."""
    inbound, outbound = _merge_state_times(batches, state, "inbound", "outbound")
    retained, emitted = _prune_outbound_times(inbound, outbound, spacing=1)
    state.update((_first_and_last(inbound), retained))
    yield _build_output_row(key[0], inbound, emitted)


def remember_conversation(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update conversation state, retaining one pre-response outbound timestamp per hour.

    An hourly bucket that receives a late message emits its own first response. Standalone
    (``lone``) timestamps have no hourly state, so all those before the response are retained.
    """
    inbound, outbound, standalone = _merge_state_times(
        batches, state, "inbound", "outbound", "lone"
    )
    retained, emitted = _prune_outbound_times(inbound, outbound, spacing=HOUR_MICROS)
    retained_standalone, emitted_standalone = _prune_outbound_times(
        inbound, standalone, spacing=1
    )
    state.update((_first_and_last(inbound), retained, retained_standalone))
    yield _build_output_row(key[0], inbound, emitted + emitted_standalone)


def _merge_state_times(
    batches: Iterable[pd.DataFrame], state: GroupState, *columns: str
) -> list[list[int]]:
    """Merge stored and incoming timestamps into a sorted, deduplicated list per state column."""
    merged = (
        [set(times) for times in state.get]
        if state.exists
        else [set() for _ in columns]
    )
    for batch in batches:
        for times, column in zip(merged, columns, strict=True):
            times.update(map(int, chain.from_iterable(batch[column])))
    return [sorted(times) for times in merged]


def _prune_outbound_times(
    inbound: list[int], outbound: list[int], spacing: int
) -> tuple[list[int], list[int]]:
    """Return the outbound timestamps to retain and those to emit (first, last, first response)."""
    response_index = bisect_right(outbound, inbound[0]) if inbound else len(outbound)
    first_per_bucket = {
        time // spacing: time for time in reversed(outbound[:response_index])
    }
    emitted = _first_and_last(outbound) + outbound[response_index : response_index + 1]
    return sorted({*first_per_bucket.values(), *emitted}), emitted


def _first_and_last(times: list[int]) -> list[int]:
    return sorted({*times[:1], *times[-1:]})


def _build_output_row(
    conversation_id: str, inbound: list[int], outbound: list[int]
) -> pd.DataFrame:
    row = (conversation_id, _first_and_last(inbound), outbound, [])
    return pd.DataFrame([row], columns=_OUTPUT_COLUMNS, dtype=object)
