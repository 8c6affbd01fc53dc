"""Per-conversation message aggregates, updated incrementally from new messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake import model
from leadlake.functions import times
from leadlake.functions.crm import is_inbound, is_outbound, is_outbound_sms
from leadlake.operators.joins import join_skewed
from leadlake.session import StagedDataset, create_local_df, stage
from leadlake.sources.partitioned import PartitionedTable
from leadlake.summaries.base import Summary
from leadlake.warehouse import Warehouse, WarehouseStore

KEY = "conversation_id"
ANSWER = "first_outbound_after_utc"
SCHEMA = (
    f"{KEY} string, messages bigint, inbound bigint, outbound bigint, texts bigint, "
    f"first_inbound_utc timestamp, {ANSWER} timestamp, last_outbound_utc timestamp, "
    "last_message_utc timestamp"
)


class ThreadSummaries(Summary):
    """Message counts, first response and latest activity timestamps for each conversation.

    The table is partitioned by last message time to avoid rewriting inactive conversations.
    """

    def __init__(self, store: WarehouseStore):
        path = f"{store.path}/summaries/threads"
        stored = PartitionedTable(store.spark, path, SCHEMA, KEY, "last_message_utc")
        super().__init__(store.table(model.MESSAGES), stored)

    def activity(self, warehouse: Warehouse) -> DataFrame:
        """Return the summaries with the trailing 7-day outbound count that the views need.

        That count is time-dependent, so it is computed from recent messages at query time, and
        only for reports that use it.
        """
        recent_outbound = warehouse.recent(model.MESSAGES, 7).filter(is_outbound())
        recent_counts = recent_outbound.groupBy(KEY).agg(
            F.count("*").alias("outbound_last7")
        )
        return (
            self.stored.read()
            .join(recent_counts, KEY, "left")
            .fillna(0, "outbound_last7")
        )

    def _rebuild(self, source: PartitionedTable, covers: int) -> None:
        empty_df = create_local_df(source.spark, [], SCHEMA)
        messages = source.read()
        totals = stage(_totals(messages, empty_df))
        summaries = _with_first_responses(totals, _outbound_times(messages))
        grid = self.stored.grid_for(totals.rows, totals.count)
        self.stored.replace(summaries, grid, covers=covers)

    def _fold(self, added: DataFrame, source: PartitionedTable, covers: int) -> None:
        affected_keys = stage(added.select(KEY).distinct())
        existing = stage(self.stored.join(affected_keys, "left_semi")).rows
        totals = stage(_totals(added, existing))
        candidates = _outbound_times(added).union(
            existing.select(KEY, ANSWER, F.lit(None))
        )

        # Reread stored messages only if a late first inbound message predates a stored outbound one.
        previous_times = existing.select(KEY, "first_inbound_utc", "last_outbound_utc")
        to_recompute = stage(
            totals.rows.select(KEY, F.col("first_inbound_utc").alias("opened_utc"))
            .join(previous_times, KEY)
            .filter(~F.equal_null("opened_utc", "first_inbound_utc"))
            .filter(F.col("last_outbound_utc") > F.col("opened_utc"))
        )
        bounds = [F.min("opened_utc"), F.max("last_outbound_utc")]
        time_range = to_recompute.measure(*map(F.unix_micros, bounds))
        if to_recompute.count:
            outbound = _outbound_times(
                source.window(*map(times.instant_of, time_range))
            )
            matched = join_skewed(
                outbound, to_recompute.select(KEY), KEY, ["message_id"], "left_semi"
            )
            candidates = candidates.union(matched)
        self.stored.upsert(
            _with_first_responses(totals, candidates), KEY, covers=covers
        )


def _totals(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge messages into the ``existing`` sum, min and max measures as partial aggregates."""
    sent_at = F.col("date_added_utc")
    count_filters = {
        "messages": F.lit(True),
        "inbound": is_inbound(),
        "outbound": is_outbound(),
        "texts": is_outbound_sms(),
    }
    time_aggs = {
        "first_inbound_utc": (F.min, F.when(is_inbound(), sent_at)),
        "last_outbound_utc": (F.max, F.when(is_outbound(), sent_at)),
        "last_message_utc": (F.max, sent_at),
    }
    partial_aggs = messages.select(
        KEY,
        *(
            F.when(cond, 1).otherwise(0).alias(name)
            for name, cond in count_filters.items()
        ),
        *(time.alias(name) for name, (_, time) in time_aggs.items()),
    )
    return (
        partial_aggs.unionByName(existing.drop(ANSWER))
        .groupBy(KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_filters),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in time_aggs.items()),
        )
    )


def _outbound_times(messages: DataFrame) -> DataFrame:
    return messages.filter(is_outbound()).select(KEY, "date_added_utc", "message_id")


def _with_first_responses(totals: StagedDataset, candidates: DataFrame) -> DataFrame:
    """Add the earliest outbound time in ``candidates`` after each first inbound message."""
    first_inbound = StagedDataset(
        totals.rows.select(KEY, "first_inbound_utc").dropna(), totals.count
    )
    first_responses = (
        join_skewed(candidates, first_inbound, KEY, ["message_id"])
        .filter(F.col("date_added_utc") > F.col("first_inbound_utc"))
        .groupBy(KEY)
        .agg(F.min("date_added_utc").alias(ANSWER))
    )
    return totals.rows.join(totals.for_join(first_responses), KEY, "left")
