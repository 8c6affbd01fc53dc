"""Warehouse maintenance: compact tables and refresh summaries to keep reads fast as data grows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.jobs.load import append_new_messages
from leadlake.model import Table
from leadlake.params import MAINTENANCE_TIME
from leadlake.session import map_concurrently, new_scratch_path, execute_concurrently
from leadlake.sources import shards
from leadlake.streaming.ingest import INCREMENT_NAME_FIELD, IncrementUpserter
from leadlake.summaries.base import Summary
from leadlake.summaries.reach import ReachBitmaps
from leadlake.summaries.threads import ThreadSummaries
from leadlake.warehouse import WarehouseStore

MAX_DAYS_PER_PERIOD = 7

Kept = TypeVar("Kept", bound=Summary)


def compact_warehouse(
    store: WarehouseStore,
    tables: Sequence[Table] = (model.MESSAGES, model.OPPORTUNITIES),
    max_days: int = MAX_DAYS_PER_PERIOD,
    min_change_ratio: float = 0,
) -> None:
    """Compact each table's appends and merges into the affected partitions. Data is unchanged.

    The first run rewrites all plain Parquet data into time partitions of at most ``max_days``.
    Later runs skip partitions whose ratio of changes to rows is below ``min_change_ratio``.
    """
    # Open tables with INCREMENT_NAME_FIELD to preserve the column added by streaming upserts.
    stored_tables = [store.table(table, INCREMENT_NAME_FIELD) for table in tables]
    map_concurrently(
        store.spark,
        lambda table: table.compact(max_days, min_change_ratio),
        stored_tables,
    )


def _read_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(model.FEED_SCHEMA).parquet(
        f"{data_dir}/message_feed.parquet"
    )


def _refresh_summary_from_feed(
    spark: SparkSession,
    data_dir: str,
    summary_factory: Callable[[WarehouseStore], Kept],
) -> Kept:
    """Build a summary from the stored messages, append the feed, then refresh the summary."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    summary = summary_factory(store)
    summary.refresh()
    append_new_messages(_read_message_feed(spark, data_dir), store)
    summary.refresh()
    return summary


def run_compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, update and compact messages and deals; return the last 7 days and sample ID lookups."""
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    increments = shards.filter_increments(files, model.OPPORTUNITIES)
    compact_warehouse(store)
    execute_concurrently(
        spark,
        lambda: append_new_messages(_read_message_feed(spark, data_dir), store),
        lambda: IncrementUpserter(store, model.OPPORTUNITIES).apply(increments),
    )
    compact_warehouse(store)

    def build_lookups(
        table: Table, status_column: str, time_label: str, id_label: str, *ids: str
    ) -> list[DataFrame]:
        snapshot = store.table(table).pinned()
        last_week_df = snapshot.window(MAINTENANCE_TIME - timedelta(days=7))
        results = [(time_label, last_week_df), (id_label, snapshot.look_up(ids))]
        columns = [
            F.col(table.key).alias("row_id"),
            "contact_id",
            F.col(status_column).alias("row_status"),
        ]
        columns += ["date_added_utc", "extracted_at_utc"]
        row_count = F.lit(snapshot.count()).cast("long").alias("table_rows")
        return [
            df.select(F.lit(label).alias("lookup"), *columns, row_count)
            for label, df in results
        ]

    conversation_ids = ("sEjODgV5Pt9", "qCVyoBGog61")
    contact_id = "fCXYOvERoQ7"
    lookups = build_lookups(
        model.MESSAGES,
        "message_status",
        "messages_7d",
        "conversation_messages",
        *conversation_ids,
    )
    lookups += build_lookups(
        model.OPPORTUNITIES, "opp_status", "deals_7d", "contact_deals", contact_id
    )
    return reduce(DataFrame.unionByName, lookups)


def run_refresh_thread_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the conversation summaries with the feed's new messages and return all rows."""
    return _refresh_summary_from_feed(spark, data_dir, ThreadSummaries).stored.read()


def run_refresh_message_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bitmaps with the feed's new messages and return reach by day, week and month."""
    return _refresh_summary_from_feed(spark, data_dir, ReachBitmaps).reach()


def run_recent_message_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap for the last 30 days, including the feed, using only stored bitmaps."""
    today = MAINTENANCE_TIME.date()
    return _refresh_summary_from_feed(spark, data_dir, ReachBitmaps).heatmap(
        today - timedelta(29), today
    )
