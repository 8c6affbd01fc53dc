"""Daily incremental refresh of conversations, deals and messages from the landed API pulls.

The steps are plan, extract, audit, merge, manifests, tags, summaries and views. No table changes
until the audit passes. Manifests are the only checkpoint and are written after the merges, which
are idempotent, so a run that fails at any step can be restarted. Each table is merged once,
regardless of how many pulls are pending. The stored summaries are updated incrementally with new
messages, so the views do not have to re-aggregate all messages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.errors import StepError
from leadlake.jobs import health, load, tags
from leadlake.jobs.increments import (
    CHANGE_TIME_COLUMNS,
    Increment,
    filter_active_records,
    filter_increment_pages,
    write_increments,
)
from leadlake.jobs.screening import ValidatedRows, validate_records
from leadlake.operators import merge
from leadlake.operators.joins import join_skewed
from leadlake.params import REFRESH_TIME, as_utc
from leadlake.session import (
    StagedDataset,
    map_concurrently,
    new_scratch_path,
    stage,
    execute_concurrently,
)
from leadlake.sources import manifests, shards
from leadlake.sources.entities import ARRIVAL_ORDER, CONVERSATIONS, MESSAGES, Entity
from leadlake.sources.exports import ExportFolder
from leadlake.sources.manifests import ENTRY_SCHEMA
from leadlake.sources.pages import get_pending_pull_times, read_pages
from leadlake.summaries import load_warehouse_with_summaries
from leadlake.summaries.keys import KeyIndex
from leadlake.summaries.reach import ReachBitmaps
from leadlake.summaries.threads import ThreadSummaries
from leadlake.warehouse import WarehouseStore

log = logging.getLogger(__name__)

# Maps each refreshed entity to the column holding its latest activity timestamp.
ACTIVITY_TIME_COLUMNS = {**CHANGE_TIME_COLUMNS, MESSAGES: "date_added_utc"}

IncrementPlans = dict[Entity, list[Increment]]


@dataclass
class RefreshResult:
    """A run's planned increments and, per entity, the merge outcome of each affected key."""

    increments: list[Increment]
    outcomes: dict[Entity, StagedDataset] = field(default_factory=dict)

    def table_states(self, store: WarehouseStore) -> DataFrame:
        """Return every row of the three tables with its outcome: kept, replaced or inserted."""

        def get_row_outcomes(entity: Entity, time_column: str) -> DataFrame:
            table = entity.table
            stored_table = store.table(entity.table)
            if entity in self.outcomes:
                df = load.with_outcomes(stored_table, self.outcomes[entity])
            else:
                df = stored_table.read().withColumn("outcome", F.lit(merge.KEPT))
            return df.select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_id"),
                "outcome",
                F.col(time_column).alias("activity_utc"),
                "extracted_at_utc",
            )

        outcome_dfs = (
            get_row_outcomes(entity, time_column)
            for entity, time_column in ACTIVITY_TIME_COLUMNS.items()
        )
        return reduce(DataFrame.unionByName, outcome_dfs)


def daily_refresh(
    pages: DataFrame,
    loaded_manifests: DataFrame,
    store: WarehouseStore,
    run_time: datetime | str | None = None,
    lookback_days: float = manifests.LOOKBACK_DAYS,
    skip_messages: bool = False,
    dry_run: bool = False,
) -> RefreshResult:
    """Apply the unprocessed pulls in ``pages``, oldest first. Each must have fully landed.

    ``loaded_manifests`` holds the manifest entries of the initial warehouse load, which set the
    watermarks for the first refresh. The job writes its own increments and their manifests to
    the warehouse's ``increments`` folder. A dry run stops after planning. Failures are raised as
    a :class:`~leadlake.errors.StepError` that names the failed step.
    """
    spark = store.spark
    exports = ExportFolder(spark, f"{store.path}/increments")
    entities = [
        entity
        for entity in ACTIVITY_TIME_COLUMNS
        if not (skip_messages and entity is MESSAGES)
    ]

    with _wrap_step_errors("plan"):
        watermarks = manifests.get_pull_start_times(
            loaded_manifests, run_time, lookback_days
        )
        last_applied = {
            entity: _get_last_applied_pull(entity, exports) for entity in entities
        }
        if all(last_applied.values()):
            pages = pages.filter(F.col("extracted_at_utc") > min(last_applied.values()))
        pull_times = get_pending_pull_times(pages)
        lookback = timedelta(days=lookback_days)
        plans = {
            entity: _plan_increments(
                entity, pull_times, last_applied[entity], watermarks, lookback, exports
            )
            for entity in entities
        }
        plans = {
            entity: increments for entity, increments in plans.items() if increments
        }
        result = RefreshResult(
            [increment for increments in plans.values() for increment in increments]
        )
        for increment in result.increments:
            log.info("%s takes activity since %s", increment.name, increment.since)
    if dry_run:
        return result

    if plans:
        result.outcomes = _apply_increments(pages, plans, store, exports)
    reach = ReachBitmaps(store)
    summaries = [ThreadSummaries(store), *([reach] if reach.stored.exists() else [])]
    execute_concurrently(
        spark,
        _wrap_step_errors("tags")(tags.TagBridge(store).refresh),
        *(_wrap_step_errors("summaries")(summary.refresh) for summary in summaries),
    )
    with _wrap_step_errors("views"):
        health.check_views(load_warehouse_with_summaries(store, run_time))
    return result


@contextmanager
def _wrap_step_errors(name: str) -> Iterator[None]:
    log.info("refresh step: %s", name)
    try:
        yield
    except Exception as error:
        raise StepError(name, error) from error


def _get_last_applied_pull(entity: Entity, exports: ExportFolder) -> datetime | None:
    """Return the pull time of the entity's latest increment that has a manifest, if any."""
    names = reversed(exports.extract_names(f"{entity.table.entity}_inc_"))
    latest_name = next(filter(exports.is_sealed, names), None)
    return as_utc(exports.notes(latest_name)["pull"]) if latest_name else None


def _plan_increments(
    entity: Entity,
    pull_times: list[datetime],
    last_applied: datetime | None,
    watermarks: dict[str, datetime],
    lookback: timedelta,
    exports: ExportFolder,
) -> list[Increment]:
    """Plan one increment per pull after ``last_applied``, each starting at the previous pull.

    Messages have no update timestamp, so they use a fixed lookback from the pull time instead.
    """
    entity_name = entity.table.entity
    pending = [
        pull for pull in pull_times if last_applied is None or pull > last_applied
    ]
    if entity is MESSAGES or not pending:
        return [Increment(entity, pull, pull - lookback) for pull in pending]
    # Reuse an interrupted run's saved start time, since a fallback watermark moves with run time.
    saved_start = exports.notes(shards.increment_name(entity_name, pending[0])).get(
        "since"
    )
    first_start = last_applied or (
        as_utc(saved_start) if saved_start else watermarks[entity_name]
    )
    start_times = [first_start, *pending[:-1]]
    return [
        Increment(entity, pull, since)
        for pull, since in zip(pending, start_times, strict=True)
    ]


def _apply_increments(
    pages: DataFrame,
    plans: IncrementPlans,
    store: WarehouseStore,
    exports: ExportFolder,
) -> dict[Entity, StagedDataset]:
    spark = store.spark

    def extract_entity(entity: Entity) -> DataFrame:
        validated[entity].set_aside(store)
        df = _select_increment_records(entity, validated, plans[entity])
        write_increments(df, plans[entity], exports)
        return df

    with _wrap_step_errors("extract"):
        # Refresh the message key index concurrently with page cleaning.
        key_index = KeyIndex(store.table(MESSAGES.table))
        index_tasks = (
            [key_index.refresh]
            if MESSAGES in plans and key_index.source.exists()
            else []
        )
        validated, *_ = execute_concurrently(
            spark, lambda: _validate_pulls(pages, plans), *index_tasks
        )
        extracted = dict(
            zip(plans, map_concurrently(spark, extract_entity, plans), strict=True)
        )
    with _wrap_step_errors("audit"):
        pull_times = {
            increment.name: increment.pull
            for increments in plans.values()
            for increment in increments
        }
        manifest_entries = exports.inspect(pull_times, shards.SHARD_SIZE)
    with _wrap_step_errors("merge"):
        outcomes = map_concurrently(
            spark,
            lambda entity: _merge_records(entity, extracted[entity], store),
            plans,
        )
    with _wrap_step_errors("manifests"):
        exports.add_manifests(manifest_entries)
    return dict(zip(plans, outcomes, strict=True))


def _validate_pulls(
    pages: DataFrame, plans: IncrementPlans
) -> dict[Entity, ValidatedRows]:
    """Clean and validate the planned pulls, plus the conversations needed to filter messages."""
    required_plans = dict(plans)
    if MESSAGES in plans:
        required_plans[CONVERSATIONS] = plans.get(CONVERSATIONS, []) + plans[MESSAGES]
    pages = pages.withColumn("asked_for", F.col("conversation_id"))

    def validate_entity(entity: Entity) -> ValidatedRows:
        records = entity.records(
            filter_increment_pages(pages, required_plans[entity]), "asked_for"
        )
        return validate_records(records, entity.table)

    return dict(
        zip(
            required_plans,
            map_concurrently(pages.sparkSession, validate_entity, required_plans),
            strict=True,
        )
    )


def _select_increment_records(
    entity: Entity, validated: dict[Entity, ValidatedRows], increments: list[Increment]
) -> DataFrame:
    """Return the valid records that belong to ``increments``, with their ``increment_name``.

    A message is included if the conversation its page was requested for is active in the same pull.
    """
    records = validated[entity].accepted
    if entity is not MESSAGES:
        return filter_active_records(records, CHANGE_TIME_COLUMNS[entity], increments)

    def build_join_key(id_column: str) -> Column:
        return F.struct(F.col(id_column).alias("id"), "extracted_at_utc").alias(
            "thread"
        )

    active_df = filter_active_records(
        validated[CONVERSATIONS].accepted,
        CHANGE_TIME_COLUMNS[CONVERSATIONS],
        increments,
    )
    active_threads = stage(
        active_df.select(build_join_key("conversation_id"), "increment_name").distinct()
    )
    messages_df = records.select("*", build_join_key("asked_for"))
    joined_df = join_skewed(messages_df, active_threads, "thread", ARRIVAL_ORDER).drop(
        "thread"
    )
    # The result is read several times: stage a shuffle join; a broadcast join is cheap to recompute.
    return joined_df if active_threads.is_small else stage(joined_df).rows


def _merge_records(
    entity: Entity, records: DataFrame, store: WarehouseStore
) -> StagedDataset:
    """Merge all pulls in one pass, keeping the first record per key within each pull.

    The latest pull takes precedence, as if pulls were applied in order. Messages are insert-only.
    """
    stored_table = store.table(entity.table)
    key = entity.table.key
    if entity is MESSAGES:
        inserted = load.append_new_keys(
            KeyIndex(stored_table), records, ["extracted_at_utc", *ARRIVAL_ORDER]
        )
        return inserted.select(key, F.lit(merge.INSERTED).alias("outcome"))
    latest_pull_first = [-F.unix_micros("extracted_at_utc"), *ARRIVAL_ORDER]
    return load.upsert_rows(
        stored_table, merge.first_per_key(records, key, latest_pull_first)
    )


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed pulls and return the outcome of each conversation, deal and message."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    manifest_entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        f"{data_dir}/manifest_entries.parquet"
    )
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    result = daily_refresh(pages, manifest_entries, store, REFRESH_TIME)
    return result.table_states(store)
