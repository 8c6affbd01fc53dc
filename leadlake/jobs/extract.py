"""Extract landed API pages into cleaned, audited CSV shards with a manifest.

Each job returns the records it wrote, along with their source page and position.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import model
from leadlake.errors import JobError
from leadlake.functions import text, times
from leadlake.jobs import export
from leadlake.operators.merge import last_per_key
from leadlake.operators.selection import filter_recent_appointments
from leadlake.params import REPORT_TIME, validate_positive
from leadlake.session import map_concurrently, new_scratch_path, stage
from leadlake.sources import entities, shards
from leadlake.sources.entities import ARRIVAL_ORDER, Entity, sort_by_arrival
from leadlake.sources.exports import ExportFolder
from leadlake.sources.files import Folder
from leadlake.sources.pages import latest_pull, read_pages
from leadlake.warehouse import Warehouse

log = logging.getLogger(__name__)

PAGES_PER_BATCH = 5_000_000
MAX_LOGGED_IDS = 20


def extract_entity(
    pages: DataFrame,
    entity: Entity,
    exports: ExportFolder,
    shard_size: int = shards.SHARD_SIZE,
    fresh: bool = False,
    extend: bool = False,
    pages_per_step: int = PAGES_PER_BATCH,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write the full extract of one entity; ``choose`` optionally filters the cleaned records.

    Pages are processed in batches, in arrival order. Each batch commits its shards together with
    a checkpoint of its last page, so an interrupted run resumes from there. A completed extract is
    left unchanged, unless ``extend`` appends newly landed pages or ``fresh`` forces a full rerun.
    """
    name = entity.table.entity
    metadata = exports.notes(name)
    checkpoint = metadata if "last_page_id" in metadata and not fresh else {}
    is_complete = bool(checkpoint) and exports.is_sealed(name)
    pending_df = pages.filter(F.col("entity") == entity.name)
    if is_complete and not extend:
        pending_df = pending_df.limit(0)

    written_dfs = []
    for batch_df, next_checkpoint in _steps(
        pending_df, checkpoint, validate_positive(pages_per_step, "pages_per_step")
    ):
        records_df = stage(choose(entity.records(batch_df))).rows
        exports.write(
            sort_by_arrival(records_df),
            entity.table,
            name,
            shard_size,
            bool(checkpoint),
            **next_checkpoint,
        )
        written_dfs.append(records_df)
        checkpoint, is_complete = next_checkpoint, False

    if checkpoint and not is_complete:
        exports.seal({name: times.instant_of(checkpoint["latest_pull"])}, shard_size)
    log.info("%s: %d steps written", name, len(written_dfs))
    return reduce(
        DataFrame.unionByName, written_dfs or [entity.records(pages.limit(0))]
    )


def _steps(
    pages: DataFrame, checkpoint: Mapping[str, int], pages_per_step: int
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Split the pages after ``checkpoint`` into batches; yield each with its updated checkpoint."""
    page_id = F.col("page_id")
    if checkpoint:
        pages = pages.filter(page_id > checkpoint["last_page_id"])
    page_count, max_page_id, latest_pull_micros = pages.agg(
        F.count("*"), F.max(page_id), F.unix_micros(F.max("extracted_at_utc"))
    ).first()
    if not page_count:
        return
    upper_bounds = {max_page_id}
    if (batch_count := math.ceil(page_count / pages_per_step)) > 1:
        quantiles = [i / batch_count for i in range(1, batch_count)]
        upper_bounds.update(
            pages.agg(F.percentile_approx(page_id, quantiles)).first()[0]
        )
    for upper_bound in sorted(upper_bounds):
        yield pages.filter(page_id <= upper_bound), {
            "last_page_id": upper_bound,
            "latest_pull": latest_pull_micros,
        }
        pages = pages.filter(page_id > upper_bound)


def extract_appointments(
    pages: DataFrame,
    exports: ExportFolder,
    days: int = 90,
    calendar_ids: Collection[str] | None = None,
    **options,
) -> DataFrame:
    """Extract appointments starting in the ``days`` before their pull, optionally by calendar ID.

    ``options`` are passed to :func:`extract_entity`.
    """

    def filter_appointments(df: DataFrame) -> DataFrame:
        return filter_recent_appointments(df, days, calendar_ids)

    return extract_entity(
        pages, entities.APPOINTMENTS, exports, choose=filter_appointments, **options
    )


def refresh_export_folder(
    pages: DataFrame,
    entity: Entity,
    exports: ExportFolder,
    shard_size: int = shards.SHARD_SIZE,
) -> None:
    """Re-extract an entity for an external loader that reads every CSV file in the folder.

    The new shards and manifest are written directly to the export folder, superseding the previous
    full extract, manifest and checkpoint. Incremental extracts and other entities are unaffected.
    """
    records_df = entity.records(pages)
    if entity.table is model.APPOINTMENTS:
        records_df = filter_recent_appointments(records_df)
    sorted_df = sort_by_arrival(stage(records_df).rows)
    pull_time = latest_pull(pages, entity.name)
    exports.replace_in_place(sorted_df, entity.table, pull_time, shard_size)


def extract_dimension(
    pages: DataFrame, entity: Entity, exports: ExportFolder
) -> DataFrame:
    """Overwrite the single export file of a small dimension, such as users or custom fields."""
    records_df = stage(entity.records(pages)).rows
    _replace_files(exports, {entity.table: sort_by_arrival(records_df)}, pages, entity)
    return records_df


def extract_boards_and_stages(pages: DataFrame, exports: ExportFolder) -> DataFrame:
    """Overwrite the boards and stages files. Returns one row per stage, with its board."""
    boards_df = stage(entities.BOARDS.records(pages, "stages")).rows
    exploded_df = stage(entities.explode_board_stages(boards_df)).rows
    stages_df = entities.with_lineage(
        exploded_df.filter(F.isnotnull("stage_no")), model.STAGES
    )
    dfs_by_table = {
        model.BOARDS: sort_by_arrival(boards_df),
        model.STAGES: stages_df.orderBy(*ARRIVAL_ORDER, "stage_no"),
    }
    _replace_files(exports, dfs_by_table, pages, entities.BOARDS)
    data_cols = exploded_df.drop(
        *ARRIVAL_ORDER, "stage_no", *(field.name for field in model.LINEAGE_FIELDS)
    ).columns
    return exploded_df.select(
        *ARRIVAL_ORDER, "stage_no", *data_cols, "extracted_at_utc"
    )


def _replace_files(
    exports: ExportFolder,
    dfs_by_table: Mapping[model.Table, DataFrame],
    pages: DataFrame,
    source: Entity,
) -> None:
    """Write and finalize one file per table. If no pages have landed, existing files are kept."""
    pull_time = latest_pull(pages, source.name)
    if not pull_time:
        log.warning("no %s pages have landed; nothing is written", source.name)
        return
    map_concurrently(
        exports.spark,
        lambda table: exports.write(dfs_by_table[table], table, shard_size=None),
        dfs_by_table,
    )
    exports.seal({table.entity: pull_time for table in dfs_by_table}, shard_size=None)


def resolve_referenced_users(
    warehouse: Warehouse, pages: DataFrame, exports: ExportFolder
) -> DataFrame:
    """Export the users who own a contact or deal, and report owners missing from the CRM.

    Returns one row per owner. Some unmatched owners are expected because staff leave. If none
    match, the pull itself is faulty, so the job fails instead of writing an empty file.
    """
    contact_counts_df, deal_counts_df = (
        df.groupBy("assigned_to_user_id").agg(F.count("*").alias(name))
        for name, df in [
            ("contacts", warehouse.contacts),
            ("deals", warehouse.opportunities),
        ]
    )
    owners_df = (
        contact_counts_df.unionByName(deal_counts_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy(text.strip(F.col("assigned_to_user_id")).alias("user_id"))
        .agg(F.sum("contacts").alias("contacts"), F.sum("deals").alias("opportunities"))
        .filter(F.col("user_id") != "")
    )
    users_df = last_per_key(entities.USERS.records(pages), "user_id", ARRIVAL_ORDER)
    joined_df = owners_df.join(users_df, "user_id", "left").withColumn(
        "found", F.isnotnull("page_id")
    )
    staged = stage(joined_df)
    resolved_df = staged.rows
    (unmatched_count,) = staged.measure(F.count_if(~F.col("found")))
    if unmatched_count:
        sample_rows = (
            resolved_df.filter(~F.col("found")).orderBy("user_id").take(MAX_LOGGED_IDS)
        )
        log.warning(
            "%d owners not found, such as %s",
            unmatched_count,
            [row.user_id for row in sample_rows],
        )
        if unmatched_count == staged.count:
            raise JobError(
                f"none of the {unmatched_count} owners is among the landed users"
            )
    matched_df = resolved_df.filter(F.col("found")).orderBy("user_id")
    _replace_files(exports, {model.USERS: matched_df}, pages, entities.USERS)
    return resolved_df.select(
        *owners_df.columns, "found", "full_name", "email", "is_active"
    )


def run_extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed contacts to CSV shards with checkpointing; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_entity(pages, entities.CONTACTS, exports)


def run_extract_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed conversations to CSV shards with checkpointing; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_entity(pages, entities.CONVERSATIONS, exports)


def run_extract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract messages in either page schema to CSV shards with checkpointing; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_entity(pages, entities.MESSAGES, exports)


def run_extract_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed deals to CSV shards with checkpointing; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_entity(pages, entities.OPPORTUNITIES, exports)


def run_extract_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last 90 days of appointments to CSV shards with checkpointing; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_appointments(pages, exports)


def run_extract_boards_and_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract boards and stages to one file each; return the stages with their boards."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_boards_and_stages(pages, exports)


def run_extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed users to a single file; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_dimension(pages, entities.USERS, exports)


def run_extract_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed custom-field definitions to a single file; return the records."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return extract_dimension(pages, entities.CUSTOM_FIELDS, exports)


def run_refresh_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the conversations in a copy of the export folder; return its row counts per key."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    files_df = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    Folder(spark, exports.path).create_from(files_df)
    refresh_export_folder(pages, entities.CONVERSATIONS, exports)
    row_id = F.nullif("row_id", F.lit(""))
    return (
        export.exported_lines(exports.files())
        .groupBy(F.col("entity").alias("extract_name"), row_id.alias("row_id"))
        .agg(F.count("*").alias("copies"))
    )


def run_resolve_referenced_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users who own contacts or deals; return every owner, matched or not."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    return resolve_referenced_users(warehouse, pages, exports)
