"""Load extracts, increments and feeds into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake import model
from leadlake.errors import JobError
from leadlake.functions.rates import total
from leadlake.functions.text import null_if_empty
from leadlake.jobs.screening import ValidatedRows, validate_records, validate_shards
from leadlake.model import Table
from leadlake.operators import audit, merge
from leadlake.operators.joins import join_skewed
from leadlake.operators.selection import changed_since, filter_recent_appointments
from leadlake.params import REFRESH_TIME, REPORT_TIME, UPSERT_RUN_TIME
from leadlake.plans import views
from leadlake.plans.adhoc import register_views
from leadlake.session import (
    StagedDataset,
    map_concurrently,
    create_local_df,
    new_scratch_path,
    stage,
)
from leadlake.sources import entities, shards
from leadlake.sources.pages import read_pages
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.shards import FILE_ORDER
from leadlake.sources.tables import StoredTable
from leadlake.summaries.keys import KeyIndex
from leadlake.warehouse import Warehouse, WarehouseStore

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "entity string, files bigint, rows_read bigint, rejected bigint, duplicates bigint, "
    "loaded bigint, null_cells bigint"
)

# Columns whose changes are tracked in the deal history.
TRACKED_STRING_COLUMNS = ("board_id", "stage_id", "assigned_to_user_id", "opp_status")
TRACKED_COLUMNS = (*TRACKED_STRING_COLUMNS, "monetary_value")


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one entity, where ``rows_read = rejected + duplicates + loaded``."""

    entity: str
    files: int
    rows_read: int
    rejected: int
    duplicates: int
    loaded: int
    null_cells: int


def load_table(
    files: DataFrame, table: Table, store: WarehouseStore, truncate: bool = False
) -> tuple[LoadReport, DataFrame]:
    """Load a table's full extract, deduplicating to the first row per key in file order.

    With ``truncate`` the extract overwrites the table. Otherwise existing keys count as duplicates,
    so the load is idempotent. Returns the load report and the source file and row number of each
    key's first occurrence.
    """
    files = shards.filter_by_extract(files, table.entity)
    file_count = shards.filter_first_splits(files).count()
    return load_validated(validate_shards(files, table), file_count, store, truncate)


def load_validated(
    validated: ValidatedRows, file_count: int, store: WarehouseStore, truncate: bool
) -> tuple[LoadReport, DataFrame]:
    """Load rows that have already been validated. See :func:`load_table`."""
    validated.set_aside(store)
    table = validated.table
    target = store.table(validated.table)
    deduped = merge.first_per_key(validated.accepted, table.key, FILE_ORDER)
    existing_count = 0 if truncate else target.count()
    if existing_count:
        batch = stage(deduped)
        existing_keys = target.join(batch.select(table.key), "left_semi").select(
            table.key
        )
        deduped = stage(
            batch.rows.join(batch.for_join(existing_keys), table.key, "left_anti")
        ).rows
    # Counting needs only the keys. It runs separately from the write so it can verify the result.
    loaded_count = deduped.count()
    if existing_count:
        written = target.append(deduped)
    else:
        written = target.replace(
            deduped, target.grid_for(validated.accepted, loaded_count)
        )
    non_null_cells = sum(written.measure(*map(F.count, table.columns)))
    if (actual_count := target.count()) != existing_count + loaded_count:
        raise JobError(
            f"{table.name} holds {actual_count} rows, not the {existing_count + loaded_count} expected"
        )
    report = LoadReport(
        entity=table.entity,
        files=file_count,
        rows_read=validated.read,
        rejected=validated.rejected,
        duplicates=validated.read - validated.rejected - loaded_count,
        loaded=loaded_count,
        null_cells=loaded_count * len(table.fields) - non_null_cells,
    )
    log.info("%s", report)
    lineage = validated.accepted.select(table.key, *FILE_ORDER)
    return report, merge.first_per_key(lineage, table.key, FILE_ORDER)


def load_warehouse(
    files: DataFrame,
    store: WarehouseStore,
    tables: Sequence[Table] = model.CORE_TABLES,
    truncate: bool = False,
) -> DataFrame:
    """Load the full extracts of ``tables`` concurrently and register the views over the result.

    Returns one row of counts per entity.
    """
    spark = store.spark
    results = map_concurrently(
        spark, lambda table: load_table(files, table, store, truncate), tables
    )
    for table in model.CORE_TABLES:
        store.table(table).create()
    register_views(store.snapshot())
    return create_local_df(
        spark, [astuple(report) for report, _ in results], REPORT_SCHEMA
    )


def load_pages(pages: DataFrame, store: WarehouseStore) -> None:
    """Overwrite the five large tables directly from raw API pages, bypassing CSV.

    All entities are validated before any table is modified. Records are deduplicated by key,
    keeping the first to arrive.
    """

    def validate_entity(entity: entities.Entity) -> ValidatedRows:
        records = entity.records(pages)
        if entity is entities.APPOINTMENTS:
            records = filter_recent_appointments(records)
        return validate_records(records, entity.table)

    def overwrite_table(validated: ValidatedRows) -> None:
        table = validated.table
        target = store.table(validated.table)
        validated.set_aside(store)
        deduped = merge.first_per_key(
            validated.accepted, table.key, entities.ARRIVAL_ORDER
        )
        written = target.replace(
            deduped, target.grid_for(validated.accepted, validated.read)
        )
        log.info(
            "%s: %d of %d records loaded", table.name, written.count, validated.read
        )

    map_concurrently(
        store.spark,
        overwrite_table,
        map_concurrently(store.spark, validate_entity, entities.INCREMENTAL_ENTITIES),
    )


def find_latest_increment(
    files: DataFrame, table: Table, run_started: datetime | str | None = None
) -> str | None:
    """Return the name of the table's latest increment, or None if there is none.

    If ``run_started`` is given, only increments with a file written since then are considered.
    """
    increments = shards.filter_increments(files, table)
    if run_started is not None:
        increments = changed_since(increments, "modified_at_utc", run_started)
    return increments.agg(F.max(shards.extract_name())).first()[0]


def upsert_increment(
    files: DataFrame, table: Table, store: WarehouseStore, increment_name: str | None
) -> DataFrame:
    """Upsert one increment into its table and return the table with each row's ``outcome``.

    If ``increment_name`` is None, the table is left unchanged.
    """
    target = store.table(table)
    if increment_name is None:
        return target.read().withColumn("outcome", F.lit(merge.KEPT))
    validated = validate_shards(shards.filter_by_extract(files, increment_name), table)
    validated.set_aside(store)
    log.info(
        "%s: %d rows staged, %d rejected",
        increment_name,
        validated.read,
        validated.rejected,
    )
    deduped = merge.first_per_key(validated.accepted, table.key, FILE_ORDER)
    return with_outcomes(target, upsert_rows(target, deduped))


def upsert_rows(target: PartitionedTable, batch: DataFrame) -> StagedDataset:
    """Upsert ``batch``, replacing matched rows in full, and return each row's outcome."""
    snapshot, key = target.pinned(), target.key
    written = target.upsert(batch, key)
    log.info("%s: %d rows affected", target.path, written.count)
    return merge.classify_upserts(
        written, snapshot.join(written.select(key), "left_semi"), key
    )


def with_outcomes(target: PartitionedTable, outcomes: StagedDataset) -> DataFrame:
    """Return the merged table with each row's ``outcome``; untouched rows are marked ``kept``."""
    return target.join(outcomes, "left").fillna(merge.KEPT, "outcome")


def append_new_keys(
    key_index: KeyIndex, batch: DataFrame, order_by: Sequence[str]
) -> StagedDataset:
    """Append the first row for each key not yet in the indexed table; return the inserted rows.

    Existing rows are neither read nor modified, so the cost depends only on the size of ``batch``.
    """
    target = key_index.source
    deduped = stage(merge.first_per_key(batch, target.key, order_by, "_copies"))
    (input_count,) = deduped.measure(total("_copies"))
    new_rows = stage(key_index.unknown(deduped).select(*batch.columns)).rows
    inserted_count = target.append(new_rows).count
    log.info(
        "%s: %d rows inserted, %d duplicates skipped",
        target.path,
        inserted_count,
        input_count - inserted_count,
    )
    return StagedDataset(new_rows, inserted_count)


def append_new_messages(feed: DataFrame, store: WarehouseStore) -> DataFrame:
    """Append and return new messages of any age, deduplicating across overlapping pulls."""
    table = model.MESSAGES
    inserted = append_new_keys(KeyIndex(store.table(table)), feed, ["feed_no"])
    return inserted.rows.select(*table.columns, "feed_no")


def rejected_rows(
    files: DataFrame, store: WarehouseStore, tables: Sequence[Table] = model.CORE_TABLES
) -> DataFrame:
    """Quarantine the invalid rows of every extract and increment, without loading anything.

    Returns all rejected rows in the store, including those from earlier loads. The ``reason`` is
    ``wrong_width``, ``missing_key`` or ``missing_required``.
    """

    def quarantine_rows(table: Table) -> DataFrame:
        table_files = shards.filter_by_extract(files, table.entity).unionByName(
            shards.filter_increments(files, table)
        )
        validate_shards(table_files, table).set_aside(store)
        rejected = store.rejected(table).read(missing_ok=True)
        return rejected.withColumn("entity", F.lit(table.entity))

    return reduce(
        DataFrame.unionByName, map_concurrently(store.spark, quarantine_rows, tables)
    ).select(
        "entity",
        F.col("origin").alias("file_name"),
        "row_no",
        "reason",
        "column_name",
        F.col("content").alias("csv_line"),
    )


def build_deal_history(deals: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each deal's board, stage, owner, status and value.

    An upsert keeps only a deal's latest state. The history starts from its row in ``deals``, the
    table before the upserts, followed by its row in each increment that passes the audit, ordered
    by increment name. Each change of state starts a new version. A rerun overwrites the history.
    """
    table = model.OPPORTUNITIES
    key = model.OPPORTUNITIES.key
    increments = shards.filter_increments(files, table)
    audit_results = stage(audit.gate(audit.file_findings(increments)))
    for result in audit_results.rows.filter(~F.col("passed")).toLocalIterator():
        log.warning(
            "%s is skipped: %d issues", result.extract_name, result.total_issues
        )

    extract_files = increments.select("*", shards.extract_name())
    valid_files = join_skewed(
        extract_files, audit_results, "extract_name", ["file_name"]
    ).filter(F.col("passed"))
    columns = [key, *TRACKED_COLUMNS, "extracted_at_utc"]
    valid_rows = validate_shards(valid_files, table).accepted.select(
        *columns, *FILE_ORDER, shards.extract_name().alias("increment_name")
    )
    updates = merge.first_per_key(valid_rows, [key, "increment_name"], FILE_ORDER)

    # A deal has at most one state per increment, which bounds the size of its window partition.
    deal_window = Window.partitionBy(key).orderBy(F.asc_nulls_first("increment_name"))
    state = F.struct(*TRACKED_COLUMNS)
    versions = (
        deals.select(*columns)
        .withColumns(
            {name: null_if_empty(F.col(name)) for name in TRACKED_STRING_COLUMNS}
        )
        .unionByName(updates, allowMissingColumns=True)
        .withColumn("unchanged", state.eqNullSafe(F.lag(state).over(deal_window)))
        .filter(~F.col("unchanged"))
        .select(
            key,
            F.row_number().over(deal_window).alias("version_no"),
            *TRACKED_COLUMNS,
            F.col("extracted_at_utc").alias("valid_from_utc"),
            F.lead("extracted_at_utc").over(deal_window).alias("valid_to_utc"),
            "increment_name",
        )
    )
    return StoredTable(deals.sparkSession, path, versions.schema).replace(versions).rows


def run_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all full extracts into an empty warehouse; return the counts per entity."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"))
    return load_warehouse(files, store)


def run_load_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the deals table from its shards; return it with source file and row number."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    table = model.OPPORTUNITIES
    _, lineage = load_table(files, table, store, truncate=True)
    return store.table(table).read().join(lineage, table.key)


def run_upsert_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this run's latest increment into the conversations; return the merged table."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    table = model.CONVERSATIONS
    increment_name = find_latest_increment(files, table, UPSERT_RUN_TIME)
    return upsert_increment(files, table, store, increment_name)


def run_append_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the messages table, skipping duplicate keys; return the inserted rows."""
    feed = spark.read.schema(model.FEED_SCHEMA).parquet(
        f"{data_dir}/message_feed.parquet"
    )
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
    return append_new_messages(feed, store)


def run_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid CSV row; return each with its location and rejection reason."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"))
    return rejected_rows(files, store)


def run_build_deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each deal's version history across the increments."""
    files = shards.read_shard_table(spark, f"{data_dir}/csv_shards.parquet")
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    history_path = new_scratch_path(spark, "deal-history")
    return build_deal_history(warehouse.opportunities, files, history_path)


def run_raw_pages_to_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw API pages alone and return its daily lead funnel."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    store = WarehouseStore(spark, new_scratch_path(spark, "warehouse"))
    load_pages(pages, store)
    return views.daily_lead_funnel(store.snapshot(REFRESH_TIME))
