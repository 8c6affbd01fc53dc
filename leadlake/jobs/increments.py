"""Incremental extracts: the records in a pull that have changed since a given time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.params import REFRESH_TIME, as_utc
from leadlake.session import map_concurrently, create_local_df, new_scratch_path, stage
from leadlake.sources import entities, manifests, shards
from leadlake.sources.entities import ARRIVAL_ORDER, Entity, sort_by_arrival
from leadlake.sources.exports import ExportFolder
from leadlake.sources.manifests import ENTRY_SCHEMA
from leadlake.sources.pages import get_pending_pull_times, read_pages

# Maps each incrementally pulled entity to the timestamp column used to detect changes.
CHANGE_TIME_COLUMNS = {
    entities.CONVERSATIONS: "last_message_date_utc",
    entities.OPPORTUNITIES: "date_updated_utc",
}


@dataclass(frozen=True)
class Increment:
    """Identifies one entity's records in one pull that were active at or after ``since``."""

    entity: Entity
    pull: datetime
    since: datetime

    @property
    def name(self) -> str:
        return shards.increment_name(self.entity.table.entity, self.pull)


def extract_increments(
    pages: DataFrame,
    exports: ExportFolder,
    since: Mapping[str, datetime | str],
    shard_size: int = shards.SHARD_SIZE,
) -> DataFrame:
    """Write the conversations and deals changed at or after ``since``, one increment per pull.

    ``since`` maps each entity to a start time, usually its high-water mark. Increments that are
    already sealed are neither read nor rewritten. Returns one row per record written.
    """

    def extract_entity(entity: Entity) -> tuple[DataFrame, list[Increment]]:
        entity_name = entity.table.entity
        time_column = CHANGE_TIME_COLUMNS[entity]
        start_time = as_utc(since[entity_name])
        sealed_names = filter(
            exports.is_sealed, exports.extract_names(f"{entity_name}_inc_")
        )
        sealed = create_local_df(
            pages.sparkSession,
            [(name,) for name in sealed_names],
            "extract_name string",
        )
        pulls = (
            pages.filter(F.col("entity") == entity.name)
            .select("extracted_at_utc")
            .distinct()
        )
        same_second = F.unix_seconds("extracted_at_utc") == F.unix_seconds(
            shards.increment_time()
        )
        pending_pulls = get_pending_pull_times(
            pulls.join(sealed, same_second, "left_anti")
        )
        pending = [Increment(entity, pull, start_time) for pull in pending_pulls]
        records = entity.records(filter_increment_pages(pages, pending))
        changed = stage(filter_active_records(records, time_column, pending)).rows
        write_increments(changed, pending, exports, shard_size)
        report = changed.select(
            *ARRIVAL_ORDER,
            F.lit(entity_name).alias("entity"),
            F.col(entity.table.key).alias("row_id"),
            F.col(time_column).alias("changed_at_utc"),
            "since_utc",
            "increment_name",
        )
        return report, pending

    results = map_concurrently(pages.sparkSession, extract_entity, CHANGE_TIME_COLUMNS)
    exports.seal(
        {inc.name: inc.pull for _, written in results for inc in written}, shard_size
    )
    return reduce(DataFrame.unionByName, (report for report, _ in results))


def filter_increment_pages(
    pages: DataFrame, increments: Collection[Increment]
) -> DataFrame:
    """Filter pages to the increments' pulls. Predicate pushdown avoids scanning old pulls."""
    return pages.filter(
        F.col("extracted_at_utc").isin(sorted({inc.pull for inc in increments}))
    )


def filter_active_records(
    records: DataFrame, time_column: str, increments: Collection[Increment]
) -> DataFrame:
    """Return records whose ``time_column`` is at or after the start of their pull's increment.

    Adds that start time as ``since_utc``, along with ``increment_name``.
    """
    time_windows = create_local_df(
        records.sparkSession,
        [(inc.pull, inc.since, inc.name) for inc in increments],
        "extracted_at_utc timestamp, since_utc timestamp, increment_name string",
    )
    return records.join(time_windows, "extracted_at_utc").filter(
        F.col(time_column) >= F.col("since_utc")
    )


def write_increments(
    records: DataFrame,
    increments: Collection[Increment],
    exports: ExportFolder,
    shard_size: int = shards.SHARD_SIZE,
) -> None:
    """Write staged records as unsealed shards and record each increment's time window."""
    # Names have one-second precision, so two pulls in the same second share an increment.
    by_name = defaultdict(list)
    for increment in sorted(increments, key=lambda inc: inc.pull):
        by_name[increment.name].append(increment)

    def write_increment(name: str) -> None:
        first, last = by_name[name][0], by_name[name][-1]
        df = records.filter(F.col("extracted_at_utc").between(first.pull, last.pull))
        time_window = {"since": first.since.isoformat(), "pull": last.pull.isoformat()}
        exports.write(
            sort_by_arrival(df), first.entity.table, name, shard_size, **time_window
        )

    map_concurrently(exports.spark, write_increment, by_name)


def run_extract_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversations and deals changed since the last manifest as increments."""
    pages = read_pages(spark, f"{data_dir}/api_pages.parquet")
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(
        f"{data_dir}/manifest_entries.parquet"
    )
    exports = ExportFolder(spark, new_scratch_path(spark, "exports"))
    since = manifests.get_pull_start_times(entries, REFRESH_TIME)
    return extract_increments(pages, exports, since)
