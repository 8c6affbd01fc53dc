"""Large stored tables in Spark's native layout, partitioned by time and bucketed by key::

    crm_messages/
      base-5f0c.../period=2024-01-29/part-00003-..._00017.c000.snappy.parquet
      batch-91ab.../period=2024-01-29/part-00000-....snappy.parquet
      delta-c2e4.../part-00000-....snappy.parquet

The base holds most of the rows and is never reshuffled. Deltas too large to broadcast are
repartitioned to match its buckets instead. Time range reads use partition pruning. Each file is
sorted by the lookup ID and has a Bloom filter on it, so lookups can skip unrelated data.
Compaction rewrites only the partitions that changed. Late-arriving rows and updates are spread
thinly across all of history, so rewriting a partition with few changes can be deferred.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.functions import times
from leadlake.operators import merge
from leadlake.operators.selection import filter_time_range
from leadlake.params import as_utc, clamp, validate_positive
from leadlake.session import StagedDataset, create_local_df
from leadlake.sources.tables import (
    BASE,
    BATCH,
    DELTA,
    MAX_DELTA_RATIO,
    StoredTable,
    Version,
)

PERIOD, UNDATED = "period", "undated"
ALL_DAYS = date.max.toordinal()

# Spark config key and default for the target minimum number of rows per file.
ROWS_PER_FILE_SETTING = "spark.leadlake.table.rowsPerFile"
ROWS_PER_FILE = 100_000
FILES_PER_TASK = 20
# Spark's limit on the bucket count; beyond it, buckets get larger instead.
MAX_BUCKETS = 100_000
# A table that has grown by this factor gets a new partition spec when it is compacted.
REPARTITION_GROWTH_FACTOR = 4
# Use a shuffle hash join for up to this many keys per bucket, which avoids sorting the base.
HASHED_KEYS_PER_BUCKET = 5_000_000
# Auto-compaction only rewrites a partition once this fraction of its rows has changed. Deferred
# changes then total at most half the volume that triggers the next compaction.
COMPACTION_THRESHOLD = MAX_DELTA_RATIO / 2

_EPOCH_DAY = date(1970, 1, 1).toordinal() - 1
_REGISTRATION_LOCK = threading.Lock()

StagedJoin = tuple[StagedDataset, str]


@dataclass(frozen=True)
class PartitionSpec:
    """The period length in ``days`` and number of ``buckets``, sized for ``rows`` rows."""

    days: int
    buckets: int
    rows: int

    def period_of(self, time: str | None) -> Column:
        """Return the start date of each row's period as a chronologically sortable string."""
        if time is None:
            return F.lit(UNDATED).alias(PERIOD)
        day = times.periods_since_epoch(time, times.DAY) + _EPOCH_DAY
        day = F.least(F.greatest(day, F.lit(0)), F.lit(ALL_DAYS - 1))
        start_date = F.date_from_unix_date(
            (day - day % self.days - _EPOCH_DAY).cast("int")
        )
        return (
            F.when(F.isnull(time), UNDATED)
            .otherwise(start_date.cast("string"))
            .alias(PERIOD)
        )

    def period_at(self, timestamp: datetime | str) -> str:
        day = as_utc(timestamp).toordinal() - 1
        return date.fromordinal(day - day % self.days + 1).isoformat()


class PartitionedTable(StoredTable):
    """A stored table bucketed by ``key``, partitioned by ``time`` and sorted by ``sorted_by``.

    Seed data is read in place until the table is compacted or a merge gets too large to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        time: str | None = None,
        sorted_by: str | None = None,
        seed: str | None = None,
    ):
        super().__init__(spark, path, schema, seed)
        self.key = key
        self.time = time
        self.sorted_by = sorted_by
        self._order = [name for name in (sorted_by, time) if name] or [key]

    def read(self, missing_ok: bool = False) -> DataFrame:
        return self._rows(self._existing(missing_ok))

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        return self._scan(self.paths(batches), recursiveFileLookup=True)

    def window(
        self, since: datetime | str | None = None, until: datetime | str | None = None
    ) -> DataFrame:
        """Return timestamped rows from ``since`` to ``until`` inclusive, using partition pruning."""
        version = self._existing()
        grid = self._grid(version) or PartitionSpec(ALL_DAYS, 1, 0)
        first = grid.period_at(since or datetime.min)
        last = grid.period_at(until or datetime.max)
        rows = self._rows(version, lambda period: first <= period <= last)
        return filter_time_range(rows, self.time, since, until)

    def look_up(self, ids: Collection[str]) -> DataFrame:
        """Return the rows whose ``sorted_by`` column (by default, the key) is in ``ids``."""
        return self.read().filter(F.col(self.sorted_by or self.key).isin(list(ids)))

    def get(self, keys: Collection[str]) -> DataFrame:
        """Return the rows for the given ``keys``, using bucket pruning on the base."""
        return self._rows(self._existing(), by_bucket=True).filter(
            F.col(self.key).isin(list(keys))
        )

    def join(self, other: StagedDataset, how: str) -> DataFrame:
        """Left, semi or anti join on the table's key. Only ``other`` is shuffled or broadcast."""
        return self._rows(self.current(), joins=[(other, how)])

    def grid_for(
        self, rows: DataFrame, n_rows: int | None = None, most_days: int = ALL_DAYS
    ) -> PartitionSpec:
        """Choose a spec with about as many partitions as buckets, down to daily partitions."""
        n_rows = rows.count() if n_rows is None else n_rows
        n_files = n_rows // self._rows_per_file()
        most_days = validate_positive(most_days, "most_days")
        if n_files <= 1 or self.time is None:
            return PartitionSpec(most_days, clamp(n_files, MAX_BUCKETS), n_rows)
        n_days = (
            rows.agg(F.approx_count_distinct(times.utc_day(self.time))).first()[0] or 1
        )
        days = min(math.ceil(n_days / math.isqrt(n_files)), most_days)
        n_buckets = math.ceil(n_files / math.ceil(n_days / days))
        return PartitionSpec(days, clamp(n_buckets, MAX_BUCKETS), n_rows)

    def replace(
        self, rows: DataFrame, grid: PartitionSpec | None = None, **notes: Any
    ) -> StagedDataset:
        return self._publish_base(
            self.current(), rows, grid or self.grid_for(rows), {}, 0, notes
        )

    def compact(self, most_days: int = ALL_DAYS, least_share: float = 0) -> None:
        """Merge appends and deltas into the base, with partitions of at most ``most_days`` days.

        A partition is skipped if its ratio of changes to rows is below ``least_share``, which
        bounds write amplification. Deferred changes are stored in one batch and one delta.
        """
        if not 0 <= least_share <= 1:
            raise ValueError("least_share must be from 0 to 1")
        version = self._existing()
        grid = self._grid(version)
        notes = version.notes | {"added": []}
        n_rows = notes.get("base_rows", 0) + sum(notes.get("sizes", {}).values())
        max_rows = (
            REPARTITION_GROWTH_FACTOR * max(grid.rows, self._rows_per_file())
            if grid
            else 0
        )
        if grid is None or grid.days > most_days or n_rows > max_rows:
            rows = self._rows(version)
            most_days = min(most_days, grid.days if grid else most_days)
            grid = self.grid_for(self._before_deltas(version), rows.count(), most_days)
            self._publish_base(version, rows, grid, {}, 0, notes)
        elif notes["sizes"]:
            self._rewrite_due_periods(version, grid, least_share, notes)

    def superseded(self) -> list[str]:
        partitions = self.current().notes.get("parts", {})
        stale_folders = (
            f"{batch}/{PERIOD}={period}"
            for batch in sorted(set(partitions.values()))
            for period in self._periods_in(batch)
            if partitions.get(period) != batch
        )
        return super().superseded() + self.paths(list(stale_folders))

    def _rows_per_file(self) -> int:
        return int(self.spark.conf.get(ROWS_PER_FILE_SETTING, str(ROWS_PER_FILE)))

    @staticmethod
    def _grid(version: Version) -> PartitionSpec | None:
        return (
            PartitionSpec(**version.notes["grid"]) if "grid" in version.notes else None
        )

    def _periods_in(self, batch: str) -> list[str]:
        return [name.removeprefix(f"{PERIOD}=") for name in self._folder.names(batch)]

    def _delta_keys(self, version: Version) -> StagedDataset | None:
        if deltas := [batch for batch in version.batches if batch.startswith(DELTA)]:
            n_rows = sum(version.notes["sizes"][delta] for delta in deltas)
            return StagedDataset(self.read_batches(deltas).select(self.key), n_rows)
        return None

    def _rows(
        self,
        version: Version,
        period_filter: Callable[[str], bool] = bool,
        joins: Sequence[StagedJoin] = (),
        by_bucket: bool = False,
    ) -> DataFrame:
        """Read the partitions matching ``period_filter``, upsert all deltas and apply ``joins``."""
        has_base = self._grid(version) is not None
        non_base_df = (
            self._appended(version, period_filter)
            if has_base
            else super()._before_deltas(version)
        )
        if changes := self._changes(version):
            non_base_df = merge.upsert(non_base_df, changes, self.key).select(
                *self.schema.names
            )
        for other, how in joins:
            non_base_df = non_base_df.join(other.for_join(other.rows), self.key, how)
        if not has_base:
            return non_base_df
        anti_joins = [(self._delta_keys(version), "left_anti")] if changes else []
        base_df = self._base(version, period_filter, [*anti_joins, *joins], by_bucket)
        return base_df.select(non_base_df.columns).union(non_base_df)

    def _before_deltas(self, version: Version) -> DataFrame:
        if self._grid(version) is None:
            return super()._before_deltas(version)
        return self._base(version).union(self._appended(version))

    def _appended(
        self, version: Version, period_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        batches = (batch for batch in version.batches if batch.startswith(BATCH))
        partitions = (
            (batch, period) for batch in batches for period in self._periods_in(batch)
        )
        folders = [
            f"{batch}/{PERIOD}={period}"
            for batch, period in partitions
            if period_filter(period)
        ]
        return self.read_batches(folders)

    def _base(
        self,
        version: Version,
        period_filter: Callable[[str], bool] = bool,
        joins: Sequence[StagedJoin] = (),
        by_bucket: bool = False,
    ) -> DataFrame:
        n_buckets = self._grid(version).buckets
        partitions = version.notes["parts"]
        periods = list(filter(period_filter, partitions))
        needs_buckets = by_bucket or not all(other.is_small for other, _ in joins)
        if n_buckets == 1 or not periods or not needs_buckets:
            rows = self.read_batches(
                [f"{partitions[period]}/{PERIOD}={period}" for period in periods]
            )
            for other, how in joins:
                rows = rows.join(other.for_join(other.rows), self.key, how)
            return rows
        rows = (
            self._bucketed_table(partitions, n_buckets)
            .filter(F.col(PERIOD).isin(periods))
            .drop(PERIOD)
        )
        for other, how in joins:
            use_hash_join = other.count <= n_buckets * HASHED_KEYS_PER_BUCKET
            other_df = other.rows.repartition(n_buckets, self.key)
            rows = rows.join(
                other_df.hint("shuffle_hash" if use_hash_join else "merge"),
                self.key,
                how,
            )
        return rows

    def _bucketed_table(self, partitions: dict[str, str], n_buckets: int) -> DataFrame:
        """Read the base as an external table, since Spark only gets bucketing from the catalog."""
        root = self._folder.uri()
        schema_ddl = self.schema.toDDL()
        digest = hashlib.sha256(
            json.dumps([root, schema_ddl, partitions]).encode()
        ).hexdigest()
        name = f"leadlake_{digest[:32]}"
        location = root.replace("\\", "\\\\").replace("'", "\\'")
        partition_clauses = " ".join(
            f"PARTITION ({PERIOD} = '{period}') LOCATION '{location}/{batch}/{PERIOD}={period}'"
            for period, batch in partitions.items()
        )
        with _REGISTRATION_LOCK:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {PERIOD} string) USING parquet "
                f"PARTITIONED BY ({PERIOD}) CLUSTERED BY ({self.key}) INTO {n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        return self.spark.table(name)

    def _rows_per_period(self, rows: DataFrame, grid: PartitionSpec) -> dict[str, int]:
        return dict(rows.groupBy(grid.period_of(self.time)).count().collect())

    def _rewrite_due_periods(
        self,
        version: Version,
        grid: PartitionSpec,
        least_share: float,
        notes: dict[str, Any],
    ) -> None:
        # A change counts toward both its target partition and the partition of the row it replaces.
        affected_df = self.read_batches(list(notes["sizes"]))
        if keys := self._delta_keys(version):
            affected_df = affected_df.unionByName(
                self._base(version, joins=[(keys, "left_semi")])
            )
        change_counts = self._rows_per_period(affected_df, grid)
        base_counts = self._rows_per_period(
            self._base(version, change_counts.__contains__), grid
        )
        rewrite_periods = {
            period
            for period, n in change_counts.items()
            if n >= least_share * base_counts.get(period, 0)
        }
        if not rewrite_periods:
            return
        deferred_sizes = (
            self._write_waiting(version, grid, rewrite_periods)
            if len(rewrite_periods) < len(change_counts)
            else {}
        )
        retained_partitions = {
            period: batch
            for period, batch in notes["parts"].items()
            if period not in rewrite_periods
        }
        n_retained_rows = notes["base_rows"] - sum(
            base_counts.get(period, 0) for period in rewrite_periods
        )
        rows = self._rows(version, rewrite_periods.__contains__).filter(
            grid.period_of(self.time).isin(rewrite_periods)
        )
        self._publish_base(
            version,
            rows,
            grid,
            retained_partitions,
            n_retained_rows,
            notes,
            deferred_sizes,
        )

    def _write_waiting(
        self, version: Version, grid: PartitionSpec, rewrite_periods: set[str]
    ) -> dict[str, int]:
        """Write changes left pending by compacting ``rewrite_periods``; return row counts by batch.

        This includes rows that moved into a rewritten partition, since they must still mask their
        previous version.
        """

        def is_deferred(period: str) -> bool:
            return period not in rewrite_periods

        deferred = {BATCH: self._appended(version, is_deferred)}
        if changes := self._changes(version):
            keys = self._delta_keys(version)
            superseded_keys = self._base(
                version, is_deferred, [(keys, "left_semi")]
            ).select(self.key)
            unmerged_keys = changes.rows.filter(
                ~grid.period_of(self.time).isin(rewrite_periods)
            ).select(self.key)
            deferred_keys = keys.for_join(superseded_keys.union(unmerged_keys))
            deferred[BATCH] = deferred[BATCH].join(
                keys.for_join(keys.rows), self.key, "left_anti"
            )
            deferred[DELTA] = changes.rows.join(deferred_keys, self.key, "left_semi")
        written = dict(self._write(rows, kind) for kind, rows in deferred.items())
        return {batch: rows.count for batch, rows in written.items() if rows.count}

    def _add(self, rows: DataFrame, kind: str, **notes: Any) -> StagedDataset:
        version = self.current()
        if not version.batches and "seed" not in version.notes:
            return self.replace(rows, **notes)
        written = super()._add(rows, kind, **notes)
        version = self.current()
        if self._readers_would_shuffle_base(version):
            self.compact()
        elif self._changes_rival_base(version):
            self.compact(least_share=COMPACTION_THRESHOLD)
        return written

    def _readers_would_shuffle_base(self, version: Version) -> bool:
        grid = self._grid(version)
        keys = self._delta_keys(version)
        return (
            keys is not None
            and not keys.is_small
            and (grid is None or grid.buckets == 1)
        )

    def _changes_rival_base(self, version: Version) -> bool:
        if self._grid(version) is None:
            return False
        max_pending_rows = max(
            MAX_DELTA_RATIO * version.notes["base_rows"], self._rows_per_file()
        )
        return sum(version.notes["sizes"].values()) > max_pending_rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.option("parquet.bloom.filter.adaptive.enabled", True)
        if self.sorted_by:
            writer = writer.option(
                f"parquet.bloom.filter.enabled#{self.sorted_by}", True
            )
        return writer

    def _save(self, rows: DataFrame, batch: str) -> None:
        grid = self._grid(self.current())
        path = f"{self.path}/{batch}"
        if grid is None or batch.startswith(DELTA):
            # Every reader needs all keys in a delta, so partitioning it would only add files.
            self._writer(rows.sortWithinPartitions(self.time or self.key)).parquet(path)
            return
        rebalanced_df = rows.select("*", grid.period_of(self.time)).hint(
            "rebalance", PERIOD
        )
        writer = self._writer(rebalanced_df.sortWithinPartitions(PERIOD, *self._order))
        writer.partitionBy(PERIOD).parquet(path)

    def _dealt_to_files(self, rows: DataFrame, grid: PartitionSpec) -> DataFrame:
        """Add the period column and repartition so that each output file's rows are in one task.

        Buckets are sized for an average period. A skewed period, such as the day of a bulk
        import, is salted into several files per bucket to spread it over many tasks.
        """
        rows_per_file = self._rows_per_file()
        min_tasks = (
            self.spark.sparkContext.defaultParallelism if grid.days < ALL_DAYS else 1
        )
        n_tasks = max(grid.rows // (FILES_PER_TASK * rows_per_file), min_tasks)
        with_period_df = rows.select(*self.schema.names, grid.period_of(self.time))
        bucket = F.pmod(F.hash(self.key), grid.buckets)
        rows_per_slice = grid.buckets * rows_per_file

        row_counts = (
            self._rows_per_period(rows, grid) if grid.rows >= 2 * rows_per_slice else {}
        )
        skewed_periods = [
            (period, n // rows_per_slice)
            for period, n in row_counts.items()
            if n >= 2 * rows_per_slice
        ]
        if not skewed_periods:
            return with_period_df.repartition(n_tasks, PERIOD, bucket)
        # Safe to broadcast: at most one row per calendar day, regardless of table size.
        slice_counts = F.broadcast(
            create_local_df(
                self.spark, skewed_periods, f"{PERIOD} string, _slices bigint"
            )
        )
        salt = F.pmod(F.xxhash64(self.key), "_slices")
        joined_df = with_period_df.join(slice_counts, PERIOD, "left")
        return joined_df.repartition(n_tasks, PERIOD, bucket, salt).select(
            with_period_df.columns
        )

    def _publish_base(
        self,
        version: Version,
        rows: DataFrame,
        grid: PartitionSpec,
        retained_partitions: dict[str, str],
        n_retained_rows: int,
        notes: dict[str, Any],
        deferred_sizes: Mapping[str, int] | None = None,
    ) -> StagedDataset:
        """Write ``rows`` as new base partitions and publish a new table version.

        The version also includes ``retained_partitions`` and the batches in ``deferred_sizes``.
        """
        batch = self._new_batch(BASE)
        output_df = self._dealt_to_files(rows, grid)
        path = f"{self._folder.uri()}/{batch}"
        if grid.buckets == 1:
            writer = self._writer(output_df.sortWithinPartitions(PERIOD, *self._order))
            writer.partitionBy(PERIOD).parquet(path)
        else:
            # Bucketed writes require a table. It is external, so dropping it keeps the files.
            name = f"leadlake_{batch.replace('-', '_')}"
            writer = (
                self._writer(output_df)
                .partitionBy(PERIOD)
                .bucketBy(grid.buckets, self.key)
            )
            writer.sortBy(*self._order).saveAsTable(name, "parquet", path=path)
            self.spark.sql(f"DROP TABLE {name}")

        written = StagedDataset(self.read_batches([batch]))
        partitions = dict(
            sorted(
                (
                    retained_partitions | dict.fromkeys(self._periods_in(batch), batch)
                ).items()
            )
        )
        layout = {
            "grid": vars(grid),
            "parts": partitions,
            "base_rows": n_retained_rows + written.count,
        }
        sizes = dict(deferred_sizes or {})
        batches = [*sorted(set(partitions.values())), *sizes]
        self.publish(version, batches, notes | layout | {"sizes": sizes})
        return written
