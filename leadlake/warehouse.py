"""Mutable warehouse tables for jobs, and read-only snapshots of them for reports."""

from __future__ import annotations

import copy
import threading
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadlake import model
from leadlake.model import Table
from leadlake.operators.selection import filter_time_range
from leadlake.params import as_utc
from leadlake.sources.partitioned import PartitionedTable
from leadlake.sources.tables import StoredTable

REJECTED_SCHEMA = "digest string, origin string, row_no bigint, reason string, column_name string, content string"


class WarehouseStore:
    """A directory containing one stored table per entity, plus rejected rows.

    Until its first write, a table is backed by the plain Parquet data at ``<seed>/<name>.parquet``,
    which is read in place and never modified. ``seed`` defaults to the warehouse directory.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark = spark
        self.path = path
        self.seed = seed or path

    def table(self, table: Table, *extra_fields: StructField) -> PartitionedTable:
        """Return the stored table, with any job-specific ``extra_fields`` added to its schema."""
        path = f"{self.path}/{table.name}"
        seed = f"{self.seed}/{table.name}.parquet"
        schema = StructType([*table.schema, *extra_fields])
        layout = (table.time, table.looked_up_by)
        return PartitionedTable(self.spark, path, schema, table.key, *layout, seed)

    def derived(self, table: Table) -> StoredTable:
        """Return an overwrite-only table, for writers that skip the partitioned layout."""
        return StoredTable(self.spark, f"{self.path}/{table.name}", table.schema)

    def rejected(self, table: Table) -> StoredTable:
        """Return the rejected rows for ``table``, with their source, reason and content."""
        return StoredTable(
            self.spark, f"{self.path}/rejected/{table.name}", REJECTED_SCHEMA
        )

    def snapshot(
        self,
        as_of: datetime | str | None = None,
        pinned: Mapping[Table, PartitionedTable] | None = None,
    ) -> Warehouse:
        """Return a snapshot that pins each table on first access, unless already in ``pinned``."""
        pinned_tables = dict(pinned or {})

        def get_pinned_table(table: Table) -> PartitionedTable:
            return pinned_tables.get(table) or pinned_tables.setdefault(
                table, self.table(table).pinned()
            )

        return Warehouse(
            self.spark,
            lambda table: get_pinned_table(table).read(),
            as_of,
            get_pinned_table,
        )


class Warehouse:
    """A snapshot of the tables, with the ``as_of`` timestamp that reports use as the current time.

    Each table is opened once, on first access, so later writes to the store are not visible.
    Callers can set precomputed results so that reports do not recompute them:
    ``threads``, messages aggregated per conversation; ``journeys``, contacts with their
    replies, bookings and deals; ``heatmap``; and ``contacts_like``, a function returning the
    contacts that match a search string.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        as_of: datetime | str | None = None,
        get_stored_table: Callable[[Table], PartitionedTable] | None = None,
    ):
        self.spark = spark
        self.as_of = as_utc(as_of)
        self.threads: DataFrame | None = None
        self.journeys: DataFrame | None = None
        self.heatmap: DataFrame | None = None
        self.contacts_like: Callable[[str], DataFrame] | None = None
        self._open_table = open_table
        self._stored = get_stored_table
        self._opened: dict[str, DataFrame] = {}
        self._narrowed: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    @staticmethod
    def open(
        spark: SparkSession, path: str, as_of: datetime | str | None = None
    ) -> Warehouse:
        """Open a current snapshot of the warehouse at ``path``."""
        return WarehouseStore(spark, path).snapshot(as_of)

    def rows(self, table: Table) -> DataFrame:
        if table.name in self._narrowed:
            return self._narrowed[table.name]
        with self._lock:
            if table.name not in self._opened:
                self._opened[table.name] = self._open_table(table)
            return self._opened[table.name]

    def window(
        self,
        table: Table,
        since: datetime | str | None,
        until: datetime | str | None = None,
    ) -> DataFrame:
        """Return rows from ``since`` to ``until``, using partition pruning where possible."""
        if self._stored is None or table.name in self._narrowed:
            return filter_time_range(self.rows(table), table.time, since, until)
        return self._stored(table).window(since, until)

    def recent(self, table: Table, days: float) -> DataFrame:
        """Return rows from the last ``days`` days, including future-dated rows."""
        return self.window(table, self.days_ago(days))

    def narrowed(self, table: Table, filtered_df: DataFrame) -> Warehouse:
        """Return a view of this snapshot with ``table`` restricted to ``filtered_df``."""
        view = copy.copy(self)
        view._narrowed = self._narrowed | {table.name: filtered_df}
        view.journeys = None
        if table is model.MESSAGES:
            view.threads = view.heatmap = None
        elif table is model.CONTACTS:
            view.contacts_like = None
        return view

    def days_ago(self, days: float) -> datetime:
        return self.as_of - timedelta(days=days)

    def added_within(self, days: float) -> Column:
        """Return a predicate for rows added in the last ``days`` days or dated in the future."""
        return F.col("date_added_utc") >= self.days_ago(days)

    @property
    def contacts(self) -> DataFrame:
        return self.rows(model.CONTACTS)

    @property
    def conversations(self) -> DataFrame:
        return self.rows(model.CONVERSATIONS)

    @property
    def messages(self) -> DataFrame:
        return self.rows(model.MESSAGES)

    @property
    def opportunities(self) -> DataFrame:
        return self.rows(model.OPPORTUNITIES)

    @property
    def appointments(self) -> DataFrame:
        return self.rows(model.APPOINTMENTS)

    @property
    def users(self) -> DataFrame:
        return self.rows(model.USERS)

    @property
    def boards(self) -> DataFrame:
        return self.rows(model.BOARDS)

    @property
    def stages(self) -> DataFrame:
        return self.rows(model.STAGES)
