"""Spark session setup, shared scratch storage and helpers for running actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlake.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Only affects ad hoc SQL; the library's expressions do not depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default, INT96, has no statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running many reports generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above this many groups, sketches fall back to sort-based aggregation. A week has 168 hours.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming state that tracks every message ID must be stored on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Config key and default for the maximum number of staged rows to broadcast in a join.
MAX_BROADCAST_ROWS_SETTING = "spark.leadlake.broadcast.maxRows"
MAX_BROADCAST_ROWS = 500_000

# Output directory for stage() inside a temporary_stages() block; None otherwise.
_staging_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("leadlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="leadlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate lineage with a checkpoint that survives executor loss.

    Use for aggregates that several branches of a plan read in full. For large or wide datasets,
    prefer :func:`stage`.
    """
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


class StagedDataset:
    """A DataFrame materialized as Parquet, making repeated reads and counts cheap.

    Metrics are computed from the files rather than observed during the write. Observations are
    delivered through Spark's event queue and are lost if it overflows on a busy cluster.
    """

    def __init__(self, rows: DataFrame, count: int | None = None):
        self.rows = rows
        self._count = count

    @property
    def count(self) -> int:
        if self._count is None:
            self._count = self.rows.count()
        return self._count

    def measure(self, *aggregates: Column) -> list[Any]:
        """Return the values of ``aggregates``, caching the row count in the same pass."""
        self._count, *values = self.rows.agg(F.count("*"), *aggregates).first()
        return values

    @property
    def is_small(self) -> bool:
        """Whether the row count is low enough to broadcast a narrow projection."""
        limit = self.rows.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)
        )
        return self.count <= int(limit)

    def for_join(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint if this dataset is small. ``rows`` must not exceed its row count."""
        return F.broadcast(rows) if self.is_small else rows

    def select(self, *columns: Column | str) -> StagedDataset:
        return StagedDataset(self.rows.select(*columns), self.count)


def stage(rows: DataFrame, rows_per_group: int | None = None) -> StagedDataset:
    """Materialize ``rows`` as Parquet in shared scratch storage.

    Downstream reads get column pruning and predicate pushdown, and the planner gets the accurate
    size it needs to choose between a broadcast and a shuffle. For megabyte-sized rows, set
    ``rows_per_group`` to limit how many rows a writer or reader buffers at a time.
    """
    spark = rows.sparkSession
    staging_dir = _staging_folder.get()
    path = (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_scratch_path(spark, "stage")
    )
    write_options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**write_options).parquet(path)
    return StagedDataset(spark.read.schema(rows.schema).parquet(path))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that :func:`stage` wrote inside this block.

    Data staged outside such a block is retained, because a returned DataFrame may still read it.
    Streams stage data for every micro-batch and may run for months, so they must clean it up.
    """
    with Folder(spark, _get_checkpoint_folder(spark)).temporary_subfolder(
        "stages"
    ) as staging_dir:
        token = _staging_folder.set(staging_dir)
        try:
            yield
        finally:
            _staging_folder.reset(token)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small local relation that the optimizer can inspect and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return results in input order.

    This keeps the cluster busy while an action is planning, committing or waiting on a straggler.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def execute_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
