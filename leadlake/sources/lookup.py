"""Stored tables that support bulk key lookups without a full scan.

Each batch is hash-partitioned by key into single-file folders, sorted by key, with small row groups.
The hash identifies a key's file, and the min/max statistics in the footer identify its row group.
A lookup reads at most one row group per key and batch, regardless of table size.

For prefix lookups, each batch is range-partitioned and sorted across all its files instead.
"""

from __future__ import annotations

import math
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from leadlake.session import StagedDataset, stage
from leadlake.sources.tables import BATCH, StoredTable
from leadlake.tasks import key_ranges, row_groups

# Spark config key and default for the number of rows per row group.
ROWS_PER_ROW_GROUP_SETTING = "spark.leadlake.lookup.rowsPerGroup"
ROWS_PER_ROW_GROUP = 4_096
GROUPS_PER_FILE = 500
SLICES_PER_TASK = 10_000


def _plan_file_layout(spark: SparkSession, size: int) -> tuple[int, int]:
    """Return the rows per row group and the file count for a batch of the given size."""
    rows_per_group = int(
        spark.conf.get(ROWS_PER_ROW_GROUP_SETTING, str(ROWS_PER_ROW_GROUP))
    )
    return rows_per_group, max(1, math.ceil(size / (rows_per_group * GROUPS_PER_FILE)))


class LookupTable(StoredTable):
    """A stored table keyed by its first column, which must be a string.

    The ``rows_read`` accumulator counts the rows read across all lookups.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self.key = self.schema.names[0]
        self.rows_read = spark.sparkContext.accumulator(0)

    def find(self, wanted: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``wanted``, which must not contain duplicate keys.

        Predicate pushdown only works with literals, and there may be too many keys to collect.
        Instead, keys are sorted by folder and key, and each task reads the row groups it needs.
        """
        folder_exprs = [
            F.concat(
                F.lit(f"{batch}/slot="),
                self._slot(self._slots_of(batch)).cast("string"),
            )
            for batch in self.current().batches
        ]
        if not folder_exprs:
            return self.read(missing_ok=True)
        requests = wanted.filter(F.isnotnull(self.key)).select(
            F.explode(F.array(*folder_exprs)).alias("folder"),
            F.col(self.key).alias("key"),
        )
        address = self._folder.address()
        read_fn = partial(
            row_groups.read_matches, address=address, rows_read=self.rows_read
        )
        return requests.orderBy("folder", "key").mapInArrow(read_fn, self.schema)

    def _slot(self, n_slots: int) -> Column:
        return F.pmod(F.xxhash64(self.key), n_slots).cast("int")

    def _slots_of(self, batch: str) -> int:
        return int(self._folder.read_text(f"{batch}/_slots"))

    def _scan(self, paths: list[str]) -> DataFrame:
        return super()._scan(paths, recursiveFileLookup=True)

    def _save(self, rows: DataFrame, batch: str) -> None:
        rows_per_group, n_slots = _plan_file_layout(self.spark, rows.count())
        (
            rows.withColumn("slot", self._slot(n_slots))
            .repartitionById(n_slots, "slot")
            .sortWithinPartitions("slot", self.key)
            .write.partitionBy("slot")
            .option("parquet.block.row.count.limit", rows_per_group)
            .parquet(f"{self.path}/{batch}")
        )
        self._folder.create_text(f"{batch}/_slots", str(n_slots))


class PrefixTable(StoredTable):
    """A stored table for prefix searches, with a short string key and numeric columns, all non-null.

    Keys that share a prefix are stored contiguously. A hot key is spread over several files.
    """

    def replace(
        self, rows: DataFrame, n_rows: int | None = None, **notes: Any
    ) -> StagedDataset:
        """Overwrite the table. Pass an estimated ``n_rows`` to avoid an extra counting pass."""
        version = self.current()
        batch = self._new_batch(BATCH)
        self._save(rows.select(*self.schema.names), batch, n_rows)
        self.publish(version, [batch], notes)
        return StagedDataset(self.read_batches([batch]))

    def locate(self, prefixes: DataFrame) -> DataFrame:
        """Add the row range ``[start, stop)`` that matches each ``prefix`` in each ``file``.

        Only the boundary row groups are read, so counting a common prefix is cheap.
        """
        address = self._folder.address()
        batches = self.current().batches
        locate_fn = partial(key_ranges.locate, address=address, folders=batches)
        output_schema = (
            f"{prefixes.schema.toDDL()}, file string, start bigint, stop bigint"
        )
        return prefixes.orderBy("prefix").mapInArrow(locate_fn, output_schema)

    def values(self, ranges_df: DataFrame, rows_per_slice: int) -> DataFrame:
        """Read the numeric values in the ranges from :meth:`locate`, keeping passthrough columns.

        Long ranges are split into slices, and adjacent slices are read by the same task.
        """
        start = F.col("start")
        stop = F.col("stop")
        value_schema = self.schema[1:]
        array_fields = [
            StructField(field.name, ArrayType(field.dataType)) for field in value_schema
        ]
        passthrough_df = ranges_df.drop("file", "start", "stop")
        slice_starts = F.explode(
            F.sequence(start, stop - 1, F.lit(rows_per_slice).cast("long"))
        )
        slices = stage(
            ranges_df.withColumn("start", slice_starts).withColumn(
                "stop", F.least(stop, start + rows_per_slice)
            )
        )
        n_tasks = max(1, math.ceil(slices.count / SLICES_PER_TASK))
        read_fn = partial(
            key_ranges.read_values,
            address=self._folder.address(),
            names=value_schema.names,
        )
        return (
            slices.rows.repartitionByRange(n_tasks, "file", "start")
            .sortWithinPartitions("file", "start")
            .mapInArrow(read_fn, StructType([*passthrough_df.schema, *array_fields]))
            .select(
                *passthrough_df.columns, F.inline(F.arrays_zip(*value_schema.names))
            )
        )

    def _save(self, rows: DataFrame, batch: str, n_rows: int | None = None) -> None:
        # One task sorts each file, so size files by value count rather than row count.
        n_values = StagedDataset(rows, n_rows).count * len(self.schema[1:])
        rows_per_group, n_files = _plan_file_layout(self.spark, n_values)
        (
            rows.repartitionByRange(n_files, *self.schema.names)
            .sortWithinPartitions(*self.schema.names)
            .write.option("parquet.block.row.count.limit", rows_per_group)
            # Parquet v2 delta-encodes keys, omitting the prefix shared with the previous key.
            .option("parquet.writer.version", "v2")
            .parquet(f"{self.path}/{batch}")
        )
