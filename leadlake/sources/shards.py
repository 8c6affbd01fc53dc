"""Naming, reading and writing of CSV shards.

Shards are represented as a DataFrame with one row per file, whether read from a folder or a landing
table. Files too large for one row are split across several: see :mod:`leadlake.sources.pieces`.

A shard is named ``<extract>_part_<number>.csv``. The extract name is the entity name for a full
extract, and ``<entity>_inc_<pull timestamp>`` for an increment.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import csv_text, times
from leadlake.model import Field, Kind, Table
from leadlake.params import as_utc, validate_positive
from leadlake.session import create_local_df, stage
from leadlake.sources.files import RAW_LOCAL_FS_OPTIONS, Folder
from leadlake.sources.landed import read_landed, stream_landed
from leadlake.tasks import shard_files

FILE_SCHEMA = "file_name string, modified_at_utc timestamp, file_bytes binary"
SHARD_STATS_SCHEMA = (
    "file_name string, row_count bigint, byte_count bigint, sha256 string"
)
SHARD_SIZE = 5_000
# A rename on an object store is a slow copy, so limit the number per task.
RENAMES_PER_TASK = 100

# The order in which rows were exported.
FILE_ORDER = ("file_name", "row_no")
# Columns that locate a split within its file.
SPLIT_POSITION_COLUMNS = ("rows_before", "lent_bytes")


def read_shard_table(spark: SparkSession, path: str) -> DataFrame:
    """Read shards from a Parquet landing table."""
    return read_landed(spark, path, FILE_SCHEMA, spread_by="file_name")


def stream_shard_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_landed(
        spark, path, FILE_SCHEMA, files_per_batch, spread_by="file_name"
    )


def read_shard_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files from the given files, folders and globs, opening each only if it is used."""
    if not paths:
        return create_local_df(spark, [], FILE_SCHEMA)
    found = find_files(spark, *paths)
    return drop_listing_columns(found).unionByName(list_empty_files(found))


def find_files(spark: SparkSession, *paths: str, named: str = "*.csv") -> DataFrame:
    """Return the non-empty files matching ``named``, including their ``uri`` and ``length``."""
    found = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter=named, **RAW_LOCAL_FS_OPTIONS
    )
    return found.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("modified_at_utc"),
        F.col("content").alias("file_bytes"),
        F.col("_metadata.file_path").alias("uri"),
        "length",
    )


def drop_listing_columns(found: DataFrame) -> DataFrame:
    return found.drop("uri", "length")


def list_empty_files(found: DataFrame) -> DataFrame:
    """Return the zero-byte files, with a null modification time.

    Spark lists these files but skips them when scanning. The listing is converted to rows inside
    the JVM, where Spark already holds it.
    """
    spark = found.sparkSession
    jvm = found.sparkSession._jvm
    array_seq = getattr(jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(found._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return listing.select(
        F.substring_index("value", "/", -1).alias("file_name"),
        F.lit(None).cast("timestamp").alias("modified_at_utc"),
        F.lit(b"").alias("file_bytes"),
    ).join(found, "file_name", "left_anti")


def has_split_columns(files: DataFrame) -> bool:
    return set(SPLIT_POSITION_COLUMNS) <= set(files.columns)


def filter_first_splits(files: DataFrame) -> DataFrame:
    """Return one row per file, keeping only the first split of any split file."""
    return files.filter(F.col("lent_bytes") == 0) if has_split_columns(files) else files


def extract_name() -> Column:
    """Derive the extract name from ``file_name``. A non-shard file is its own extract."""
    suffix_pattern = r"(?s)_part(?=_)(?!.*_part_).*\z|\.csv\z"
    return F.regexp_replace("file_name", suffix_pattern, "").alias("extract_name")


def increment_name(entity: str, pulled_at: datetime) -> str:
    return f"{entity}_inc_{as_utc(pulled_at):%Y%m%dT%H%M%SZ}"


def increment_time() -> Column:
    """Parse the pull timestamp from ``extract_name``; null for a full extract."""
    timestamp_text = F.regexp_extract("extract_name", r"_inc_(\d{8}T\d{6}Z)\z", 1)
    return F.try_to_timestamp(timestamp_text, F.lit("yyyyMMdd'T'HHmmssX"))


def filter_by_extract(files: DataFrame, name: str) -> DataFrame:
    """Return the files of one extract. The prefix predicate is pushed down to the scan."""
    return files.filter(F.col("file_name").startswith(name) & (extract_name() == name))


def filter_increments(files: DataFrame, table: Table) -> DataFrame:
    return files.filter(F.col("file_name").startswith(f"{table.entity}_inc_"))


@cache
def _apply_to_column(function: Callable[[Column], Column], column: str) -> Column:
    return function(F.col(column))


def with_header(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "header", _apply_to_column(csv_text.header_cells, "file_bytes")
    )


def split_csv_rows(files: DataFrame) -> DataFrame:
    """Explode files into CSV rows with ``row_text`` and ``row_no``; the header is row 1.

    ``logical_rows`` is the row count of the file or split. An empty file yields one row with no
    text, and every split repeats row 1.
    """
    row_index = F.col("row_no").cast("long")
    if has_split_columns(files):
        row_index += F.when(row_index > 0, F.col("rows_before")).otherwise(0)
    with_rows = files.withColumn(
        "_rows", _apply_to_column(csv_text.split_rows, "file_bytes")
    )
    return (
        with_rows.withColumn("logical_rows", F.size("_rows").cast("long"))
        .select("*", F.posexplode_outer("_rows").alias("row_no", "row_text"))
        .withColumn("row_no", row_index + 1)
        .drop("file_bytes", "_rows")
    )


def with_cells(rows: DataFrame) -> DataFrame:
    """Split ``row_text`` into ``cells``.

    The ``explode`` acts as an optimization barrier. The optimizer would inline an ordinary
    expression into every filter on a cell, splitting each row repeatedly.
    """
    return rows.withColumn(
        "cells", F.explode(F.array(_apply_to_column(csv_text.split_cells, "row_text")))
    )


def is_data_row() -> Column:
    return F.col("row_no") > 1


def parse_typed_rows(files: DataFrame, table: Table, **metrics: Column) -> DataFrame:
    """Parse the data rows of ``files`` into the schema of ``table``.

    Cells are resolved against each file's own header, so column order does not matter and missing
    cells are null. The output also includes ``file_name``, ``row_no``, ``row_text``,
    ``wrong_width`` and any ``metrics`` computed from ``cells``.
    """
    indices = F.transform(
        F.lit(table.headers), lambda name: F.array_position("header", name) - 1
    )
    layout_columns = {"width": F.size("header"), "places": indices.cast("array<int>")}
    with_layout = with_header(files).withColumns(layout_columns).drop("header")
    rows = with_cells(split_csv_rows(with_layout).filter(is_data_row()))
    timestamps, typed_columns = _build_typed_columns(table)
    wrong_width = (F.size("cells") != F.col("width")).alias("wrong_width")
    rows = rows.withColumns({"instants": timestamps, **metrics})
    return rows.select(*typed_columns, *FILE_ORDER, "row_text", wrong_width, *metrics)


@cache
def _build_typed_columns(table: Table) -> tuple[Column, list[Column]]:
    """Build the ``instants`` array of parsed timestamps and the typed columns that read from it.

    Timestamp parsing is a large expression, so all timestamp columns share one copy of it.
    """
    cells = {
        field: F.get("cells", F.get("places", i))
        for i, field in enumerate(table.fields)
    }
    time_fields = [field for field in table.fields if field.kind is Kind.TIME]

    def parse_field(field: Field) -> Column:
        if field in time_fields:
            return F.get("instants", time_fields.index(field))
        return csv_text.parse_cell(cells[field], field)

    timestamps = F.transform(
        F.array(*(cells[field] for field in time_fields)), times.parse_iso_time
    )
    return timestamps, [parse_field(field).alias(field.name) for field in table.fields]


def format_csv_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Serialize rows to CSV ``row_text``, dropping extra columns and leaving missing ones empty."""
    missing = {
        f.name: F.lit(None).cast(f.type)
        for f in table.fields
        if f.name not in rows.columns
    }
    return rows.withColumns(missing).select(
        csv_text.format_row(table).alias("row_text")
    )


def write_shards(
    rows: DataFrame,
    table: Table,
    path: str,
    extract: str,
    stats_path: str,
    shard_size: int | None = SHARD_SIZE,
    step: int = 1,
) -> None:
    """Write ``rows`` as CSV shards to ``path``, and per-shard stats as Parquet to ``stats_path``.

    Each task names and writes its own files and computes their stats, so no shuffle or listing is
    needed. File names sort by ``step``, then by row order. The stats act as the task's commit
    message: Spark keeps only those from the successful attempt. If ``shard_size`` is None, one
    task writes a single file. Empty input produces one header-only file.
    """
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    folder.make()
    header = csv_text.BYTE_ORDER_MARK + ",".join(table.headers) + csv_text.LINE_END
    write_partition = partial(
        shard_files.write_shards,
        address=folder.address(),
        extract=extract,
        step=step,
        header=header.encode(),
        shard_size=(
            None if shard_size is None else validate_positive(shard_size, "shard_size")
        ),
    )

    def write_lines(lines: DataFrame) -> None:
        stats = lines.toDF("line").mapInArrow(write_partition, SHARD_STATS_SCHEMA)
        stats.withColumn("header", F.lit(table.headers)).write.parquet(
            stats_path, "append"
        )

    line = F.concat("row_text", F.lit(csv_text.LINE_END)).cast("binary")
    lines = format_csv_rows(rows, table).select(line)
    write_lines(lines.coalesce(1) if shard_size is None else lines)
    # Non-empty input nearly always produces the first task's first shard, so this saves a job.
    has_first_shard = folder.exists(shard_files.shard_name(extract, step, 0, 1))
    if not has_first_shard and read_shard_stats(spark, stats_path).isEmpty():
        write_lines(spark.range(1, numPartitions=1).select(F.lit(b"")))


def read_shard_stats(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the stats and ``header`` recorded for each shard at write time."""
    schema = f"{SHARD_STATS_SCHEMA}, header array<string>"
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def archive_shards(folder: Folder, extract: str, shelf: str = "") -> None:
    """Rename an extract's shards in ``folder`` with a suffix that loaders ignore.

    Listing and renaming run on the executors. If ``shelf`` names a subfolder (with a trailing
    slash), the shards are also moved there.
    """
    if not folder.has_any(f"{extract}_part_*.csv"):
        return
    folder.make(shelf)
    uri = folder.address()
    single_partition = folder.spark.range(1, numPartitions=1)
    listing = single_partition.mapInArrow(
        partial(shard_files.list_names, address=uri), "name string"
    )
    files = filter_by_extract(listing.toDF("file_name"), extract)
    outdated = stage(files.filter(F.col("file_name").rlike(r"_part_\d+\.csv\z")))
    repartitioned = outdated.rows.repartition(
        max(1, math.ceil(outdated.count / RENAMES_PER_TASK))
    )
    repartitioned.foreachPartition(
        partial(shard_files.retire_each, address=uri, shelf=shelf)
    )
