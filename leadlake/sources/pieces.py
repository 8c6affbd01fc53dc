"""Parallel reader for CSV files of any size.

A line feed terminates a row only outside quotes, and the quote state is unknown at an arbitrary
offset. Each byte range is therefore first scanned for every possible initial parser state. A prefix
scan over these summaries then resolves each range's actual state, first row and first row number.

The resulting splits are aligned to row boundaries. Each starts with the file's header, so it parses
as a standalone shard. Two extra columns locate it in the file: ``lent_bytes`` (the size of the
prepended header) and ``rows_before`` (the number of preceding data rows).

Manifests only need file-level statistics: header, line count, size and checksum.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leadlake.params import validate_positive
from leadlake.session import stage
from leadlake.sources import shards
from leadlake.sources.files import HADOOP_S3_SCHEME_PATTERN
from leadlake.tasks import csv_ranges

PIECE_BYTES = 8 << 20


def read_file_splits(
    spark: SparkSession,
    *paths: str,
    piece_bytes: int = PIECE_BYTES,
    with_empty: bool = True,
    named: str = "*.csv",
) -> DataFrame:
    """Read files like :func:`~leadlake.sources.shards.read_shard_files`, splitting large ones.

    Audits and loads produce the same rows, row numbers and findings as for unsplit files. Only a
    single row has to fit in memory.
    """
    if not paths:
        return shards.read_shard_files(spark)
    found = shards.find_files(spark, *paths, named=named)
    is_large = F.col("length") > validate_positive(piece_bytes, "piece_bytes")
    (n_ranges,) = (
        found.where(is_large).agg(F.sum(F.ceil(F.col("length") / piece_bytes))).first()
    )
    small_files = shards.drop_listing_columns(found.where(~is_large))
    if with_empty:
        small_files = small_files.unionByName(shards.list_empty_files(found))
    if not n_ranges:
        return small_files
    zero_offsets = dict.fromkeys(shards.SPLIT_POSITION_COLUMNS, F.lit(0).cast("long"))
    splits = _split_files(found.where(is_large), piece_bytes, n_ranges)
    return small_files.withColumns(zero_offsets).unionByName(splits)


def read_file_stats(
    spark: SparkSession, *paths: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Return one row per file, regardless of size, for building and verifying manifests.

    For large files, ``file_bytes`` holds only the header row and ``outline`` holds the statistics.
    """
    if not paths:
        return shards.read_shard_files(spark)
    found = shards.find_files(spark, *paths)
    is_large = F.col("length") > validate_positive(piece_bytes, "piece_bytes")
    small_files = shards.drop_listing_columns(found.where(~is_large)).unionByName(
        shards.list_empty_files(found)
    )
    large_files = found.where(is_large).select(
        "file_name", "modified_at_utc", _normalized_uri()
    )
    if not (n_large := large_files.count()):
        return small_files
    stats_type = to_arrow_type(StructType.fromDDL(csv_ranges.FILE_STATS_SCHEMA))

    @F.arrow_udf(csv_ranges.FILE_STATS_SCHEMA)
    def compute_stats(uris: pa.Array) -> pa.Array:
        stats = [
            csv_ranges.compute_file_stats(uri, piece_bytes) for uri in uris.to_pylist()
        ]
        return pa.array(stats, stats_type)

    large_file_stats = (
        large_files.repartitionByRange(n_large, "address")
        .select(
            "file_name", "modified_at_utc", compute_stats("address").alias("outline")
        )
        .withColumn("file_bytes", F.col("outline.header_row"))
    )
    return small_files.unionByName(large_file_stats, allowMissingColumns=True)


def _normalized_uri() -> Column:
    return F.regexp_replace("uri", HADOOP_S3_SCHEME_PATTERN, "s3:").alias("address")


def _split_files(found: DataFrame, piece_bytes: int, n_ranges: int) -> DataFrame:
    def iter_rows(*columns: pa.Array):
        return zip(*(column.to_pylist() for column in columns), strict=True)

    @F.arrow_udf(csv_ranges.RANGE_SCAN_SCHEMA)
    def scan_ranges(uris: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        field_names = ("state", "rows", "first_end", "last_end")
        scans = [csv_ranges.scan_range(*row) for row in iter_rows(uris, starts, ends)]
        return pa.array(
            scans, pa.list_(pa.struct(dict.fromkeys(field_names, pa.int64())))
        )

    @F.arrow_udf("binary")
    def read_splits(
        uris: pa.Array, header_sizes: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = iter_rows(uris, header_sizes, starts, ends)
        chunks = (
            csv_ranges.read_ranges(uri, (0, n), (lo, hi)) for uri, n, lo, hi in rows
        )
        return pa.array(map(b"".join, chunks), pa.binary())

    file_metadata = F.struct(_normalized_uri(), "file_name", "modified_at_utc")
    size, start = F.col("length"), F.col("start")
    ranges = found.select(
        file_metadata.alias("file"),
        size.alias("size"),
        F.explode(F.sequence(F.lit(0), size - 1, F.lit(piece_bytes))).alias("start"),
    ).withColumn("end", F.least(start + piece_bytes, "size"))
    file_type = ranges.schema["file"].dataType.simpleString()
    split_schema = f"file {file_type}, {csv_ranges.SPLIT_SCHEMA}"
    splits = stage(
        ranges.repartition(n_ranges)
        .withColumn("survey", scan_ranges("file.address", "start", "end"))
        .repartition("file.address")
        .sortWithinPartitions("file.address", "start")
        .mapInArrow(csv_ranges.chain_ranges, split_schema)
    )
    # One split per task bounds memory use. Read the bytes last so file name filters can skip I/O.
    return splits.rows.repartitionByRange(splits.count, "file.address", "start").select(
        "file.file_name",
        "file.modified_at_utc",
        read_splits("file.address", "lent_bytes", "start", "end").alias("file_bytes"),
        *shards.SPLIT_POSITION_COLUMNS,
    )
