"""Batch and streaming readers for landed Parquet data: pages, shards and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from leadlake.sources.files import Folder

# With this many splits per core, a scan saturates the cluster without repartitioning.
ENOUGH_SPLITS_PER_CORE = 4


def read_landed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    spread_by: str | None = None,
) -> DataFrame:
    """Read Parquet data with an explicit schema.

    Set ``spread_by`` to a repartition key when each row holds a whole page or file. Parsing such
    rows costs far more than reading them, and they are clustered by entity, so a small table would
    leave most cores idle. Small tables are therefore repartitioned; large ones skip the shuffle.
    """
    df = spark.read.schema(schema).parquet(path)
    return _repartition_if_needed(df, df, spread_by)


def stream_landed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Read Parquet files as a stream, oldest first. See :func:`read_landed`."""
    static_df = spark.read.schema(schema).parquet(path)
    reader = create_file_stream_reader(spark, files_per_batch).schema(schema)
    if Folder(spark, path).is_file():
        # A streaming source requires a directory or a glob, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return _repartition_if_needed(reader.parquet(path), static_df, spread_by)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that includes files of any age.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _repartition_if_needed(
    rows: DataFrame, scan_df: DataFrame, key: str | None
) -> DataFrame:
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if key and scan_df.rdd.getNumPartitions() < ENOUGH_SPLITS_PER_CORE * num_cores:
        return rows.repartition(num_cores, key)
    return rows
