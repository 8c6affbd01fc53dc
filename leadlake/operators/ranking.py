"""Top-k selection and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.joins import join_null_safe
from leadlake.session import checkpoint

Order = Sequence[Column | str]

# Salt buckets per group, used when Spark would not apply the group limit before the shuffle.
GROUP_SALT_BUCKETS = 1_024


def top_k(df: DataFrame, order_by: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank_col`` column.

    Each task keeps its local top ``k``, so the ranking window processes only the returned rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int, salt_by: str
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered by ``row_no``.

    Avoids shuffling a whole group to one task. Spark applies the group limit before the shuffle
    only for small ``k``. For larger ``k``, groups are salted with a hash of ``salt_by`` and each
    bucket is limited first.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_no = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("row_no", row_no).filter(F.col("row_no") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, group_col, F.pmod(F.xxhash64(salt_by), GROUP_SALT_BUCKETS)
        )
    return rank_and_limit(df, group_col)


def mark_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Add a ``rank_col`` column that ranks the top ``k`` rows and is null for all others.

    ``df`` is evaluated twice, so checkpoint it first if it is expensive to compute.
    """
    ranks_df = top_k(df, order_by, k, rank_col).select(*keys, rank_col)
    return join_null_safe(df, F.broadcast(ranks_df), keys, "left")


def add_row_numbers(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Number all rows from 1 without a single-partition sort. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted within partitions. A row's number is its position in its
    partition plus the sizes of all preceding partitions. The checkpoint fixes the partition
    boundaries so both sides of the join see the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which bounds the size of both the window and the broadcast.
    sizes_df = indexed_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    offsets_df = sizes_df.select("_range", offset.alias("_shift"))
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
