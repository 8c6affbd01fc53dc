"""Join helpers for skewed keys, null keys, lookups and single-row aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.session import StagedDataset, checkpoint

# Session config key and default for the target number of rows per salt bucket.
ROWS_PER_SALT_BUCKET_SETTING = "spark.leadlake.hotKey.rowsPerSlice"
ROWS_PER_SALT_BUCKET = 50_000
MOST_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 50_000


def salt_bucket_count(spark: SparkSession, n_rows: Column) -> Column:
    """Return the number of salt buckets for a key with ``n_rows`` rows."""
    rows_per_bucket = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(ROWS_PER_SALT_BUCKET))
    )
    return F.least(F.ceil(n_rows / rows_per_bucket), F.lit(MAX_SALT_BUCKETS))


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame | StagedDataset,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` with one row per key, salting hot keys to avoid skew.

    A staged lookup that is known to be small is broadcast. Otherwise each key is split into salt
    buckets based on its row count, and its lookup row is replicated once per bucket. The salt is
    a hash of the ``spread_by`` columns, so they must distinguish rows that share a join key.

    The hot key list is broadcast, so it is limited to the most frequent keys. Other keys join
    unsalted: the list affects only partitioning, never the result. ``strategy`` is a hint for the
    salted join, such as ``shuffle_hash``.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle
    and no downstream operator needs the join's partitioning. Salting works anywhere in a plan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows of a hot key")
    if isinstance(lookup, StagedDataset):
        if lookup.is_small:
            return rows.join(F.broadcast(lookup.rows), key, how)
        lookup = lookup.rows
    hot_keys_df = (
        rows.groupBy(key)
        .agg(salt_bucket_count(rows.sparkSession, F.count("*")).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), key)
        .limit(MOST_HOT_KEYS)
    )
    bucket_count = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_null_safe(df, F.broadcast(hot_keys_df), [key], "left")
        return joined_df.select(*df.columns, salt.alias("_slice"))

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*spread_by), bucket_count))
    replicated_df = add_salt(lookup, F.explode(F.sequence(F.lit(0), bucket_count - 1)))
    if strategy:
        replicated_df = replicated_df.hint(strategy)
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, matching how ``groupBy`` treats nulls."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def look_up(
    small_df: DataFrame, table: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left-join a top-k result of up to ``max_rows`` rows to a large table with one row per key.

    Spark cannot broadcast the preserved side of a left join and would shuffle the whole table.
    Pre-filtering the table with a broadcast semi-join requires only a scan.
    """
    small_df = checkpoint(small_df).limit(max_rows)
    matched_df = table.join(F.broadcast(small_df.select(key)), key, "left_semi")
    return small_df.join(F.broadcast(matched_df), key, "left")


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates with different columns into one row, without a cross join."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregate_dfs
    )
    return union_df.agg(*(F.max(column).alias(column) for column in union_df.columns))


def with_totals(rows: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Append the columns of the single-row aggregate ``totals_df`` to every row.

    A scalar subquery preserves the input partitioning, whereas an unpartitioned window would move
    all rows to a single partition.
    """
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")
