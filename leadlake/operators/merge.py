"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.session import StagedDataset

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"

Key = str | Sequence[str]
Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, key: Key, order_by: Order, count_col: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    If given, ``count_col`` names an output column holding each key's input row count.

    Uses an aggregate rather than a window: partial aggregation emits one row per key per task,
    so even a key with millions of duplicates does not skew the shuffle.
    """
    return _pick_per_key(df, key, F.min_by, order_by, count_col)


def last_per_key(df: DataFrame, key: Key, order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``."""
    return _pick_per_key(df, key, F.max_by, order_by, None)


def _pick_per_key(
    df: DataFrame,
    key: Key,
    agg_func: Callable[..., Column],
    order_by: Order,
    count_col: str | None,
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    value_struct = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row"),
        F.count("*").alias("_count"),
    )
    return deduplicated_df.select(
        *keys, "_row.*", *([F.col("_count").alias(count_col)] if count_col else [])
    )


def find_existing_keys(
    batch: StagedDataset, target_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the keys in ``batch`` that exist in ``target_df``. Both must have one row per key.

    For a small batch, even a very large target table is only scanned, never shuffled.
    """
    batch_keys_df = batch.for_join(batch.rows.select(*keys))
    return batch.for_join(
        target_df.select(*keys).join(batch_keys_df, list(keys), "left_semi")
    )


def filter_new_rows(
    batch: StagedDataset, target_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target_df``."""
    existing_keys_df = (
        find_existing_keys(batch, target_df, *keys)
        if batch.is_small
        else target_df.select(*keys)
    )
    return batch.rows.join(existing_keys_df, list(keys), "left_anti")


def upsert(target_df: DataFrame, batch: StagedDataset, key: str) -> DataFrame:
    """Return ``target_df`` with ``batch`` upserted by key. Matched rows are replaced in full."""
    unchanged_df = target_df.join(
        batch.for_join(batch.rows.select(key)), key, "left_anti"
    )
    return unchanged_df.unionByName(batch.rows.select(*target_df.columns))


def classify_upserts(
    batch: StagedDataset, existing_keys_df: DataFrame, key: str
) -> StagedDataset:
    """Label each batch key ``replaced`` if it is in ``existing_keys_df``, otherwise ``inserted``."""
    replaced_df = batch.for_join(
        existing_keys_df.select(key, F.lit(REPLACED).alias("outcome"))
    )
    outcomes_df = (
        batch.rows.select(key)
        .join(replaced_df, key, "left")
        .fillna(INSERTED, "outcome")
    )
    return StagedDataset(outcomes_df, batch.count)
