"""Exact integer percentiles for groups too large to sort in one task.

Spark's ``percentile`` and ``median`` hold each group's values in one task's memory. This module
counts distinct values first, then computes cumulative counts at two levels: across blocks of
adjacent values, and within each block. A window partition holds at most one block, or one row
per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.rates import integer_divide
from leadlake.operators.joins import join_null_safe

BLOCK_BITS = 12


def compute_cumulative_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts per group and value, the input to this module's aggregates.

    ``copies`` is the value's frequency, ``through`` its inclusive cumulative count within the
    group, and ``valued`` the group's non-null count. Null gets a row but does not contribute to
    the cumulative counts.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("copies"))
    counts_df = counts_df.withColumns(
        {
            "_block": F.shiftright(value_col, BLOCK_BITS),
            "_places": F.when(F.isnotnull(value_col), F.col("copies")).otherwise(0),
        }
    )
    block_keys = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    blocks_df = counts_df.groupBy(*block_keys).agg(F.sum("_places").alias("size"))
    blocks_df = blocks_df.select(
        *block_keys,
        (F.sum("size").over(group_window.orderBy("_block")) - F.col("size")).alias(
            "_before"
        ),
        F.sum("size").over(group_window).alias("valued"),
    )
    block_running_count = F.sum("_places").over(
        Window.partitionBy(*block_keys).orderBy(value_col)
    )
    return join_null_safe(counts_df, blocks_df, block_keys).select(
        *group_cols,
        value_col,
        "copies",
        (F.col("_before") + block_running_count).alias("through"),
        "valued",
    )


def _value_at(value_col: str, index: Column) -> Column:
    return F.min(F.when(F.col("through") > index, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the sorted value at zero-based index ``floor(n * percent / 100)``."""
    return _value_at(value_col, integer_divide(F.col("valued") * percent, F.lit(100)))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for an even count."""
    lower_median = _value_at(value_col, integer_divide(F.col("valued") - 1, F.lit(2)))
    return (lower_median + percentile(value_col, 50)) / 2
