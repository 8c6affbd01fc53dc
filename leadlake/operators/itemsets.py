"""Frequent itemset mining over baskets of items, such as the tags of a contact.

Enumerating all combinations per basket causes a combinatorial explosion on large baskets. Both
algorithms here are exact and prune candidates using the Apriori property: an itemset is never
more frequent than any of its subsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import join_skewed
from leadlake.operators.ranking import top_k
from leadlake.session import checkpoint, stage

# Maximum number of filter items to inline as literals in the query plan; larger sets use a join.
MOST_INLINE_ITEMS = 256


def find_top_pairs(baskets: DataFrame, k: int, min_count: int = 1) -> DataFrame:
    """Return the ``k`` most frequent pairs in ``items``, a column of arrays of distinct strings.

    The output columns are ``pair_rank, item_a, item_b, baskets``. The first pass counts pairs among
    the most frequent items. Its k-th highest count is a lower bound for any top-k pair, and thus
    for both of that pair's items. A second pass runs only if additional items meet this bound.
    """
    item_counts = checkpoint(
        _count_items(baskets).filter(F.col("baskets") >= min_count)
    )
    num_seed_items = 2 * math.ceil(math.sqrt(2 * k) + 1)
    seed_items = item_counts.orderBy(F.desc("baskets"), "item").limit(num_seed_items)
    top_pairs = checkpoint(_find_top_pairs_among(baskets, seed_items, k, min_count))

    kth_pair = top_pairs.filter(F.col("pair_rank") == k).first()
    candidate_items = item_counts.filter(
        F.col("baskets") >= (kth_pair["baskets"] if kth_pair else min_count)
    )
    if candidate_items.count() <= num_seed_items:
        return top_pairs
    return _find_top_pairs_among(baskets, candidate_items, k, min_count)


def _find_top_pairs_among(
    baskets: DataFrame, items: DataFrame, k: int, min_count: int
) -> DataFrame:
    pairs = _extend_itemsets(_extend_itemsets(_aggregate_baskets(baskets, items, ())))
    grouped = pairs.groupBy(
        F.get("items", 0).alias("item_a"), F.get("items", 1).alias("item_b")
    )
    frequent_pairs = grouped.agg(F.sum("baskets").alias("baskets")).filter(
        F.col("baskets") >= min_count
    )
    return top_k(
        frequent_pairs, [F.desc("baskets"), "item_a", "item_b"], k, "pair_rank"
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_share: float, measures: Sequence[str] = ()
) -> DataFrame:
    """Return all itemsets of two or more items with a support of at least ``min_share``.

    Support is the fraction of non-empty baskets containing the itemset. Each output row has the
    sorted ``items``, the number of ``baskets`` containing them, and the sum of each ``measures``
    column over those baskets. Each level extends only the frequent itemsets, by one item.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1; got {min_share}")
    staged = stage(baskets)
    baskets = staged.rows
    (non_empty_count,) = staged.measure(F.count_if(F.array_size("items") > 0))
    is_frequent = F.col("baskets") >= math.ceil(
        Fraction(str(min_share)) * non_empty_count
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("baskets", *measures)]

    frequent_items = checkpoint(_count_items(baskets).filter(is_frequent))
    prefixes = _extend_itemsets(_aggregate_baskets(baskets, frequent_items, measures))
    levels = []
    while True:
        candidates = stage(
            _extend_itemsets(prefixes).groupBy("items", "rest").agg(*sum_exprs)
        ).rows
        level = stage(candidates.groupBy("items").agg(*sum_exprs).filter(is_frequent))
        levels.append(level.rows)
        # Stop if the next level must be empty: a frequent (n + 1)-itemset needs n + 1 frequent n-itemsets.
        if level.count <= len(levels) + 1:
            return reduce(DataFrame.unionByName, levels)
        extendable = candidates.filter(F.size("rest") > 0)
        prefixes = join_skewed(
            extendable, level.select("items"), "items", ["rest"], "left_semi"
        )


def _count_items(baskets: DataFrame) -> DataFrame:
    items = baskets.select(F.explode_outer("items").alias("item"))
    return items.groupBy("item").agg(F.count("item").alias("baskets")).dropna()


def _aggregate_baskets(
    baskets: DataFrame, wanted: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Filter each basket to the ``wanted`` items, then aggregate identical baskets into one row.

    Each row is an initial search state: an empty ``items`` prefix and the sorted items in ``rest``.
    """
    item_rows = wanted.select("item").take(MOST_INLINE_ITEMS + 1)
    if len(item_rows) <= MOST_INLINE_ITEMS:
        inline_items = F.lit([row["item"] for row in item_rows]).cast("array<string>")
        filtered = baskets.select(
            F.array_intersect(inline_items, "items").alias("rest"), *measures
        )
        filtered = filtered.withColumn("baskets", F.lit(1))
    else:
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        distinct_baskets = baskets.groupBy("items").agg(
            F.count("*").alias("baskets"), *sum_exprs
        )
        distinct_baskets = stage(
            distinct_baskets.withColumn("basket", F.monotonically_increasing_id())
        ).rows
        exploded = distinct_baskets.withColumn("item", F.explode("items")).drop("items")
        matched = join_skewed(
            exploded, wanted.select("item"), "item", ["basket"], "left_semi"
        )
        # Each collected list is a subset of one input row's array, so it fits in task memory.
        filtered = matched.groupBy("basket", "baskets", *measures).agg(
            F.collect_list("item").alias("rest")
        )
    aggregated = filtered.groupBy(F.sort_array("rest").alias("rest")).agg(
        *(F.sum(name).alias(name) for name in ("baskets", *measures))
    )
    return aggregated.withColumn("items", F.array().cast("array<string>"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one extended itemset per item in ``rest``; the items after it become the new ``rest``."""
    passthrough_cols = [
        name for name in itemsets.columns if name not in ("items", "rest")
    ]
    exploded = itemsets.select("*", F.posexplode_outer("rest").alias("_at", "_item"))
    return exploded.filter(F.isnotnull("_at")).select(
        F.array_append("items", F.col("_item")).alias("items"),
        F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"),
        *passthrough_cols,
    )
