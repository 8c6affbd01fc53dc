"""Connected components using iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each pass, every node merges into the minimum of its neighbourhood under a pseudo-random
ordering. On average the graph shrinks by a constant fraction per pass, regardless of topology,
so even a long chain converges in O(log n) passes, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import join_skewed
from leadlake.session import StagedDataset, stage


def connected_components(edges_df: DataFrame) -> StagedDataset:
    """Return ``node, component`` labels for an undirected edge list (``a``, ``b``).

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    """
    label_history = []
    while (graph := stage(_normalise_edges(edges_df))).count:
        pass_labels = stage(
            _find_min_neighbours(graph.rows, pass_no=len(label_history))
        )
        label_history.append(pass_labels)
        # Relabelling one endpoint can create many duplicate edges; add a hash to salt the next join.
        edges_df = graph.rows.withColumn("edge", F.xxhash64("a", "b"))
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, pass_labels, "a"), pass_labels, "b"
        )

    if not label_history:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Resolve labels in reverse pass order so the large early passes are each joined only once.
    labels = label_history.pop()
    for pass_labels in reversed(label_history):
        labels = stage(_relabel_nodes(pass_labels.rows, labels, "component"))
    return labels


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(F.col("a") != F.col("b"))
    return non_loop_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours in this pass's hash order."""
    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(pass_no)).alias("place"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
    )
    return candidates_df.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, labels: StagedDataset, node_col: str) -> DataFrame:
    """Replace nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined_df = join_skewed(df, lookup, node_col, df.columns, "left")
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
