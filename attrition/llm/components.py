"""Connected components for in-memory and distributed graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, xxhash64

from attrition.runtime import materialize


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the labels after adding the edges `(left, right)`. A label is the smallest node in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each integer `node` in the edges `(a, b)` with a `root` that identifies its component.

    Each iteration contracts every node into its minimum-hash neighbour and keeps the edges that still
    connect distinct nodes. Hashing makes long chains contract as fast as any other shape, so the number of
    iterations is logarithmic. High-degree nodes are pre-aggregated, and no join needs their edges in one task.
    """
    mappings = []
    edges_df = materialize(_deduplicate_edges(edges_df))
    while not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        roots_df = neighbours_df.groupBy("node").agg(
            min_by("neighbour", xxhash64("neighbour")).alias("root")
        )
        mappings.append(materialize(roots_df))
        edges_df = materialize(
            _deduplicate_edges(
                relabel(relabel(edges_df, "a", mappings[-1]), "b", mappings[-1])
            )
        )
    if not mappings:
        return edges_df.toDF("node", "root")
    roots_df = mappings.pop()
    while mappings:
        roots_df = relabel(mappings.pop(), "root", roots_df)
    return roots_df


def relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `roots_df` are left unchanged."""
    joined_df = df.join(
        roots_df.toDF("_node", "_root"), col(column) == col("_node"), "left"
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop(
        "_node", "_root"
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
