"""Helpers for grouping near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from eventmart.sources.scratch import materialize


class UnionFind:
    """Vectorised union-find over the rows of one task.

    It lets a task emit one edge per row, to the row's root, instead of every matching pair.

    Attributes:
        roots: For each row, the smallest row index in its component.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_group(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a ``group`` column with the root of ``node_col`` in the materialised ``components``."""
    joined = df.join(components.toDF(node_col, "group"), node_col, "left")
    return joined.withColumn("group", coalesce("group", node_col))


def with_component_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the smallest id in each ``group``. Ungrouped rows get their own id."""
    component_ids = materialize(
        df.groupBy("group")
        .agg(F.min(id_col).alias("component_id"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    joined = df.join(component_ids, "group", "left")
    return joined.withColumn("component_id", coalesce("component_id", id_col))
