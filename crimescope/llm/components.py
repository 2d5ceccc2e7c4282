"""Connected components of links, shared by the near-duplicate operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.session import checkpoint_root


def local_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index that each of `n` items reaches by the links between `left` and `right`."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) of every node in `links` (a, b: long).

    Each round lets a node and its parent adopt the smallest parent next to the node, then skips a
    generation, so that rounds grow with the logarithm of the longest chain.  All steps are joins and
    minima with partial aggregation; no task gathers a component.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter("a != b")
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("parent")).checkpoint()
    while True:
        near = (edges.join(parents.select(F.col("node").alias("b"), "parent"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("parent").alias("near")))
        best = parents.join(near, "node").withColumn("best", F.least("parent", "near"))
        adopted = best.groupBy(F.col("parent").alias("node")).agg(F.min("best").alias("adopted"))
        moved = best.join(adopted, "node", "left").select(
            "node", F.col("parent").alias("old"), F.least("best", "adopted").alias("parent")).checkpoint()
        above = moved.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = moved.join(above, "parent").select("node", "old", F.col("above").alias("parent")).checkpoint()
        if parents.filter("old != parent").isEmpty():
            return parents.select("node", F.col("parent").alias("component"))
        parents = parents.drop("old")
