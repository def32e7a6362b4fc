"""Connected components of links between long ids, on Spark and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from gatekeep.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b): root is the smallest node it reaches, itself left out.

    Links turn into stars around the smallest node: each round points every
    node's larger neighbours, then its smaller ones, at the smallest of them.
    Each round is written to the shared scratch folder, so a lost executor
    costs one round's work at most.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")
    edges = links.selectExpr("greatest(a, b) node", "least(a, b) root").where("node > root").distinct()

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema("node long, root long").parquet(f"{folder}/{name}")

    edges, step = written(edges, "links"), 0
    while not _is_stars(edges):
        both = edges.unionByName(edges.selectExpr("root node", "node root"))
        lowest = both.groupBy("node").agg({"root": "min"}).selectExpr("node", "least(node, `min(root)`) lowest")
        edges = both.where("root > node").join(lowest, "node").selectExpr("root node", "lowest root").distinct()
        lowest = edges.groupBy("node").agg({"root": "min"}).withColumnRenamed("min(root)", "lowest")
        below = edges.join(lowest, "node").selectExpr("stack(2, root, lowest, node, lowest) as (node, root)")
        step += 1
        edges = written(below.where("node > root").distinct(), f"round-{step}")
    return edges


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, which has none itself."""
    ends = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) as (node, below, above)")
    uses = ends.groupBy("node").agg({"below": "sum", "above": "max"})
    return uses.where("`sum(below)` > 1 or `sum(below)` = 1 and `max(above)` = 1").isEmpty()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each entry the index of its set's first member) after joining a[i] with b[i]."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, further := labels[labels]):
            labels = further
