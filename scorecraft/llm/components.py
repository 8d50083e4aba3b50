"""Connected components of a link table, on Spark and within one block of a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining left[i] with right[i]: each group takes its smallest member's index."""
    while len(left):
        low = np.minimum(labels[left], labels[right])
        merged = labels.copy()
        for side in (left, right):
            np.minimum.at(merged, labels[side], low)
            np.minimum.at(merged, side, low)
        merged = merged[merged]
        if np.array_equal(merged, labels):
            break
        labels = merged
    while not np.array_equal(labels, labels[labels]):
        labels = labels[labels]
    return labels


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of `links` (a, b): component is the smallest node reachable.

    Alternates large-star and small-star steps: each replaces a node's links by links to its smallest
    neighbour, so the table never grows and long chains shrink in a logarithmic number of rounds.
    Each round is written out, which bounds the plan and survives lost executors. Self-links, nulls
    and repeated links are ignored.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    table = scratch.save(links.where("a <> b").select(*ordered(F.col("a"), F.col("b"))).distinct())
    state = None
    while True:
        digest = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = digest
        both = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        done, table = table, scratch.save(small.select("x.a", "x.b").where("a <> b").distinct())
        scratch.drop(done)
