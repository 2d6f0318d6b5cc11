"""Connected components of a graph of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for links with columns a and b.

    Each round points every node at its smallest neighbour, follows the
    pointers twice, and merges what they join, so a component shrinks by half
    at least. Only links and nodes move through joins; none is gathered.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "pointers")
        for _ in range(2):
            onward = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            step = step.join(onward, "to").select("node", F.col("next").alias("to"))
        step = stored(step, "pointers")
        if labels is None:
            labels = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = stored(labels, "labels")
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
