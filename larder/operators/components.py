"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.workspace import checkpointed


def _flattened(parents: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``parent`` up to the top, doubling the step each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        step = parents.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved"))
        parents = checkpointed(step)
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the name of its group, for every node in the links' two columns.

    Each node joins its smallest neighbour, groups shrink to single nodes, and the links
    that remain between them are followed in the same way. At least half of the
    linked nodes go in every round, so long chains take few.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    edges = checkpointed(pairs.union(pairs.select("b", "a")).distinct())
    groups = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        parents = _flattened(checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("parent"))))
        joined = groups.join(parents.select(F.col("node").alias("root"), "parent"), "root", "left")
        groups = checkpointed(joined.select("node", F.coalesce("parent", "root").alias("root")))
        for end in ("a", "b"):
            edges = edges.join(parents.select(F.col("node").alias(end), "parent"), end).drop(end).withColumnRenamed("parent", end)
        edges = checkpointed(edges.where("a <> b").select("a", "b").distinct())
    return groups
