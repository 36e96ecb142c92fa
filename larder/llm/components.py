"""Connected components of links, in few rounds over distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.work_tables import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and the node itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = links.join(smallest, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)


def link_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each linked node.

    Alternates two steps until nothing changes: a node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are (Kiveris et
    al., 2014). Each round at least halves the longest way to a root, more or
    less, and no round makes more links than there were.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = stored(edges, "components"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(both, larger_only=True).where("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_towards_smallest(down, larger_only=False).where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
