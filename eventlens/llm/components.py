"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored


def _to_smallest(links: DataFrame, strictly_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    With ``strictly_smaller``, only neighbours below the node are looked at,
    otherwise only those above it are linked anew.
    """
    if strictly_smaller:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = links.union(links.select("b", "a"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if strictly_smaller:
        again = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        again = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return again.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a smaller one.

    ``links`` has two columns of longs. Alternates the "large star" and "small
    star" steps, in which nodes are linked to their smallest neighbour, until
    the links no longer change; the rounds grow with the logarithm of the
    longest path. Each step aggregates before it shuffles and never gathers
    the neighbours of a node.
    """
    a, b = links.columns
    now = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct(), "components")
    seen = None
    while True:
        now = stored(_to_smallest(_to_smallest(now, False), True), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
