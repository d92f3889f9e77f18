"""Connected components of a graph by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (any one node of it) for every node of ``links`` (columns a, b, no nulls).

    In each round every node merges with whichever of itself and its neighbours has the least hash. Hashes
    change by round, so even a long chain shrinks by a constant share. At the end the
    merges are followed from the last round back to the first.
    """
    edges = materialize(links.union(links.select("b", "a")).distinct())
    merges: list[DataFrame] = []

    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(len(merges))), F.col(node).alias("node"))

    while True:
        into = edges.groupBy("a").agg(F.min(rank("b")).alias("least"))
        into = materialize(into.select(F.col("a").alias("node"), F.least("least", rank("a"))["node"].alias("component")))
        merges.append(into)
        edges = materialize(
            edges.join(into.select(F.col("node").alias("a"), F.col("component").alias("from")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("component").alias("to")), "b")
            .where("from != to").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
        if edges.isEmpty():
            break
    found = merges[-1]
    for earlier in reversed(merges[:-1]):
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = earlier.join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found
