"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes, which takes about as many rounds as the
    logarithm of the longest path: first every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller ones over. Only minima are
    gathered per node, so a node with very many neighbours is no burden.
    """
    both = edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    )
    links = stored(both.distinct(), "links")
    while True:
        around = links.union(links.select(F.col("to"), F.col("node")))
        smallest = around.groupBy("node").agg(F.min("to").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        large = (
            links.withColumnRenamed("node", "other")
            .join(smallest.withColumnRenamed("node", "to"), "to")
            .select(F.col("other").alias("node"), F.col("least").alias("to"))
        )
        large = large.distinct()
        down = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(down, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("least").alias("to")),
                    F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
                )
            ).alias("link")
        )
        following = stored(small.select("link.*").where("node != to").distinct(), "links")
        if _same(links, following):
            break
        links = following
    roots = links.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return links.select("node", F.col("to").alias("component")).union(roots)


def _same(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by count and sums of hashes."""
    sums = [
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")),
        ).first()
        for df in (one, other)
    ]
    return sums[0] == sums[1]
