"""Stationary importance (PageRank) of courses in the weighted transition graph.

Power iteration on DataFrames: every step joins the rank vector to the edge
list and sums contributions per target. Mass held by nodes without out-edges is
spread evenly, so ranks always sum to 1. Every step is written as a reliable
checkpoint, so plans stay flat and a lost executor recomputes at most one step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root


def course_rank(
    transitions: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 300,
    edges_per_partition: int = 1_000_000,
) -> DataFrame:
    """Rank of each course in the graph of transitions without self pairs.

    ``transitions`` has from_course, to_course, transitions. Iterates until the
    L1 change of the rank vector is below ``tol``.
    """
    spark = transitions.sparkSession
    checkpoint_root(spark)
    edges = transitions.where(F.col("from_course") != F.col("to_course")).select(
        F.col("from_course").alias("src"), F.col("to_course").alias("dst"), F.col("transitions").cast("double").alias("w")
    ).checkpoint()
    nodes = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    # Partitioned by target once, so summing contributions per target needs no shuffle in any step.
    n_edges = edges.count()
    probs = probs.repartition(max(1, math.ceil(n_edges / edges_per_partition)), "dst").checkpoint()
    nodes = (
        nodes.join(out_weight.select(F.col("src").alias("v"), F.lit(False).alias("dangling")), "v", "left")
        .select("v", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "course_id int, rank double")
    rank = nodes.select("v", "dangling", F.lit(1.0 / n).alias("r")).checkpoint()
    dangling_mass = float(rank.where("dangling").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0])
    base = (1.0 - damping) / n
    for i in range(max_iter):
        contrib = probs.join(rank, rank["v"] == probs["src"]).groupBy("dst").agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        step = rank.join(contrib, rank["v"] == contrib["dst"], "left").select(
            "v",
            "dangling",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("r"),
            F.col("r").alias("prev"),
        )
        # One job per step: write the new vector (cutting the lineage) and observe its
        # change and the mass on dangling nodes on the way.
        observation = Observation(f"rank_step_{i}")
        rank = (
            step.observe(
                observation,
                F.sum(F.abs(F.col("r") - F.col("prev"))).alias("delta"),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0)).alias("dm"),
            )
            .select("v", "dangling", "r")
            .checkpoint()
        )
        stats = observation.get
        dangling_mass = float(stats["dm"])
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"the ranks still change by {stats['delta']} after {max_iter} steps")
    return rank.select(F.col("v").cast("int").alias("course_id"), F.col("r").alias("rank"))
