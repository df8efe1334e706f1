"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """`node` and `component` (its smallest node) for each node of `links` (`a`, `b`: long).

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of passes grows with the
    logarithm of the longest chain. A node's smallest neighbour is written before it is joined
    back, so that Spark can split a node with very many links over tasks.
    """
    edges = scratch.save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = scratch.save(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        edges = scratch.save(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = scratch.save(edges.groupBy("u").agg(F.min("v").alias("m")))
        lower = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.save(lower.unionByName(least.withColumnRenamed("m", "v")).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return scratch.save(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots))
