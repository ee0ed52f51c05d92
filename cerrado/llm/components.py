"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.copies_join import join_values
from cerrado.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Large-star and small-star steps take turns until nothing changes: each node
    hands its neighbours to the smallest one it knows. The links of a node with
    very many of them stay in the tasks that read them; only its smallest
    neighbour is sent there. Links are stored after each step. Repeated links
    and links of a node to itself change nothing; those with a null are left
    out. Without links there are no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        upward = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        nearest = edges.union(upward).groupBy(F.col("a").alias("of_a")).agg(
            F.least(F.min("b"), F.first("a")).alias("least"), F.count_if(F.col("b") > F.col("a")).alias("copies"))
        moved = stored(join_values(upward, nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")), "moved-edges")
        lower = moved.groupBy(F.col("a").alias("of_a")).agg(F.min("b").alias("least"), F.count("*").alias("copies"))
        ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(join_values(moved, lower, "a").select(F.explode(ends).alias("e")).select("e.*").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
