"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finflow.llm.tables import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are hung on its smallest neighbour, then every node and its smaller
    neighbours are.  Each step keeps the components, never adds edges, and leaves
    one star around each smallest node after about log(n) rounds.  Edges with a
    null end and loops are ignored.
    """
    edges = checkpointed(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where("u <> v and v is not null").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(
            large.join(nearest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                            F.col("m").alias("v")).where("u <> v").distinct())
