"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.storage import saved


def _attach_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node, and the node itself, at the least node among them.

    With ``larger_only`` the node's larger neighbours move (large star), else
    its smaller ones (small star). Edges are (node, parent), parent < node.
    """
    if larger_only:
        sides = edges.select(F.explode(F.array(F.struct("node", F.col("parent").alias("other")), F.struct(F.col("parent").alias("node"), F.col("node").alias("other")))).alias("e")).select("e.*")
        least = sides.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        moved = sides.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("parent"))
    else:
        least = edges.groupBy("node").agg(F.min("parent").alias("least"))
        moved = edges.join(least, "node").select(
            F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(F.col("parent")).alias("node"), F.col("least").alias("parent")
        )
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``); the component is its least node.

    Alternates large-star and small-star steps until every tree is a star. Each
    step groups by node with map-side minima, so a node with very many edges
    costs one row per task. Edges with a null end and loops are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    while True:
        edges = saved(_attach_to_least(_attach_to_least(edges, larger_only=True), larger_only=False))
        roles = edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(edges.select("parent", F.lit(0), F.lit(1)))
        roles = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if roles.where("below + above > 1").isEmpty():
            break
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select("node", F.col("parent").alias("component")).unionAll(roots)
