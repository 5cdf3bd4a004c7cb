"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Every vector starts with neighbours from a few groups of vectors on the same
side of random planes. Each NN-descent step then compares the neighbours of
every vector with each other, for a neighbour's neighbour is often a neighbour,
until hardly any edge changes. A search starts from a query's own place in the
graph and follows the edges of the nearest vectors found so far, until all that
it keeps have been followed. It keeps equally many at every table size, so a query
costs about the same in a larger table. Both are joins. They compare
vectors rounded to one byte per component, each by its own largest one; the
nearest found are ranked by the original ones in double precision. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.llm.storage import saved
from tabspark.sources.tables import read_table

DEGREE = 32
GROUP, TABLES = 64, 4
#: The graph is finished when a step changes no more than this share of its edges.
SETTLED = 0.002
#: Nearest vectors that a search keeps, all of which are followed and ranked exactly; four times as many as are wanted, if that is more.
KEPT = 200

_EDGES = T.ArrayType(T.StructType().add("node", T.LongType()).add("other", T.LongType()).add("score", T.DoubleType()))
_ROUNDED = T.StructType().add("code", T.BinaryType()).add("scale", T.DoubleType()).add("sides", T.ArrayType(T.IntegerType()))


def _largest(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows of each group with the largest score; tasks drop the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other"))
    return df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _rows(column: pa.Array) -> np.ndarray:
    """Equally long binary values as a matrix of small whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int8).reshape(len(column), -1).astype(np.float32)


@F.arrow_udf(T.FloatType())
def _product(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((_rows(left) * _rows(right)).sum(axis=1) if len(left) else [], pa.float32())


@F.arrow_udf(_ROUNDED)
def _round(vectors: pa.Array) -> pa.Array:
    """One byte per component, the factor that restores their size, and the sides of random planes that the vector is on."""
    rows = []
    for vector in vectors:
        v = vector.values.to_numpy(zero_copy_only=False)
        largest = float(np.abs(v).max())
        planes = np.random.default_rng(len(v)).normal(size=(TABLES, 16, len(v)))
        rows.append({"code": np.rint(v / largest * 127).astype(np.int8).tobytes(), "scale": largest / 127, "sides": ((planes @ v > 0) @ (1 << np.arange(16))).tolist()})
    return pa.array(rows, pa.struct([("code", pa.binary()), ("scale", pa.float64()), ("sides", pa.list_(pa.int32()))]))


@F.arrow_udf(_EDGES)
def _compare(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each member of a group the nearest others that beat its worst neighbour so far."""
    kind = pa.list_(pa.struct([("node", pa.int64()), ("other", pa.int64()), ("score", pa.float64())]))
    for batch in groups:
        out = []
        for group in batch:
            members = group.values
            nodes, worst = members.field("node").to_numpy(), members.field("worst").to_numpy()
            codes = _rows(members.field("code"))
            scales = members.field("scale").to_numpy()
            scores = np.outer(scales, scales) * (codes @ codes.T)
            scores[nodes[:, None] == nodes] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :DEGREE]
            found = np.take_along_axis(scores, best, axis=1)
            i, j = np.nonzero((found > worst[:, None]) & (found > -np.inf))
            out.append([{"node": a, "other": b, "score": s} for a, b, s in zip(nodes[i].tolist(), nodes[best[i, j]].tolist(), found[i, j].tolist(), strict=True)])
        yield pa.array(out, kind)


def _compared(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compare within groups of about ``GROUP`` members (``node``, ``code``, ``scale``, ``worst``); larger groups are split evenly."""
    sizes = members.groupBy(*keys).agg((F.count("*") / GROUP).cast("int").alias("_more"))
    split = members.join(sizes, keys).withColumn("_part", F.pmod(F.xxhash64("node", *keys), F.col("_more") + 1))
    groups = split.groupBy(*keys, "_part").agg(F.collect_list(F.struct("node", "code", "scale", "worst")).alias("members")).where(F.size("members") > 1)
    return groups.select(F.explode(_compare("members")).alias("e")).select("e.*")


def build_graph(nodes: DataFrame) -> DataFrame:
    """Edges (``node``, ``other``, ``score``) to about the ``DEGREE`` nearest nodes, from ``node``, ``code``, ``scale`` and ``sides``."""
    planes = max(0, int(np.log2(max(1, nodes.count() / GROUP))))
    side = F.posexplode(F.transform("sides", lambda s: s.bitwiseAND(F.lit((1 << min(planes, 16)) - 1)))).alias("table", "side")
    first = _compared(nodes.select("node", "code", "scale", F.lit(float("-inf")).alias("worst"), side), ["table", "side"])
    graph = saved(_largest(first.distinct(), ["node"], DEGREE).withColumn("new", F.lit(True)))
    while graph.where("new").count() > SETTLED * graph.count():
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(F.lit(float("-inf"))).alias("worst"))
        known = nodes.select("node", "code", "scale").join(worst, "node", "left").fillna({"worst": float("-inf")})
        around = graph.select(F.col("node").alias("centre"), F.col("other").alias("node")).unionAll(graph.select(F.col("other").alias("centre"), "node")).distinct()
        better = _compared(around.join(known, "node"), ["centre"])
        both = graph.withColumn("new", F.lit(False)).unionByName(better.withColumn("new", F.lit(True)))
        graph = saved(_largest(both.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new")), ["node"], DEGREE))
    return graph.drop("new")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id``, ``rank`` from 1, the id and ``score``.

    Nearness is the inner product, ties go to the smaller id. Rows whose vector
    is null, all zero or holds a null or non-finite component take no part, nor
    do rows without an id. Vectors must be of equal length. An id on several rows
    is one item, as near as the nearest of its vectors.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    source = saved(source.where("id is not null and vector is not null").where(finite))

    # Of equal vectors the k + 1 with the least ids can be results.
    copies = source.withColumn("copy", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    members = saved(copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_set("id")).alias("ids")))
    nodes = saved(members.select("node", _round("vector").alias("r")).select("node", "r.*"))
    graph = build_graph(nodes)

    queries = source.where("is_query").select("id", "vector").join(members.select("vector", "node"), "vector").select("node").distinct()
    queries = saved(queries.join(nodes, "node").select(F.col("node").alias("query"), "code", "scale"))
    found = graph.join(queries.select(F.col("query").alias("node")), "node").select(F.col("node").alias("query"), "other", "score")
    found = saved(found.withColumn("followed", F.lit(False)))
    kept = max(KEPT, 4 * k)
    while not found.where("not followed").isEmpty():
        follow = _largest(found.where("not followed"), ["query"], kept // 4).select("query", "other")
        reached = follow.withColumnRenamed("other", "node").join(graph.select("node", "other"), "node").select("query", "other").where("query <> other").distinct()
        reached = reached.join(found.select("query", "other"), ["query", "other"], "left_anti")
        coded = reached.join(nodes.select(F.col("node").alias("other"), F.col("code").alias("other_code"), F.col("scale").alias("other_scale")), "other").join(queries, "query")
        new = coded.select("query", "other", (F.col("scale") * F.col("other_scale") * _product("code", "other_code")).alias("score"), F.lit(False).alias("followed"))
        old = found.join(follow.withColumn("_now", F.lit(True)), ["query", "other"], "left").select("query", "other", "score", (F.col("followed") | F.coalesce("_now", F.lit(False))).alias("followed"))
        found = saved(_largest(old.unionByName(new), ["query"], kept))

    itself = queries.select("query", F.col("query").alias("other"))
    near = found.select("query", "other").unionAll(itself)
    near = near.join(members.select(F.col("node").alias("other"), F.col("vector").alias("b"), "ids"), "other").join(members.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    ranked = near.select("query", product.alias("score"), F.explode("ids").alias("other"))
    ranked = _largest(ranked.groupBy("query", "other").agg(F.max("score").alias("score")), ["query"], k + 1)
    asked = source.where("is_query").select("id", "vector").join(members.select("vector", F.col("node").alias("query")), "vector").select("id", "query")
    each = asked.join(ranked, "query").where("id <> other").groupBy("id", "other").agg(F.max("score").alias("score"))
    each = each.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))).where(F.col("rank") <= k)
    return each.select(F.col("id").alias("query_id"), "rank", F.col("other").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth of the ``embeddings``."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
