import os

import numpy as np
from pyspark.sql import functions as F

from tabspark.llm.neighbours import embedding_neighbours, nearest_neighbours


def exact(rows, query, k):
    """Nearest rows by comparing the query with all others."""
    vectors = dict(rows)
    scores = [(-float(np.dot(np.array(vectors[query], dtype=float), np.array(v, dtype=float))), i) for i, v in rows if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_on_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, matrix = np.array([r.vec_id for r in table]), np.array([r.embedding for r in table], dtype=float)
    got = {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    hits = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[at]
        scores[at] = -np.inf
        nearest = set(ids[np.argsort(-scores)[:20]].tolist())
        rows = got[ids[at]]
        assert [r["rank"] for r in rows] == list(range(1, 21))
        hits += len(nearest & {r.vec_id for r in rows})
    assert hits >= 0.9 * 20 * len(got)


def recall(spark, matrix, k):
    """Share of the true ``k`` neighbours that are found, for every twentieth row."""
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=k).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    rows = list(enumerate(matrix.tolist()))
    return np.mean([len(got[q] & {i for i, _ in exact(rows, q, k)}) / k for q in range(0, len(matrix), 20)])


def test_searches_keep_enough_for_many_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(1000, 16))
    assert recall(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 150) >= 0.9


def test_one_long_vector_leaves_the_others_apart(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 1000
    assert recall(spark, vectors, 10) >= 0.9


def test_small_tables_are_exact_and_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(8)
    good = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(1, 40)]
    good = [(i, v if any(v) else [1.0, 0.0, 0.0, 0.0]) for i, v in good] + [(i, [2.0, 2.0, 0.0, 1.0]) for i in range(100, 160)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 0.0, 0.0]), (203, [float("nan")] * 4), (204, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, 7) for i, v in good + odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 5 == 0, k=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {i: exact(good, i, 6) for i, _ in good if i % 5 == 0}
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    two = nearest_neighbours(df.where("vec_id in (1, 2)"), F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in two) == [(1, 1, 2), (2, 1, 1)]


def test_an_id_on_several_rows_is_one_item(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [3.0, 0.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 3.0), (1, 2, 3, 2.0), (2, 1, 3, 6.0), (2, 2, 1, 3.0), (3, 1, 2, 6.0), (3, 2, 1, 2.0)]
