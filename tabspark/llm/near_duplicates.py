"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming join.

Each document's set of word shingles gets a signature of 40 MinHash symbols of
12 bits, cut into 8 chunks of 5 symbols. Two signatures that differ in at most
15 symbols must, by the pigeonhole principle, have a chunk with at most one
differing symbol. So every chunk is indexed once per allowed error: five keys,
each leaving one symbol out. All pairs within that distance share a key; at a
similarity of exactly 0.8 the chance that a pair shares none is 2 in 100,000.
Pairs found this way are confirmed on the full shingle sets.

Large groups never expand into all their pairs. Documents with the same set are
one node. In every bucket all members are first compared with a few leaders.
Where a bucket still spans several components, its members go on only if they
share one of their rarest shingles: two sets of the wanted similarity can't
differ in all of them, while heavily edited copies do. No link that could join
two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.components import connected_components
from tabspark.llm.storage import saved
from tabspark.llm.words import hashed_shingles, hashed_words, mix
from tabspark.sources.tables import read_table

CHUNKS, SYMBOLS, BITS = 8, 5, 12
#: Signatures further apart than this are not compared: a similarity of 0.8 gets there once in 10 million pairs.
MOST_DIFFERENT = 22
#: A bucket's leaders are its least members after flipping these bits of the node number.
LEADERS = (0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F)

#: Shingle counts are kept in so many hashed cells; they only decide which shingles are taken for rare.
COUNT_CELLS = 1 << 18

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, CHUNKS * SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = (np.arange(SYMBOLS) * BITS).astype(np.uint64)
_SIGNATURE = [f"chunk{c}" for c in range(CHUNKS)]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of one set's signature, each holding its symbols in its low 60 bits."""
    least = np.full(CHUNKS * SYMBOLS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS).min(axis=0), out=least)
    symbols = (mix(least) >> np.uint64(64 - BITS)).reshape(CHUNKS, SYMBOLS)
    return np.bitwise_or.reduce(symbols << _SHIFTS, axis=1)


def _each_set(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of every text in the batch's second column."""
    for first, words, bounds in hashed_words(batch.column(1)):
        for i in range(len(bounds) - 1):
            yield first + i, hashed_shingles(words[bounds[i] : bounds[i + 1]], width)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, sets, chunks = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64), np.zeros((n, CHUNKS), dtype=np.uint64)
            for i, shingles in _each_set(batch, width):
                if len(shingles):
                    sizes[i] = len(shingles)
                    sets[i] = shingles.sum(), np.bitwise_xor.reduce(mix(shingles))
                    chunks[i] = _signature(shingles)
            columns = [batch.column(0), pa.array(sizes), *(pa.array(c.view(np.int64)) for c in np.ascontiguousarray(np.hstack([sets, chunks]).T))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set1", "set2", *_SIGNATURE])

    return sign


def _keys() -> Column:
    """One key for each chunk and each symbol left out of it."""
    kept = [~(((1 << BITS) - 1) << (BITS * s)) for s in range(SYMBOLS)]
    return F.array(*[F.xxhash64(F.lit(c * SYMBOLS + s), F.col(_SIGNATURE[c]).bitwiseAND(F.lit(kept[s]))) for c in range(CHUNKS) for s in range(SYMBOLS)])


def _distance() -> Column:
    """Number of differing symbols of the signatures ``l.*`` and ``r.*``."""
    out = F.lit(0)
    for c in _SIGNATURE:
        differing = F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))
        for s in range(SYMBOLS):
            out = out + (F.shiftright(differing, BITS * s).bitwiseAND(F.lit((1 << BITS) - 1)) != 0).cast("int")
    return out


def _similar(width: int, percent: int):
    """Whether two texts share enough shingles, counted on their full sets."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left), dtype=bool)
        sides = [((f + i, hashed_shingles(w[b[i] : b[i + 1]], width)) for f, w, b in hashed_words(pa.array(side, type=pa.large_string())) for i in range(len(b) - 1)) for side in (left, right)]
        for (i, a), (_, b) in zip(*sides, strict=True):
            together = np.concatenate([a, b])
            together.sort()
            shared = int((together[1:] == together[:-1]).sum())
            out[i] = 100 * shared >= percent * (len(together) - shared)
        return pd.Series(out)

    return similar


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNT_CELLS)).astype(np.int64)


def _count(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            for _, shingles in _each_set(batch, width):
                np.add.at(counts, _cells(shingles), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])

    return count


def _rarest(width: int, percent: int, counts):
    """The shingles of each set of which a similar set must have at least one, by one order of all shingles."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, left = [], [], []
            for i, shingles in _each_set(batch, width):
                wanted = len(shingles) - -(-len(shingles) * percent // 100) + 1
                found.append(shingles[np.lexsort((shingles, counts.value[_cells(shingles)]))[:wanted]])
                rows.append(np.full(len(found[-1]), i))
                left.append(len(shingles) - np.arange(len(found[-1])))
            if rows:
                taken = pa.array(np.concatenate(rows))
                shingle = pa.array(np.concatenate(found).view(np.int64))
                size = pa.array(np.concatenate([np.full(len(n), n.max(initial=0)) for n in left]))
                columns = [*(batch.column(c).take(taken) for c in (0, 2, 3)), shingle, pa.array(np.concatenate(left)), size]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "component", "outside", "shingle", "left", "size"])

    return rarest


def _meeting(rare: DataFrame, percent: int) -> DataFrame:
    """Rows of ``rare`` with those outside their bucket's main component that have the same shingle.

    From the first shingle on that two similar sets share, the smaller one still
    has most of its own left. So it suffices to look for it among the early
    shingles of the smaller set. Pages of one template that are not quite
    similar share only later ones and do not meet.
    """
    other = rare.where("outside").select("shingle", F.col("node").alias("other"), F.col("component").alias("other_component"), F.col("left").alias("other_left"), F.col("size").alias("other_size"))
    early, other_early = F.col("left") * (100 + percent) >= F.col("size") * 2 * percent, F.col("other_left") * (100 + percent) >= F.col("other_size") * 2 * percent
    smaller = rare.where(early).join(other, "shingle").where("size <= other_size")
    return smaller.unionByName(rare.join(other.where(other_early), "shingle").where("size > other_size"))


def _pairs_across(unsettled: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of nodes of different components, one of them outside its bucket's main one, that share a rare shingle."""
    counted = unsettled.select("node", "text").mapInArrow(_count(width), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(COUNT_CELLS, dtype=np.int64)
    for row in counted.collect():
        counts[row.cell] = row.n
    counts = unsettled.sparkSession.sparkContext.broadcast(counts)
    rare = saved(unsettled.mapInArrow(_rarest(width, percent, counts), "node long, component long, outside boolean, shingle long, left long, size long"))
    # From the first shingle that two sets share in this order on, enough must be left of both for the wanted overlap.
    enough = F.least("left", "other_left") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    across = _meeting(rare, percent).where((F.col("component") != F.col("other_component")) & enough)
    return across.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    left, right = nodes.withColumnRenamed("node", "a").alias("l"), nodes.withColumnRenamed("node", "b").alias("r")
    smaller, larger = F.least("l.n_shingles", "r.n_shingles"), F.greatest("l.n_shingles", "r.n_shingles")
    near = pairs.join(left, "a").join(right, "b").where((smaller * 100 >= larger * percent) & (_distance() <= MOST_DIFFERENT)).select("a", "b")
    both = near.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.where(_similar(width, percent)("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``width`` words) and ``component_id``, the least id that a chain of links
    reaches. A text with fewer words is one shingle. A null, empty or blank
    text has no shingles and no links. Ids are expected to be unique whole
    numbers; a row without an id is never linked and has a null component.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_shingles long, set1 long, set2 long, " + ", ".join(f"{c} long" for c in _SIGNATURE)
    signed = saved(source.mapInArrow(_sign(width), schema))

    linkable = signed.where("id is not null and n_shingles > 0")
    same_set = ["set1", "set2", "n_shingles", *_SIGNATURE]
    nodes = saved(linkable.groupBy(*same_set).agg(F.min("id").alias("node")))
    buckets = nodes.select("node", F.explode(_keys()).alias("key"))
    leaders = buckets.groupBy("key").agg(F.count("*").alias("members"), *[F.min(F.col("node").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip)).alias(f"leader{i}") for i, flip in enumerate(LEADERS)])
    led = F.array(*[F.col(f"leader{i}") for i in range(len(LEADERS))])
    members = saved(buckets.join(leaders.where("members > 1"), "key").select("key", "node", "members", F.array_distinct(led).alias("leaders")))
    wanted = members.select(F.col("node").alias("id")).distinct()
    texts = saved(source.join(wanted, "id").select(F.col("id").alias("node"), "text"))

    with_leader = members.select("node", F.explode("leaders").alias("leader")).where("node <> leader")
    first_pairs = with_leader.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = _confirmed(first_pairs, nodes.drop("set1", "set2"), texts, width, percent)
    reached = saved(connected_components(links))

    # Members that are no leaders and whose bucket still spans several components.
    rest = members.where((F.col("members") > F.size("leaders") + 1) & ~F.array_contains("leaders", F.col("node")))
    rest = saved(rest.join(reached, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")))
    shares = rest.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = shares.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    unsettled = rest.join(main, "key").groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    unsettled = saved(texts.join(unsettled, "node").select("node", "text", "component", "outside"))
    more_pairs = _pairs_across(unsettled, width, percent)
    more = _confirmed(more_pairs, nodes.drop("set1", "set2"), texts, width, percent)
    joined = more.join(reached.toDF("a", "component_a"), "a", "left").join(reached.toDF("b", "component_b"), "b", "left")
    joined = saved(joined.select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")))

    groups = nodes.select("set1", "set2", "node").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if not joined.isEmpty():
        merged = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("merged"))
        groups = groups.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component"))
    groups = groups.select("set1", "set2", "component")
    found = linkable.select("id", "n_shingles", "set1", "set2").join(groups, ["set1", "set2"]).select("id", "n_shingles", "component")
    alone = signed.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    return found.unionAll(alone).select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on pairs of words, with one kept document per group."""
    groups = near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with its columns unchanged.

    Documents without an id or without words are in no group and all stay, and
    so do all rows of a kept id that occurs more than once.
    """
    groups = near_duplicates(docs, id_col, text_col, width, percent)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
