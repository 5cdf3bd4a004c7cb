"""Documents linked by the share of word shingles that they have in common.

Similar sets have similar sizes: sizes are cut into bands so that a partner lies in
the same band or the next. They also share one of their rarest shingles. A tile is
what one band and the next below it hold of one such shingle; only within tiles are
documents compared. Every set has a bitmap with about as many bits as shingles, each
telling whether an odd number of its shingles falls there. Each bit in which two
bitmaps differ stands for a shingle that only one of the sets has, so counting those
bits bounds the overlap from above. What passes is decided by intersecting the sorted
shingles themselves.

Large groups never expand into all their pairs. Equal sets are one node. In every
tile all members are first compared with a few leaders, those with the fewest
shingles that others lack. Only members still in different components are compared
with each other, and the bitmaps, folded to 512 bits, are compared before a pair is made.
"""

from __future__ import annotations

import math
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

#: Shingle counts are kept in so many hashed cells; they only decide which shingles are taken for rare.
COUNT_CELLS = 1 << 18
#: How many leaders a tile has.
LEADERS = 3
_BITS = [f"bits{i}" for i in range(8)]


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingles of every text in the batch's column ``text``."""
    for first, words, bounds in hashed_words(batch.column("text")):
        for i in range(len(bounds) - 1):
            yield first + i, hashed_shingles(words[bounds[i] : bounds[i + 1]], width)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_CELLS.bit_length() + 1)).astype(np.int64)


def _shingle_counts(source: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each cell occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            for _, shingles in _sets(batch, width):
                np.add.at(counts, _cells(shingles), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])

    found = source.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_CELLS, dtype=np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits for the parity of the shingle counts in 512 cells, or the least power of two that gives every shingle one."""
    cells = max(512, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *rows])))


def _describe(width: int, percent: int, counts):
    """Size, fingerprint, bitmap and rarest shingles of every text's set.

    A set of at least ``percent`` similarity can't lack all of these shingles.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, numbers, nothing = np.zeros(n, dtype=np.int64), np.zeros((n, 2 + len(_BITS)), dtype=np.int64), np.zeros(0, dtype=np.int64)
            bitmaps, rare = [nothing] * n, [nothing] * n
            for i, shingles in _sets(batch, width):
                if len(shingles):
                    sizes[i] = len(shingles)
                    numbers[i, :2] = np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))]).view(np.int64)
                    bitmaps[i] = _bitmap(shingles)
                    numbers[i, 2:] = np.bitwise_xor.reduce(bitmaps[i].reshape(-1, len(_BITS)))
                    wanted = len(shingles) * (100 - percent) // 100 + 1
                    rare[i] = shingles[np.lexsort((shingles, counts.value[_cells(shingles)]))[:wanted]].view(np.int64)
            columns = [batch.column("id"), batch.column("text"), pa.array(sizes), *(pa.array(c) for c in np.ascontiguousarray(numbers.T)), _lists(bitmaps), _lists(rare)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "size", "set1", "set2", *_BITS, "bitmap", "rare"])

    return describe


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes in total are similar enough with this overlap."""
    return overlap * (100 + percent) >= sizes * percent


def _may_link(a: str, b: str, differing: Column, percent: int) -> Column:
    """Whether so many differing bits leave rows ``a`` and ``b`` room for the wanted overlap."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return _enough(sizes - differing, sizes * 2, percent)


def _differing_folded(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _BITS), F.lit(0))


def _differing(a: str, b: str) -> Column:
    """Bits in which the whole bitmaps differ; of partners, one's may be twice as long, and its halves are then laid on each other."""
    a, b = F.col(f"{a}.bitmap"), F.col(f"{b}.bitmap")
    n = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    a, b = (F.when(F.size(x) == n, x).otherwise(F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), xor)) for x in (a, b))
    return F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda total, x: total + F.bit_count(x))


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Every set's rarest shingles with the tiles they fall in, as far as these hold other sets.

    A tile is named after the larger partner's band. As the ``smaller`` partner a
    set also joins the next band's tile, but only with shingles after which it has
    enough ``left`` for the overlap with a set of its own size.
    """
    band = F.floor(F.log("size") / (max(math.log(100 / percent), 0.001) * 1.001))
    left = F.col("size") - F.col("at")
    placed = sets.select("node", "size", band.alias("band"), F.posexplode("rare").alias("at", "shingle"))
    placed = placed.select("node", "size", left.alias("left"), _enough(left, F.col("size") * 2, percent).alias("smaller"), "band", "shingle")
    bands = F.when(F.col("smaller"), F.array(F.col("band"), F.col("band") + 1)).otherwise(F.array("band"))
    placed = placed.withColumn("band", F.explode(bands)).select(F.xxhash64("shingle", "band").alias("tile"), "node", "size", "left", "smaller")
    shared = placed.groupBy("tile").agg(F.count("*").alias("members"), F.max("smaller").alias("any")).where("members > 1 and any").select("tile")
    return placed.join(shared, "tile")


def _overlapping(width: int, percent: int):
    """Whether two texts share enough shingles, by intersecting their sorted sets."""

    @F.pandas_udf("boolean")
    def overlapping(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left), dtype=bool)
        sides = [_sets(pa.RecordBatch.from_arrays([pa.array(side, type=pa.large_string())], names=["text"]), width) for side in (left, right)]
        for (i, a), (_, b) in zip(*sides, strict=True):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out[i] = shared * (100 + percent) >= (len(a) + len(b)) * percent
        return pd.Series(out)

    return overlapping


def _links(pairs: DataFrame, bitmaps: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap enough, judged by their bitmaps first."""
    bitmaps = bitmaps.select("node", "size", "bitmap")
    near = pairs.join(bitmaps.withColumnRenamed("node", "a").alias("x"), "a").join(bitmaps.withColumnRenamed("node", "b").alias("y"), "b")
    near = near.where((F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent))
    near = saved(near.where(_may_link("x", "y", _differing("x", "y"), percent)).select("a", "b"))
    wanted = near.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    texts = saved(texts.join(wanted, "row", "left_semi"))
    both = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(_overlapping(width, percent)("text_a", "text_b")).select("a", "b")


def _pairs_with_leaders(tiles: DataFrame) -> DataFrame:
    """Every member of a tile with each of the tile's leaders."""
    place = F.struct((F.col("size") - F.col("left")).alias("before"), F.xxhash64("node").alias("chance"), "node")
    first = F.min(place)
    leaders = tiles.groupBy("tile").agg(first.alias("l0"), *[F.min(F.when(F.pmod(F.xxhash64("node"), F.lit(LEADERS)) == i, place)).alias(f"l{i}") for i in range(1, LEADERS)])
    leaders = leaders.select("tile", F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(f"l{i}.node") for i in range(LEADERS)])))).alias("leader"))
    return tiles.join(leaders, "tile").where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _pairs_across(tiles: DataFrame, reached: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Members of the same tile but of different components whose bitmaps leave room for a link."""
    placed = tiles.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shares = placed.groupBy("tile", "component").agg(F.count("*").alias("n"))
    main = shares.groupBy("tile").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("tile", "main")
    placed = saved(placed.join(main, "tile").withColumn("outside", F.col("component") != F.col("main")).drop("main").join(bitmaps.select("node", *_BITS), "node"))

    def met(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        # At the first shingle that two sets share, enough must be left of both for the wanted overlap.
        room = _enough(F.least("s.left", "l.left"), F.col("s.size") + F.col("l.size"), percent)
        other = (F.col("s.component") != F.col("l.component")) & (F.col("s.size") <= F.col("l.size"))
        pairs = smaller.alias("s").join(larger.alias("l"), (F.col("s.tile") == F.col("l.tile")) & other & room & _may_link("s", "l", _differing_folded("s", "l"), percent))
        return pairs.select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b"))

    return met(placed.where("smaller and outside"), placed).unionAll(met(placed.where("smaller and not outside"), placed.where("outside"))).distinct()


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """Documents whose word shingles overlap by at least ``percent`` of their union, as connected groups.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``width`` words) and ``component_id``, the least id that a chain of links
    reaches. ``percent`` is at least 50. A text with fewer words is one shingle. A null, empty or blank text
    has no shingles and no links. Ids are whole numbers; repeated ids are judged
    row by row, and a row without an id belongs to its group but never names it.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = source.sparkSession.sparkContext.broadcast(_shingle_counts(source, width))
    schema = "id long, text string, size long, set1 long, set2 long, " + ", ".join(f"{c} long" for c in _BITS) + ", bitmap array<long>, rare array<long>"
    described = saved(source.mapInArrow(_describe(width, percent, counts), schema).withColumn("row", F.monotonically_increasing_id()))

    same_set = ["set1", "set2", "size"]
    nodes = saved(described.where("size > 0").groupBy(*same_set).agg(F.min("row").alias("node"), F.min("id").alias("least_id")))
    sets = described.join(nodes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    tiles = saved(_tiles(sets, percent))
    bitmaps = saved(sets.join(tiles.select("node").distinct(), "node").select("node", "size", *_BITS, "bitmap"))
    texts = described.select("row", "text")

    reached = saved(connected_components(_links(_pairs_with_leaders(tiles), bitmaps, texts, width, percent)))
    more = _links(_pairs_across(tiles, reached, bitmaps, percent), bitmaps, texts, width, percent)
    # Each node keeps its link to its component; together with the later links these give the final groups.
    merged = connected_components(more.unionAll(reached.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    nodes = nodes.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = nodes.join(names, "component").select(*same_set, "component_id")
    found = described.where("size > 0").join(named, same_set).select("id", "size", "component_id")
    alone = described.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return found.unionAll(alone).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return overlap_groups(read_table(spark, folder, "documents"))
