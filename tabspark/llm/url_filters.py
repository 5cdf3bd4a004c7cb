"""Judging URLs by lists of hosts and paths with Bloom filter cascades.

A cascade answers exactly, for every key of a known universe, whether the key is
listed. Its first filter encodes the listed keys, the second those other keys of
the universe that the first one takes for listed, the third the listed ones that
the second takes, and so on until no mistakes are left. The universe is every
host suffix and path prefix in the table at hand, so lookups need no join, only
the filters, whose size follows the list and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import saved, unused
from tabspark.llm.words import mix
from tabspark.sources.tables import read_table

BITS_PER_KEY, PROBES = 10, 5


def _bits(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions of each key's bits in the filter of a level."""
    seeds = np.arange(level * PROBES + 1, (level + 1) * PROBES + 1, dtype=np.uint64)
    return (mix(hashes[:, None] ^ mix(seeds)) % np.uint64(size)).astype(np.int64)


class BloomCascade:
    """The filters of a cascade, each an array of bytes with eight bits in use."""

    def __init__(self, levels: list[np.ndarray] | None = None) -> None:
        self.levels = levels or []

    def in_level(self, hashes: np.ndarray, level: int) -> np.ndarray:
        bits = _bits(hashes, level, 8 * len(self.levels[level]))
        return (self.levels[level][bits >> 3] >> (bits & 7).astype(np.uint8) & 1).all(axis=1)

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hashed key of the universe is listed."""
        answer, open_ = np.zeros(len(hashes), dtype=bool), np.arange(len(hashes))
        for level in range(len(self.levels)):
            passed = self.in_level(hashes[open_], level)
            answer[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        answer[open_] = len(self.levels) % 2 == 1
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """A cascade over the distinct non-null hashes in column ``key`` of both tables; listed keys need not be in the universe."""
    inside = saved(listed.select("key").where("key is not null").distinct())
    outside = saved(universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti"))
    cascade = BloomCascade()
    while count := inside.count():
        level, size = len(cascade.levels), count * BITS_PER_KEY // 8 + 8

        def set_bits(batches: Iterator[pa.RecordBatch], level: int = level, size: int = size) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = np.unique(_bits(batch.column(0).to_numpy().view(np.uint64), level, 8 * size))
                yield pa.RecordBatch.from_arrays([pa.array(bits >> 3), pa.array(1 << (bits & 7))], names=["at", "bits"])

        filled = np.zeros(size, dtype=np.uint8)
        for row in inside.mapInArrow(set_bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
            filled[row["at"]] = row["bits"]
        cascade.levels.append(filled)
        shared = inside.sparkSession.sparkContext.broadcast(cascade.levels)

        def mistaken(batches: Iterator[pa.RecordBatch], level: int = level, shared=shared) -> Iterator[pa.RecordBatch]:
            filters = BloomCascade(shared.value)
            for batch in batches:
                yield batch.filter(pa.array(filters.in_level(batch.column(0).to_numpy().view(np.uint64), level)))

        inside, outside = saved(outside.mapInArrow(mistaken, "key long")), inside
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's leading folders (at most ``folders``), like ``net/en/``."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    depth = F.least(F.size(parts) - 1, F.lit(folders + 1))
    prefixes = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    return F.coalesce(F.when(host != "", keys), F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` maps a host and folder like ``example.net/en/`` to ``allow`` or
    ``block``. A rule fits its host, all subdomains and every path that starts
    with its own; the longest one that fits decides. A URL that no rule lists
    is allowed, with a null rule; so is a null or malformed one.
    """
    if wrong := [r for r, verdict in rules.items() if "/" not in r or not r.endswith("/") or verdict not in ("allow", "block")]:
        raise ValueError(f"a rule is a host and folder that ends in /, to allow or block: {wrong}")
    host, path = host_and_path(F.col(url_col).cast("string"))
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    folders = max((r.count("/") - 1 for r in rules), default=0)
    keys = _keys(F.col("host"), F.col("path"), labels, folders)
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*rest, host.alias("host"), path.alias("path"))

    universe = saved(pages.select(F.explode(keys).alias("key")).distinct().select(F.xxhash64("key").alias("key")))
    spark = pages.sparkSession
    cascades = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "rule string").select(F.xxhash64("rule").alias("key"))
        cascades[verdict] = build_cascade(listed, universe)
    shared = spark.sparkContext.broadcast({verdict: cascade.levels for verdict, cascade in cascades.items()})

    @F.arrow_udf("array<string>")
    def verdicts(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        out = np.full(len(values), None, dtype=object)
        for verdict, levels in shared.value.items():
            out[BloomCascade(levels).listed(values)] = verdict
        offsets = np.concatenate([[0], np.cumsum([len(h) for h in hashes])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out, pa.string()))

    known, judged, longest = unused(pages, "keys"), unused(pages, "verdicts"), unused(pages, "longest")
    pages = pages.withColumn(known, keys).withColumn(judged, verdicts(F.transform(known, lambda k: F.xxhash64(k))))
    lengths = F.transform(known, lambda k: F.length(k))
    fitting = F.filter(F.arrays_zip(lengths.alias("length"), F.col(known).alias("rule"), F.col(judged).alias("verdict")), lambda k: k["verdict"].isNotNull())
    pages = pages.withColumn(longest, F.array_max(fitting))
    return pages.select(*rest, "host", "path", F.col(longest)["rule"].alias("rule"), F.coalesce(F.col(longest)["verdict"], F.lit("allow")).alias("verdict"))


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each of the ``pages`` may be used, by its URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), RULES).drop("url")
