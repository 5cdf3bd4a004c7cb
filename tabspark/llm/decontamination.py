"""Finding passages of a benchmark in documents with one Aho-Corasick automaton.

Every window of ten consecutive words of a benchmark item is a pattern. The
automaton holds all patterns over normalised text (A-Z lower-cased, runs of
other ASCII characters than letters and digits taken as one space), so one scan
of a document finds every occurrence. Normalising keeps each byte in its place,
which maps the hits back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import saved, unused
from tabspark.llm.words import NON_ALPHANUMERIC
from tabspark.sources.tables import read_table

WINDOW = 10
#: Characters of benchmark text in one automaton, which then takes about 100 MB in a task. More text is scanned for in turn.
BLOCK_CHARS = 200_000

_NORMAL = bytes(0x20 if NON_ALPHANUMERIC[b] else ord(chr(b).lower()) if b < 128 else b for b in range(256))
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<start:int,end:int>>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _pattern(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[int, str | None]], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """An automaton over the items' windows; a shorter item is one window, an item without words none."""
    owners: dict[tuple[bytes, ...], set[int]] = {}
    for item, text in items:
        words = (text or "").encode().translate(_NORMAL).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for words, own in owners.items():
        automaton.add_word(_pattern(list(words)), (len(words), own))
    automaton.make_automaton()
    return automaton


def find_passages(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    """Number of words, words hit, items with an occurring window, and the hit stretches as character offsets."""
    data = (text or "").encode()
    normal = data.translate(_NORMAL)
    words = normal.split()
    matches = list(automaton.iter(_pattern(words))) if automaton and words else []
    if not matches:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word stands in the scanned text
    hit, items = np.zeros(len(words) + 1, dtype=np.int64), set()
    for end, (n, own) in matches:
        last = int(np.searchsorted(ends, end))
        hit[last - n + 1] += 1
        hit[last + 1] -= 1
        items |= own
    inside = np.concatenate([[False], np.cumsum(hit[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    places = [m.span() for m in re.finditer(rb"[^ ]+", normal)]
    spans, at, chars = [], 0, 0
    for first, after in edges:
        start, end = places[first][0], places[after - 1][1]
        begin = chars + len(data[at:start].decode())
        at, chars = end, begin + len(data[start:end].decode())
        spans.append({"start": begin, "end": chars})
    return {"n_words": len(words), "n_hit": int(inside.sum()), "items": sorted(items), "spans": spans}


def _together(text: str, one: dict, other: dict) -> dict:
    """What two automata found in the same text."""
    spans: list[dict] = []
    for span in sorted([*one["spans"], *other["spans"]], key=lambda s: (s["start"], s["end"])):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1] = {"start": spans[-1]["start"], "end": max(span["end"], spans[-1]["end"])}
        else:
            spans.append(span)
    hit = sum(len(text[s["start"] : s["end"]].encode().translate(_NORMAL).split()) for s in spans)
    return {"n_words": one["n_words"], "n_hit": hit, "items": sorted({*one["items"], *other["items"]}), "spans": spans}


def _scan(spark: SparkSession, items: list[tuple[int, str | None]]):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = build_automaton(shared.value)
        for texts, earlier in batches:
            out = []
            for text, before in zip(texts, earlier, strict=True):
                found = find_passages(text.as_py(), automaton)
                out.append(_together(text.as_py(), before.as_py(), found) if found["spans"] and before.is_valid else before.as_py() or found)
            yield pa.array(out, type=_FOUND_ARROW)

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, into: str = "found", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit``, ``items`` and ``spans`` (see ``find_passages``).

    Keeps every row and column; a column already named ``into`` is replaced. A
    null or empty text has no words and no hits. Items without an id or words
    are never found; repeated items count once. Benchmark text beyond
    ``BLOCK_CHARS`` is scanned for in several passes, each with its own
    automaton, so a task's memory does not grow with the benchmark.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("item is not null and text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    earlier = F.lit(None).cast(FOUND)
    for k in range(blocks):
        block = [(r.item, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()]
        docs = docs.withColumn(into, _scan(docs.sparkSession, block)(F.col(text_col).cast("string"), earlier))
        if k < blocks - 1:
            docs, earlier = saved(docs), F.col(into)
    return docs


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` also stands in ``benchmark``, and in which of its items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id", "found.*")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window of words with the benchmark, with their columns unchanged."""
    found = unused(docs, "found")
    return find_contamination(docs, benchmark, into=found).where(F.col(found)["n_hit"] == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
