"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end. Each document becomes pieces of bounded length, keyed by document and
by their place in the new text. One shuffle brings a document's pieces together in
that order, so a task streams them, into a digest or a file, and never holds more
than a batch. The old text comes back from the new one in the same way: every piece
is told its old place, and the same partitions are sorted again, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE_CHARS = 1 << 13

_OLD_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_PIECE = {"row": pa.int64(), "hash": pa.int64(), "form": pa.string(), "n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "section": pa.int32(), "at": pa.int32(), "piece": pa.string()}
_PIECE_DDL = "row long, hash long, form string, n long, prefix_chars long, middle_chars long, section int, at int, piece string"


def _arrange(key: str, text: str, plain_percent: int, suffix_first_percent: int) -> tuple[str, int | None, int | None, list[str]]:
    """Form, length of prefix and of middle, and the sections of the new text, each after its mark."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    cut1, cut2, plain, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in _OLD_ORDER):
        return "plain", None, None, [text]
    first, last = sorted((cut1 % (len(text) + 1), cut2 % (len(text) + 1)))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    if order % 100 < suffix_first_percent:
        return "spm", first, last - first, [suffix, prefix, middle]
    return "psm", first, last - first, [prefix, suffix, middle]


def _stream(df: DataFrame, change: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Pass the rows of each partition through ``change``, a few hundred rows or a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type: list[pa.DataType] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                id_type[:] = [batch.schema.field("id").type]
                for at in range(0, batch.num_rows, 500):
                    yield from batch.slice(at, 500).to_pylist()

        held, chars = [], 0
        for row in change(rows()):
            held.append(row)
            chars += 100 + len(row["piece"])
            if chars > 1 << 22:
                yield pa.RecordBatch.from_pylist(held, schema=pa.schema({"id": id_type[0]} | _PIECE))
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=pa.schema({"id": id_type[0]} | _PIECE))

    return df.mapInArrow(run, f"id {df.schema['id'].dataType.simpleString()}, {_PIECE_DDL}")


def _documents(rows: Iterator[dict]) -> Iterator[Iterator[dict]]:
    return (document for _, document in groupby(rows, key=lambda r: r["row"]))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The new texts in pieces; each partition holds whole documents, their pieces in order.

    Columns: ``id``; ``row``, which tells apart input rows, equal ones too;
    ``hash`` of the old text; ``form``; ``n``, ``prefix_chars`` and
    ``middle_chars`` in characters; and ``section``, ``at`` and ``piece``, of
    which ``at`` gives the order. Joined, the pieces of a row are its new text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: ``plain_percent`` of the texts stay as they are, and so do
    empty ones and those that hold one of the marks. Seed and id alone decide
    form and cuts, so a later run gives the same texts. A null text counts as
    an empty one, a null id as the empty name.
    """

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            text, at = row.pop("text"), 0
            form, prefix, middle, sections = _arrange(f"{seed}:{row.pop('name')}", text, plain_percent, suffix_first_percent)
            row |= {"form": form, "n": len(text), "prefix_chars": prefix, "middle_chars": middle}
            for number, section in enumerate(sections):
                for begin in range(0, len(section) or 1, PIECE_CHARS):
                    yield row | {"section": number, "at": at, "piece": section[begin : begin + PIECE_CHARS]}
                    at += 1

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.select("id", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("name"), F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("hash"), "text")
    # What a row holds and the partition it comes from decide where its pieces go, so a task that runs again sends them to the same place.
    return _stream(source, cut).repartition("id", "hash", F.shiftright("row", 33)).sortWithinPartitions("row", "at")


def _to_old_places(rows: Iterator[dict]) -> Iterator[dict]:
    """Strip the marks from a new text's pieces and tell each its old section; the new text's digest comes as section -1."""
    for document in _documents(rows):
        digest, section = hashlib.sha256(), 0
        for row in document:
            digest.update(row["piece"].encode())
            if row["form"] != "plain" and row["piece"][:3] in _OLD_ORDER:
                section, row["piece"] = _OLD_ORDER[row["piece"][:3]], row["piece"][3:]
            yield row | {"section": section}
        yield row | {"section": -1, "piece": digest.hexdigest()}


def restored(pieces: DataFrame) -> DataFrame:
    """The old texts, rebuilt from the result of ``fill_in_middle``: its columns, with ``section`` and ``at`` in the old order."""
    return _stream(pieces, _to_old_places).where("section >= 0").sortWithinPartitions("row", "section", "at")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """``id``, ``form`` and ``text`` of every row, joined from pieces as ``fill_in_middle`` and ``restored`` order them."""

    def join(rows: Iterator[dict]) -> Iterator[dict]:
        for document in _documents(rows):
            first = next(document)
            yield first | {"piece": first["piece"] + "".join(r["piece"] for r in document)}

    return _stream(pieces, join).select("id", "form", F.col("piece").alias("text"))


def digests(pieces: DataFrame) -> DataFrame:
    """One row per input row of ``fill_in_middle``: id, form, lengths, and digests of the new text and of the old one rebuilt from it."""

    def read_old(rows: Iterator[dict]) -> Iterator[dict]:
        for document in _documents(rows):
            new, digest = next(document), hashlib.sha256()
            for row in document:
                digest.update(row["piece"].encode())
            yield new | {"piece": new["piece"] + digest.hexdigest()}

    both = _stream(_stream(pieces, _to_old_places).sortWithinPartitions("row", "section", "at"), read_old)
    return both.select("id", "n", "form", "prefix_chars", "middle_chars", F.substring("piece", 1, 64).alias("output_sha256"), F.substring("piece", 65, 64).alias("restored_sha256"))


def document_arrangements(spark: SparkSession, folder: str) -> DataFrame:
    """How each of the ``documents`` is rearranged, with digests of its new text and of the text restored from that."""
    return digests(fill_in_middle(read_table(spark, folder, "documents"))).withColumnRenamed("id", "doc_id")
