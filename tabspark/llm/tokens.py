"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are encoded in parallel. White
space that follows other text always begins a new pre-token, wherever encoding
started, so two neighbouring chunks resynchronise at the first such place in
their overlap: the earlier one ends there and the later one begins. Where an
overlap has no such place, the chunks around it are put together again first.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 10

_RESYNC = re.compile(r"(?<=\S)[ \t\r\n]")


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, pa.Array]:
    """The encoder of a rank file's content and the bytes of every id."""
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    by_id = [b""] * (max(by_token.values()) + 1)
    for token, rank in by_token.items():
        by_id[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=by_token, special_tokens={}), pa.array(by_id, pa.binary())


def _encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    return encoding.encode_to_numpy(text or "", disallowed_special=())


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _in_parts(batch: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that what is made of them stays small."""
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _with_values(rows: pa.ListArray, make: Callable[[pa.Array], pa.Array]) -> pa.ListArray:
    """The same lists with what ``make`` gives for the values of these rows alone, which may be a slice."""
    return pa.ListArray.from_arrays(pc.subtract(rows.offsets, rows.offsets[0]), make(rows.flatten()))


def _sha256(data: pa.Scalar) -> str | None:
    return hashlib.sha256(data.as_buffer()).hexdigest() if data.is_valid else None


def _resync(overlap: str) -> int | None:
    """Where both chunks that share this text have the same pre-token boundary."""
    found = _RESYNC.search(overlap)
    return found.start() if found else None


class Tokenizer:
    """Encodes and decodes columns with the vocabulary of a ``.tiktoken`` rank file."""

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        with open(ranks_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())
        chunk_chars, overlap_chars = CHUNK_CHARS, OVERLAP_CHARS

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding, _ = _vocabulary(ranks.value)
            return _lists([_encode_text(encoding, t.as_py()) for t in texts])

        @F.arrow_udf("struct<tokens:array<int>,text:string,open:boolean>")
        def encode_chunk(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            encoding, _ = _vocabulary(ranks.value)
            for chunks in batches:
                rows = []
                for text, first, last in zip(*(c.to_pylist() for c in chunks), strict=True):
                    begin = 0 if first else _resync(text[:overlap_chars])
                    after = None if last else _resync(text[chunk_chars:])
                    end = len(text) if last else chunk_chars + (after or 0)
                    whole = begin is not None and (last or after is not None)
                    piece = text[begin or 0 : end]
                    rows.append({"tokens": _encode_text(encoding, piece) if whole else None, "text": None if whole else piece, "open": not last and after is None})
                yield pa.array(rows, type=pa.struct([("tokens", pa.list_(pa.int32())), ("text", pa.string()), ("open", pa.bool_())]))

        @F.arrow_udf("array<int>")
        def join_chunks(texts: pa.Array) -> pa.Array:
            encoding, _ = _vocabulary(ranks.value)
            rows = []
            for chunks in texts:
                parts, waiting, done = [], "", -1
                for chunk in chunks.as_py():
                    if chunk["at"] == done:  # of a repeated row
                        continue
                    done = chunk["at"]
                    if chunk["tokens"] is not None:
                        parts.append(np.array(chunk["tokens"], dtype=np.uint32))
                    else:
                        waiting += chunk["text"]
                        if not chunk["open"]:
                            parts.append(_encode_text(encoding, waiting))
                            waiting = ""
                rows.append(np.concatenate(parts))
            return _lists(rows)

        def texts_of(rows: pa.ListArray) -> pa.Array:
            _, by_id = _vocabulary(ranks.value)
            return pc.if_else(rows.is_valid(), pc.binary_join(_with_values(rows, by_id.take), b""), pa.scalar(None, pa.binary()))

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(texts_of, _in_parts(batch))

        @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
        def digests(batch: pa.Array) -> pa.Array:
            sizes, ids, texts = pc.list_value_length(batch).cast(pa.int64()), [], []
            for rows in _in_parts(batch):
                numbers = pc.binary_join(_with_values(rows, lambda values: values.cast(pa.string())), ",").cast(pa.binary())
                ids += [_sha256(n) for n in pc.if_else(rows.is_valid(), numbers, pa.scalar(None, pa.binary()))]
                texts += map(_sha256, texts_of(rows))
            return pa.StructArray.from_arrays([sizes, pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

        self._encode, self._encode_chunk, self._join_chunks, self._decode, self._digests = encode, encode_chunk, join_chunks, decode, digests

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col`` and ``tokens`` of every row; a null or empty text has no tokens.

        Every input row gives one row, repeated ones too. Ids only need to
        tell apart long documents with the same text.
        """
        docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        is_long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK_CHARS + OVERLAP_CHARS
        short = docs.where(~is_long).select("id", self._encode("text").alias("tokens"))

        starts = F.sequence(F.lit(0), F.length("text") - OVERLAP_CHARS - 1, F.lit(CHUNK_CHARS))
        cut = F.transform(starts, lambda at: F.struct(at.alias("at"), F.col("text").substr(at + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("text"), (at + CHUNK_CHARS + OVERLAP_CHARS >= F.length("text")).alias("last")))
        chunks = docs.where(is_long).select("id", F.xxhash64("text").alias("row"), F.explode(cut).alias("chunk")).select("id", "row", "chunk.*")
        chunks = chunks.repartition("id", "row", "at").withColumn("piece", self._encode_chunk("text", F.col("at") == 0, "last"))
        pieces = F.array_sort(F.collect_list(F.struct("at", "piece.tokens", "piece.text", "piece.open")))
        whole = chunks.groupBy("id", "row").agg(pieces.alias("pieces"), F.count_if(F.col("at") == 0).cast("int").alias("copies"))
        whole = whole.select("id", "pieces", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        whole = whole.select("id", self._join_chunks("pieces").alias("tokens"))
        return short.unionAll(whole).withColumnRenamed("id", id_col)

    def decode(self, tokens: Column) -> Column:
        """The bytes that the ids stand for; null stays null."""
        return self._decode(tokens)

    def digests(self, tokens: Column) -> Column:
        """A struct of ``n_tokens``, the SHA-256 of the ids joined by commas and that of the decoded bytes.

        Applied to newly encoded tokens, it runs in the same Python call, so
        neither ids nor decoded texts travel to the JVM. Null has null digests.
        """
        return self._digests(tokens)


def tokenizer_at(spark: SparkSession, ranks_path: str | None = None) -> Tokenizer:
    """The tokenizer of a rank file; by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    return Tokenizer(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids of each of the ``documents`` and of the text decoded from them."""
    tokenizer = tokenizer_at(spark, ranks_path)
    encoded = tokenizer.encode(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", tokenizer.digests(F.col("tokens")).alias("digests")).select("doc_id", "digests.*")
