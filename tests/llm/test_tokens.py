import base64
import hashlib
import os
import random

import pytest
import tiktoken

from tabspark.llm import tokens
from tabspark.llm.tokens import PATTERN, document_tokens, tokenizer_at


@pytest.fixture(scope="module")
def plain():
    """The same vocabulary used directly, text by text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Invented texts of all lengths: words, white space runs, contractions, digits, emoji and no white space at all."""
    rng = random.Random(9)
    parts = ["word", " the", "  ", "\n\n", "\t", "'re", "!'s", "é", "naïve", "12345", "😀", "\x1c", " ", "\u0085", "...", "<|endoftext|>", "漢字"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 30, 300, 2000]))) for _ in range(60)]
    return [*texts, "x" * 900, "漢字" * 500, " " * 700, "a b" + "c" * 400 + " d" * 200, "", None]


def test_ids_equal_the_plain_encoder_and_decode_to_the_text(spark, plain, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 100)
    monkeypatch.setattr(tokens, "OVERLAP_CHARS", 12)
    texts = made_up_texts()
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (60, texts[60]), (60, texts[60])]
    tokenizer = tokenizer_at(spark)
    encoded = tokenizer.encode(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.tokens, bytes(r.text)) for r in encoded.withColumn("text", tokenizer.decode("tokens")).collect())
    want = sorted((-1 if i is None else i, plain.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert got == want


def test_empty_table(spark):
    assert tokenizer_at(spark).encode(spark.createDataFrame([], "doc_id long, text string, tokens int")).count() == 0


def test_table_digests(spark, small, plain):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_tokens(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
