import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import language_model
from tabspark.llm.language_model import document_scores, score_documents


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_base(rows, texts, held_out):
    counts = Counter(t for i, text in texts.items() if not held_out(i) for t in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = tokens_of(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_table_scores_and_held_out_texts_gain(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = document_scores(spark, medium).collect()
    check_base(rows, texts, lambda i: zlib.crc32(str(i).encode()) % 10 == 0)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_and_frequent_tokens_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 6)
    texts = dict(enumerate(["a b a", "A\tb\x0bc", "", None, "unseen é words", "x " * 60000, "a b a", "q"]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("token", F.lit("clash"))
    check_base(score_documents(docs, F.col("doc_id") == 4).collect(), texts, lambda i: i == 4)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
    assert all(r.n_known == 0 for r in score_documents(docs, F.lit(True)).collect())


def test_code_probabilities_sum_to_one():
    """All codes that a token could have share a probability of one, whatever came before."""
    rng = np.random.default_rng(1)
    mixer = language_model.Mixer(rng.integers(0, 50, (language_model.PREDICTORS, 2, language_model.CELLS)))
    before = rng.integers(0, 2**63, 5, dtype=np.uint64)
    after = (np.arange(256, dtype=np.uint64) << np.uint64(56)) | np.uint64(1)
    start = mixer.log_probability(before)
    total = sum(math.exp(mixer.log_probability(np.append(before, t)) - start) for t in after)
    assert total == pytest.approx(1, abs=1e-3)


def test_repeated_ids_are_scored_apart(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 2)
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "é"), (None, "a b"), (2, "")]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (2, 2), (3, 3), (5, 5), (5, 5)]
    for r in got:
        size = {5: 7, 3: 3, 2: 2}.get(r.n_tokens)
        assert r.bits_per_byte == (size and pytest.approx(-r.score / math.log10(2) / size))
