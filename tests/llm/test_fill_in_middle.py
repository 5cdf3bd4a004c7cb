import hashlib
import random
import re

import pytest

from tabspark.llm import fill_in_middle as module
from tabspark.llm.fill_in_middle import digests, document_arrangements, fill_in_middle, restored, whole_texts


def arranged(doc_id, text):
    """(form, new text, characters of prefix and middle), straight from the rules."""
    groups = [int(g, 16) for g in re.findall("." * 8, hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest())[:4]]
    i, j = sorted(g % (len(text) + 1) for g in groups[:2])
    if text == "" or re.search("<[PSM]>", text) or groups[2] % 100 >= 90:
        return "plain", text, None, None
    p, m, s = text[:i], text[i:j], text[j:]
    return ("spm", f"<S>{s}<P>{p}<M>{m}", i, j - i) if groups[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}", i, j - i)


@pytest.fixture
def odd_rows():
    """Invented texts: short, empty and long ones, marks and parts of marks, repeated rows and missing ids."""
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "é", "漢", "😀", " ", "\n", "<", "P>", "<S", ">"], k=rng.choice([1, 2, 9, 80, 700]))) for _ in range(150)]
    rows = [*enumerate(texts), (200, ""), (201, None), (202, "keep <M> this"), (None, "no id"), (None, "no id"), (None, None), (3, texts[3]), (3, "another text"), (203, "x" * 50_000)]
    return [(*r, 5, "") for r in rows]


def test_new_and_restored_texts(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(module, "PIECE_CHARS", 64)
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, row int, piece string").repartition(5)
    pieces = fill_in_middle(docs)
    assert pieces.selectExpr("max(length(piece))").first()[0] <= 64
    key = lambda r: (str(r[0]), *map(str, r[1:]))
    got = sorted((tuple(r) for r in whole_texts(pieces).collect()), key=key)
    assert got == sorted(((i, *arranged(i, t or "")[:2]) for i, t, *_ in odd_rows), key=key)
    back = sorted(((r.id, r.text) for r in whole_texts(restored(pieces)).collect()), key=key)
    assert back == sorted(((i, t or "") for i, t, *_ in odd_rows), key=key)


def test_digests_and_lengths(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, row int, piece string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text, *_ in odd_rows:
        form, new, prefix, middle = arranged(i, text or "")
        want.append((i, len(text or ""), form, prefix, middle, sha(new), sha(text or "")))
    assert sorted(map(str, (tuple(r) for r in digests(fill_in_middle(docs)).collect()))) == sorted(map(str, want))
    assert digests(fill_in_middle(docs.limit(0))).count() == 0


def test_only_one_shuffle(spark, small):
    plan = document_arrangements(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_documents_table(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_arrangements(spark, small).collect()
    assert len(rows) == len(texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        form, new, prefix, middle = arranged(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(texts[r.doc_id]), form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
