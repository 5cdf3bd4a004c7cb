import hashlib
import random
import re

from tabspark.llm import decontamination
from tabspark.llm.decontamination import document_contamination, drop_contaminated, find_contamination


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_brute_force(text, items):
    """Word count, hit words and found items, by comparing every window with every place."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def made_up_rows():
    """Invented texts with copied passages, odd punctuation and non-ASCII letters."""
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma-3", "été", "x", "Straße", "42", "it's", "ﬁn"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 10, 11, 25])))) for i in range(12)]
    items += [(3, items[3][1]), (50, ""), (51, None), (None, "alpha"), (52, "?!"), (53, items[5][1])]
    docs = []
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(items)[1] or "", " ".join(rng.choices(vocabulary, k=3))]
        docs.append(rng.choice([" ", "\n", "... ", "é"]).join(parts).replace(" ", rng.choice([" ", "  ", ", "])))
    return list(enumerate([*docs, "", None, "alpha", "\x00\x01"])), items


def compare(spark):
    docs, items = made_up_rows()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in find_contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text in docs:
        found = got[doc].found
        assert (found.n_words, found.n_hit, found["items"]) == by_brute_force(text, [i for i in items if i[0] is not None])
        assert sum(len(words_of(text[s.start : s.end])) for s in found.spans) == found.n_hit


def test_hits_equal_brute_force(spark):
    compare(spark)


def test_a_benchmark_in_several_blocks_gives_the_same_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    compare(spark)


def test_filter_keeps_clean_rows_and_columns(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage}!", 1), (2, "clean", 2), (2, "clean", 2), (None, None, 3)], "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.found for r in kept.collect()) == [2, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_table_digest(spark, small):
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_contamination(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = by_brute_force(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), digest, hit > 0)
