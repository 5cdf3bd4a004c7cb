import random

import pytest

from tabspark.llm import overlap_join
from tabspark.llm.overlap_join import document_overlaps, overlap_groups


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def groups_by_comparing_all(texts, width, percent):
    """(size, least position reached) of every text, from all pairs."""
    sets, group = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def made_up_texts():
    """Invented word lists: large groups of edited copies around the threshold, exact copies, unrelated texts and odd rows."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for size, copies, edits in ((60, 120, 2), (30, 60, 1), (250, 60, 6), (1060, 12, 20), (9, 30, 1), (120, 80, 3)):
        base = rng.choices(vocabulary, k=size)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], [words[at], "more"]])
            texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(100)]
    texts += [texts[0]] * 20 + [texts[0].upper(), "", None, "  \n\t", "one", "One", "one two", "é É", "x" * 70000]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (2, 75), (1, 100)])
def test_groups_equal_those_from_comparing_all_pairs(spark, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id long, text string, node int, tile string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs, width=width, percent=percent).collect()}
    assert got == dict(enumerate(groups_by_comparing_all(texts, width, percent)))


def test_threshold_out_of_range(spark):
    with pytest.raises(ValueError, match="50 to 100"):
        overlap_groups(spark.createDataFrame([], "doc_id long, text string"), percent=40)


def test_repeated_and_missing_ids(spark):
    rows = [(4, "a b c d"), (4, "A b c d"), (4, "something else entirely"), (None, "a b c d"), (None, ""), (9, "a b c  d"), (None, "lonely"), (2, None)]
    got = overlap_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(4, 2, 4), (4, 2, 4), (4, 1, 4), (None, 2, 4), (None, 0, None), (9, 2, 4), (None, 1, None), (2, 0, 2)]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))
    assert overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pages_of_one_template_make_few_pairs(spark, monkeypatch):
    """Made-up pages that share most of their text but stay under the threshold are told apart by their bitmaps."""
    rng = random.Random(2)
    template = [f"t{i}" for i in range(100)]
    pages = []
    for page in range(400):
        words = list(template)
        for at in rng.sample(range(100), 3):
            words[at] = f"p{page}x{at}"
        pages.append((page, " ".join(words)))
    made = []
    across = overlap_join._pairs_across
    monkeypatch.setattr(overlap_join, "_pairs_across", lambda *a: made.append(across(*a)) or made[-1])
    got = overlap_groups(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: g for i, (_, g) in enumerate(groups_by_comparing_all([t for _, t in pages], 3, 90))}
    assert made[0].count() < 4 * len(pages)


def test_documents_table(spark, small):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").na.fill("").collect())
    want = groups_by_comparing_all([t for _, t in rows], 3, 90)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_overlaps(spark, small).collect()}
    assert got == {i: (n, rows[g][0]) for (i, _), (n, g) in zip(rows, want, strict=True)}
