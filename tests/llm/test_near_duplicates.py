import random

import pytest

from tabspark.llm.components import connected_components
from tabspark.llm.near_duplicates import _meeting, document_groups, near_duplicates


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def groups_by_comparing_all(rows, width, percent):
    """Component of every id, from all pairs."""
    sets = {k: shingle_set(t, width) for k, t in rows}
    root = {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in ids}


def made_up_texts():
    """Invented word lists: large groups of edited copies, exact copies, unrelated texts and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size, copies, edits in ((60, 150, 6), (25, 40, 2), (200, 30, 14), (8, 30, 1)):
        base = rng.choices(vocabulary, k=size)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [texts[0]] * 20 + [texts[0].upper(), "", None, "  \n\t", "one", "One", "one two", "é É", "x" * 70000]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_from_comparing_all_pairs(spark, width):
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_comparing_all(rows, width, 80)
    assert len(got) == len(rows)


def test_pages_of_one_template_do_not_all_meet(spark):
    """Pages that share 76 of 88 shingles each are under the threshold; the shared ones come late in every set."""
    pages = 400
    rows = [(page, page, True, page * 100 + at if at < 12 else -at, 88 - at, 88) for page in range(pages) for at in range(18)]
    similar = [(1000, 1000, True, 7, 50, 50), (1001, 1001, True, 7, 49, 50)]
    rare = spark.createDataFrame(rows + similar, "node long, component long, outside boolean, shingle long, left long, size long")
    met = _meeting(rare, 80)
    assert met.where("node = 1000 and other = 1001").count() == 1
    assert met.count() <= 20 * pages


def test_empty_table_missing_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, node long, component string, a int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", 0, "", 1), (2, "a b c d e f", 0, "", 1), (None, "a b c d e f", 0, "", 1)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (2, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 160)}}


def test_small_table_equals_comparing_all_pairs(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = groups_by_comparing_all(rows, 2, 80)
    got = document_groups(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
