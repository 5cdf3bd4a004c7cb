import hashlib
import random

import numpy as np
import pytest

from tabspark.llm.periodic_runs import collapse_runs, find_runs, run_summary


def runs_by_trying_all_periods(words, least_words=6, least_periods=4):
    """Every maximal stretch of every period, without those that have a shorter period."""
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Invented word numbers: repeated patterns of several periods, some nested, between random words."""
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randint(0, 12))
        pattern = rng.choices(range(rng.choice([1, 2, 4, 30])), k=rng.randint(1, 17))
        if rng.random() < 0.3:
            pattern = pattern * rng.randint(2, 5) + rng.choices(range(3), k=1)
        words += (pattern * 9)[: rng.randint(1, 7 * len(pattern))]
    return words


def test_runs_equal_those_from_trying_all_periods():
    rng = random.Random(3)
    for _ in range(3000):
        words = made_up_words(rng)
        periods = rng.choice([3, 4, 5])
        assert find_runs(np.array(words, dtype=np.int64), 6, periods) == runs_by_trying_all_periods(words, 6, periods), words


def test_runs_need_three_periods():
    with pytest.raises(ValueError, match="3 or more"):
        find_runs(np.zeros(9, dtype=np.int64), least_periods=2)


def test_one_endless_word_and_a_very_long_period():
    assert find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]
    pattern = np.random.default_rng(1).integers(0, 9, 30_001)
    assert (1, 150_005, 30_001) in find_runs(np.concatenate([[99], np.tile(pattern, 5), [98]]))


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "say  it\tagain it again it again it again now"), (1, "x x x x x x"), (None, None), (3, ""), (4, " \n"), (5, "X x X x x"), (5, "é\u00a0é " * 6)]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id long, text string, runs int, found string")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()]
    assert got == [
        (1, 10, [(1, 8, 2)], "say it again now"),
        (1, 6, [(0, 6, 1)], "x"),
        (None, 0, [], ""),
        (3, 0, [], ""),
        (4, 0, [], ""),
        (5, 5, [], "X x X x x"),
        (5, 6, [(0, 6, 1)], "é\u00a0é"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b a b q c c c c c c r d e d e d e d e d e d e d e f"
    row = run_summary(spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    runs = "0,10,2\n11,6,1\n18,14,2\n"
    assert tuple(row[0]) == (7, 3, 18, 14, 2, 7000, hashlib.sha256(runs.encode()).hexdigest(), hashlib.sha256(b"a b q c r d e f").hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (8, 0, None, None, None, None, empty, empty)
