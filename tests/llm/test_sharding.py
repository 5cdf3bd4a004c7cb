from collections import Counter

import pytest

from tabspark.llm.sharding import document_shards, fill_table, place_on_shards


def fill_by_lists(orders, slots):
    """The same filling with whole preference lists."""
    table = {}
    while len(table) < slots:
        for shard, order in enumerate(orders):
            free = [s for s in order if s not in table]
            if free:
                table[free[0]] = shard
    return [table[s] for s in range(slots)]


def test_shards_take_turns():
    import hashlib

    names, slots = ["a", "b", "c"], 31
    orders = []
    for name in names:
        h = int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big")
        orders.append([(h % slots + i * ((h >> 64) % (slots - 1) + 1)) % slots for i in range(slots)])
    assert fill_table(names, slots) == fill_by_lists(orders, slots)


def test_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = fill_table(names)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 19)
    assert moved < 0.05 * len(table)
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_table(wrong)


def test_rows_keep_columns_and_equal_keys_share_a_shard(spark):
    rows = [(1, "x", "old"), (1, "x", "old"), (None, None, None), (None, "", "y"), (2, "y" * 100000, "z")]
    df = spark.createDataFrame(rows, "k long, slot string, shard string")
    got = place_on_shards(df, ["a", "b", "c"], "k")
    assert sorted(got.columns) == sorted(df.columns)
    shards = {}
    for r in got.collect():
        assert shards.setdefault(r.k, r.shard) == r.shard and r.shard in "abc"
    assert got.count() == 5 and place_on_shards(df.limit(0), ["a"], "k").count() == 0


def test_documents_spread_evenly(spark, medium):
    placed = document_shards(spark, medium, shards=4)
    assert placed.columns == [*spark.read.parquet(f"{medium}/documents.parquet").columns, "shard"]
    rows = placed.collect()
    assert len({r.doc_id for r in rows}) == len(rows) == spark.read.parquet(f"{medium}/documents.parquet").count()
    assert min(Counter(r.shard for r in rows).values()) > len(rows) / 6
