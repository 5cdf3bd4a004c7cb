"""The bucketed scan agrees with plain windows, and both quantile paths agree."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabspark.operators import ranking as RK


def test_ordered_scan_matches_plain_window(spark):
    # Made-up skewed data: group 0 holds most rows, values repeat, one value is hot.
    rows = [(0 if i % 10 else 1, float((i * 7919) % 503) / 503.0 if i % 13 else 0.5, i % 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, x double, w int").groupBy("g", "x").agg(F.sum("w").alias("w"))
    got = RK.ordered_scan(df, ["g"], "x", RK.probability_bucket(F.col("x"), 64), sums=["w"], following=["x", "w"], descending=True)
    wd = Window.partitionBy("g").orderBy(F.desc("x"))
    want = df.select(
        "g", "x", "w",
        F.sum("w").over(wd.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_w"),
        F.lead("x").over(wd).alias("next_x"),
        F.lead("w").over(wd).alias("next_w"),
    )
    cols = ["g", "x", "w", "cum_w", "next_x", "next_w"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_quantiles_match_percentile(spark):
    rows = [(float(i % 97) * 1.5, float(i) ** 1.3 if i % 11 else None, float("nan"), 7.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "a double, b double, none double, same double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = RK.column_quantiles(df, df.columns, probs)
    for c in ("a", "b", "same"):
        assert got[c] == pytest.approx(df.select(F.percentile(c, F.array(*map(F.lit, probs)))).first()[0], rel=1e-12)
    assert got["none"] is None
    assert RK.column_quantiles(df.limit(0), ["a"], probs) == {"a": None}


def test_known_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert RK.column_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == pytest.approx([1.75, 2.5, 4.75])
