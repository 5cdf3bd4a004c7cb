"""Constant tables inside expressions."""

from pyspark.sql import functions as F

from tabspark.functions.lookup import constant_array, looked_up


def test_texts_of_any_length_are_looked_up(spark):
    texts = ["", "a", " No\n", 'say "No"', "é" * 63, "é" * 64, *(f"{'x' * 3000}{i}" for i in range(500))]
    entries = {text: i + 0.1 for i, text in enumerate(texts)}
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "b", "x" * 3000]], "t string")
    found = rows.select("t", looked_up(F.col("t"), entries, "double", -1.0).alias("v"))
    assert {r.t: r.v for r in found.collect()} == {**entries, None: -1.0, "b": -1.0, "x" * 3000: -1.0}
    assert "x" * 3000 not in found._jdf.queryExecution().toString()


def test_constant_array_keeps_every_digit(spark):
    values = [0.1 + 0.2, -1e-300, 3.0]
    assert spark.range(1).select(constant_array(values)).first()[0] == values
