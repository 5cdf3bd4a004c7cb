"""Cleaning steps, preview samples and training labels on small made-up tables, compared by value."""

import pytest

from tabspark.operators import clean as C
from tabspark.operators.clean import InvalidLabelError
from tabspark.operators.profile import sample_rows
from tabspark.plans.model_jobs import train_and_save

SCHEMA = "customerID string, source_file string, Contract string, Churn string, MonthlyCharges double"
ROWS = [
    (" id1 ", " f ", "\tMonthly ", "Yes\n", 1.5),
    ("id2", "f", None, None, float("nan")),
    ("id3", "f", "  ", None, None),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(1)


def test_identifiers_go_and_the_rest_stays(spark, table):
    got = C.drop_identifiers(table.drop("MonthlyCharges"))
    assert got.columns == ["source_file", "Contract", "Churn"]
    assert [tuple(r) for r in got.collect()] == [r[1:4] for r in ROWS]


def test_trimming_keeps_nulls_and_excluded_columns(table):
    got = [tuple(r) for r in C.trim_strings(table.drop("MonthlyCharges")).collect()]
    assert got == [(" id1 ", " f ", "Monthly", "Yes"), ("id2", "f", None, None), ("id3", "f", "", None), (None, None, None, None)]


def test_rows_without_data_go(table):
    # Only NaN is no data either; a blank text is.
    got = C.drop_empty_rows(table, meta_columns=("customerID", "source_file")).collect()
    assert [r.customerID for r in got] == [" id1 ", "id3"]


def test_samples_are_rows_of_the_table_whatever_the_partitioning(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS seventh")
    first = sorted(map(tuple, sample_rows(df, 20, seed=1).collect()))
    assert first == sorted(map(tuple, sample_rows(df.repartition(9), 20, seed=1).collect()))
    assert len(set(first)) == 20 and all(i % 7 == s for i, s in first)
    assert first != sorted(map(tuple, sample_rows(df, 20, seed=2).collect()))
    assert sample_rows(df.limit(3), 20).count() == 3


def test_training_checks_only_the_labels_it_uses(spark, tmp_path):
    rows = [(i, split, float(i % 10), float(i % 10 > 4)) for split, at in (("train", 0), ("val", 100), ("test", 200)) for i in range(at, at + 40)]
    schema = "row_id long, split string, f0 double, label double"
    unused = [(900, "train", None, None), (901, "val", float("nan"), 0.5), (902, "score", 1.0, None)]
    spark.createDataFrame(rows + unused, schema).write.parquet(str(tmp_path / "good" / "feature_rows.parquet"))
    got = {(r.split, r.metric): r.value for r in train_and_save(spark, str(tmp_path / "good"), str(tmp_path / "out")).collect()}
    assert len(got) == 10 and got["val", "roc_auc"] == got["test", "roc_auc"] == 1.0
    spark.createDataFrame([*rows, (903, "val", 1.0, 0.5)], schema).write.parquet(str(tmp_path / "bad" / "feature_rows.parquet"))
    with pytest.raises(InvalidLabelError, match="0.5"):
        train_and_save(spark, str(tmp_path / "bad"), str(tmp_path / "out"))
