"""Subscriber cleaning and profiling reports against independent DuckDB SQL."""

import pytest

from tabspark.plans import subscriber_reports as R
from tabspark.plans import subscriber_sql as S
from tests.compare import assert_same_rows, duck

CASES = [
    ("clean_table", S.CLEAN_TABLE_SQL, False),
    ("coerce_numeric", S.COERCE_NUMERIC_SQL, False),
    ("churn_rate_by_contract", S.CHURN_RATE_BY_CONTRACT_SQL, True),
    ("target_rate_by", S.TARGET_RATE_BY_SQL, True),
    ("target_rate_report", S.TARGET_RATE_REPORT_SQL, False),
    ("mutual_information", S.MUTUAL_INFORMATION_SQL, True),
    ("null_profile", S.NULL_PROFILE_SQL, True),
    ("distinct_counts", S.DISTINCT_COUNTS_SQL, False),
    ("table_overview", S.TABLE_OVERVIEW_SQL, False),
    ("target_distribution", S.TARGET_DISTRIBUTION_SQL, True),
    ("unmapped_label_rows", S.UNMAPPED_LABEL_ROWS_SQL, True),
    ("binarize_label", S.BINARIZE_LABEL_SQL, False),
    ("target_correlation", S.TARGET_CORRELATION_SQL, True),
    ("iqr_outlier_counts", S.IQR_OUTLIER_COUNTS_SQL, False),
    ("iqr_outlier_counts_unguarded", S.IQR_OUTLIER_COUNTS_UNGUARDED_SQL, False),
    ("numeric_histogram", S.NUMERIC_HISTOGRAM_SQL, False),
    ("null_drilldown", S.NULL_DRILLDOWN_SQL, True),
    ("profile_by_source_file", S.PROFILE_BY_SOURCE_FILE_SQL, False),
    ("churn_rate_by_tenure_band", S.CHURN_RATE_BY_TENURE_BAND_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, ordered, scale):
    folder = f"{data_root}/{scale}"
    got = getattr(R, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered, rel=1e-9, abs_=1e-9)


def test_documents_are_written(spark, small, tmp_path):
    import json

    R.profile_report(spark, small, output_root=str(tmp_path)).collect()
    R.profile_digest(spark, small, output_root=str(tmp_path)).collect()
    report = json.load(open(tmp_path / "report.json"))
    digest = json.load(open(tmp_path / "profile_digest.json"))
    assert report["rows"] > 0 and report["target"] == "Churn" and "generated_at" in digest
    assert all(round(v, 3) == v for v in digest["top_numeric_corr"].values() if v is not None)


def test_union_by_name_aligns_parts(spark):
    from tabspark.sources.tables import union_by_name

    a = spark.createDataFrame([(1, "x")], "b int, a string")
    b = spark.createDataFrame([("y",)], "a string")
    rows = [tuple(r) for r in union_by_name([a, b]).collect()]
    assert sorted(rows, key=str) == sorted([("x", "1"), ("y", None)], key=str)
