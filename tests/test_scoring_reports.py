"""Evaluation reports against DuckDB SQL, and the operators on a hand-checked fixture."""

import pytest
from pyspark.sql import functions as F

from tabspark.operators import evaluate as E
from tabspark.plans import scoring_reports as R
from tabspark.plans import scoring_sql as S
from tests.compare import assert_same_rows, duck

CASES = [
    ("confusion_matrix", S.CONFUSION_MATRIX_SQL, False),
    ("binary_metrics", S.BINARY_METRICS_SQL, False),
    ("classification_report", S.CLASSIFICATION_REPORT_SQL, False),
    ("roc_auc", S.ROC_AUC_SQL, False),
    ("average_precision", S.AVERAGE_PRECISION_SQL, False),
    ("roc_curve", S.ROC_CURVE_SQL, False),
    ("pr_curve", S.PR_CURVE_SQL, False),
    ("threshold_sweep", S.THRESHOLD_SWEEP_SQL, False),
    ("threshold_sweep_shifted", S.THRESHOLD_SWEEP_SHIFTED_SQL, False),
    ("best_threshold", S.BEST_THRESHOLD_SQL, False),
    ("metrics_by_run", S.METRICS_BY_RUN_SQL, False),
    ("score_histogram_by_run", S.SCORE_HISTOGRAM_BY_RUN_SQL, False),
    ("retried_score_rows", S.RETRIED_SCORE_ROWS_SQL, False),
    ("top_rows", S.TOP_ROWS_SQL, True),
    ("apply_threshold", S.APPLY_THRESHOLD_SQL, False),
    ("score_drift_by_run", S.SCORE_DRIFT_BY_RUN_SQL, False),
    ("calibration_by_run", S.CALIBRATION_BY_RUN_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, ordered, scale):
    folder = f"{data_root}/{scale}"
    got = getattr(R, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered, rel=1e-9, abs_=1e-12)


# Ten scores with ties: (0.8, 1) and (0.8, 0) share a score, as do the two (0.3, 0).
FIXTURE = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.5, 0), (0.4, 1), (0.3, 0), (0.3, 0), (0.2, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def fixture_pairs(spark):
    rows = [(1, i, "test", p, y) for i, (p, y) in enumerate(FIXTURE)]
    return spark.createDataFrame(rows, "run_id long, row_id long, split string, proba double, label int")


def test_areas_on_fixture(fixture_pairs):
    r = E.areas(E.score_table(fixture_pairs, ["run_id"]), ["run_id"]).first()
    assert r["roc_auc"] == pytest.approx(0.854167, abs=1e-6)
    assert r["average_precision"] == pytest.approx(0.770833, abs=1e-6)
    assert (r["positives"], r["negatives"]) == (4, 6)


def test_confusion_at_half(fixture_pairs):
    r = E.confusion_cells(fixture_pairs, 0.5).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (4, 2, 1, 3)


def test_threshold_equal_to_score_is_positive(fixture_pairs):
    r = E.confusion_cells(fixture_pairs, 0.6).first()
    assert r["tp"] == 3 and r["fn"] == 1


def test_sweep_alignment(fixture_pairs):
    curve = E.pr_points(E.score_table(fixture_pairs, ["run_id"], with_next=True), ["run_id"])
    best = E.best_threshold(E.sweep(curve)).first()
    assert best["threshold"] == pytest.approx(0.4) and best["f1"] == pytest.approx(0.8)
    # Shifted, every precision and recall stands beside the next lower score, down to 0.0 for the lowest.
    whole = E.pr_points(E.score_table(fixture_pairs, ["run_id"], with_next=True), ["run_id"], below_full_recall=True)
    shifted = E.sweep(whole, shifted=True).orderBy("step").collect()
    assert [r["threshold"] for r in shifted] == pytest.approx([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 0.9])
    assert max(shifted, key=lambda r: r["f1"])["threshold"] == pytest.approx(0.3)
    rows = E.sweep(curve).orderBy("step").collect()
    assert [r["threshold"] for r in rows[:-1]] == pytest.approx([0.4, 0.5, 0.6, 0.8, 0.9])
    assert rows[-1]["threshold"] is None and rows[-1]["precision"] == 1.0 and rows[-1]["recall"] == 0.0
    f1 = {round(r["threshold"], 2): r["f1"] for r in rows if r["threshold"] is not None}
    assert f1[0.9] == pytest.approx(0.4) and f1[0.8] == pytest.approx(0.571429, abs=1e-6)
    assert f1[0.6] == pytest.approx(0.75) and f1[0.5] == pytest.approx(0.666667, abs=1e-6)


def test_curve_without_positives_keeps_its_end_row(spark):
    pairs = spark.createDataFrame([(1, 0, 0.2, 0), (1, 1, 0.7, 0)], "run_id long, row_id long, proba double, label int")
    curve = E.pr_points(E.score_table(pairs, ["run_id"], with_next=True), ["run_id"]).orderBy("step").drop("shifted_threshold")
    assert [tuple(r) for r in curve.collect()] == [(1, 1, 0.7, 0.0, 1.0, 0.0), (1, 2, None, 1.0, 0.0, 0.0)]


def test_auc_unchanged_by_monotone_transform(fixture_pairs):
    moved = fixture_pairs.withColumn("proba", F.col("proba") ** 3)
    a = E.areas(E.score_table(fixture_pairs, ["run_id"]), ["run_id"]).first()["roc_auc"]
    b = E.areas(E.score_table(moved, ["run_id"]), ["run_id"]).first()["roc_auc"]
    assert a == pytest.approx(b)


def test_single_class_has_null_auc(spark):
    df = spark.createDataFrame([(1, 0, 0.2, 1), (1, 1, 0.7, 1)], "run_id long, row_id long, proba double, label int")
    r = E.areas(E.score_table(df, ["run_id"]), ["run_id"]).first()
    assert r["roc_auc"] is None and r["average_precision"] == pytest.approx(1.0)


def test_first_copy_wins(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    df = spark.createDataFrame(
        [(1, 5, "test", 0.9, 1, t1), (1, 5, "test", 0.1, 1, t0), (1, 6, "test", 0.3, 0, t0)],
        "run_id long, row_id long, split string, proba double, label int, scored_at timestamp",
    )
    got = {r["row_id"]: r["proba"] for r in E.first_copies(df).collect()}
    assert got == {5: 0.1, 6: 0.3}


def test_stability_index_is_zero_for_the_baseline_and_positive_otherwise(spark):
    rows = [(1, i, float(i % 10) / 10 + 0.05) for i in range(200)] + [(2, i, 0.95) for i in range(200)]
    df = spark.createDataFrame(rows, "run_id long, row_id long, proba double")
    out = {r["run_id"]: r["psi"] for r in E.stability_index(E.score_bins(df, ["run_id"], 20), "run_id", 1, 20).collect()}
    assert out[1] == pytest.approx(0.0) and out[2] > 1.0


def test_evaluation_document_feeds_the_threshold(spark, small, tmp_path):
    metrics = {(r["section"], r["metric"]): r["value"] for r in R.evaluation_report(spark, small, output_root=str(tmp_path)).collect()}
    t_star = R.read_threshold_star(str(tmp_path / "evaluation.json"))
    assert t_star == pytest.approx(metrics[("summary", "threshold_star")])
    assert R.read_threshold_star(str(tmp_path / "missing.json"), default=0.5) == 0.5
