"""Processed-feature, training and scoring jobs against DuckDB SQL and a NumPy Newton solve."""

import numpy as np
import pytest

from tabspark.operators import model as M
from tabspark.plans import model_jobs as J
from tabspark.plans import model_sql as S
from tests.compare import assert_same_rows, duck

CASES = [
    ("enforce_feature_contract", S.ENFORCE_FEATURE_CONTRACT_SQL),
    ("predict_proba", S.PREDICT_PROBA_SQL),
    ("batch_score", S.BATCH_SCORE_SQL),
    ("score_and_evaluate", S.SCORE_AND_EVALUATE_SQL),
    ("class_weights", S.CLASS_WEIGHTS_SQL),
    ("attach_weights", S.ATTACH_WEIGHTS_SQL),
    ("load_processed_split", S.LOAD_PROCESSED_SPLIT_SQL),
    ("validate_binary_label", S.VALIDATE_BINARY_LABEL_SQL),
    ("write_splits", S.WRITE_SPLITS_SQL),
    ("rescore_runs", S.RESCORE_RUNS_SQL),
    ("write_predictions", S.WRITE_PREDICTIONS_SQL),
    ("feature_drift_by_split", S.FEATURE_DRIFT_BY_SPLIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    folder = f"{data_root}/{scale}"
    got = getattr(J, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-9, abs_=1e-12)


def test_audit_reads_back_what_was_written(spark, small):
    rows = J.audit_predictions(spark, small).collect()
    assert rows and all(r["files"] >= 1 and r["header_ok"] and r["matches"] for r in rows)


def test_batch_score_fails_naming_missing_features(spark, small):
    df = J.features(spark, small).drop("f3", "f7")
    model = J.models(spark, small)[1]
    with pytest.raises(M.MissingColumnError, match="f3, f7"):
        M.score(df, model)


def test_enforce_contract_names_missing(spark, small):
    df = J.features(spark, small).drop("f4")
    with pytest.raises(M.MissingColumnError, match="f4"):
        M.enforce_feature_contract(df, ["f1", "f4"])


def _newton(X, y, w, C=1.0, iters=100):
    """Minimise 0.5 |beta|^2 + C * sum(w_i * logloss_i) with a free intercept by Newton's method."""
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xb @ beta))
        grad = pen @ beta + C * Xb.T @ (w * (p - y))
        hess = pen + C * (Xb * (w * p * (1 - p))[:, None]).T @ Xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.mark.parametrize("mode", ["balanced", "none"])
def test_training_reaches_the_optimum(spark, medium, mode):
    train, names = J.training_rows(spark, medium)
    pdf = train.select(*names, "label").toPandas()
    X, y = pdf[names].to_numpy(float), pdf["label"].to_numpy(float)
    if mode == "balanced":
        n, n1 = len(y), y.sum()
        w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
        got = J.train_logistic_regression(spark, medium).collect()
    else:
        w = np.ones_like(y)
        got = J.train_unweighted_logistic(spark, medium).collect()
    beta = _newton(X, y, w)
    want = dict(zip(["intercept"] + names, beta))
    for r in got:
        exact = want[r["term"]]
        tol = 1e-4 if abs(exact) < 0.01 else 1e-4 * abs(exact)
        assert abs(r["coefficient"] - exact) <= tol, (r["term"], r["coefficient"], exact)


def test_single_class_is_rejected(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "f0 double, label int").withColumn("weight", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0))
    with pytest.raises(ValueError, match="single class"):
        M.fit_logistic(df, ["f0"])


def test_training_job_rejects_invalid_labels(spark, data_root):
    from tabspark.operators.clean import InvalidLabelError

    # The odd table set has training rows without a label; the training job validates and fails.
    with pytest.raises(InvalidLabelError, match="null"):
        J.train_and_save(spark, f"{data_root}/odd")


def test_fit_leaves_unlabelled_rows_out(spark, data_root):
    rows = J.train_logistic_regression(spark, f"{data_root}/odd").collect()
    assert len(rows) == 25 and all(r["coefficient"] == r["coefficient"] for r in rows)
