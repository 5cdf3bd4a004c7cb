"""Model choice, comparison, release and explanations, against plain NumPy and pandas versions."""

import itertools
import json

import numpy as np
import pytest

from tabspark.operators.clean import InvalidLabelError
from tabspark.operators.model import Fit, NotConvergedError, newton_fits
from tabspark.plans import model_selection as J

FEATURES = [f"f{i}" for i in range(24)]


@pytest.fixture(scope="module")
def tables(spark, small):
    rows = spark.read.parquet(f"{small}/feature_rows.parquet").toPandas().drop_duplicates("row_id")
    weights = spark.read.parquet(f"{small}/model_weights.parquet").toPandas()
    return rows, {m: dict(zip(w["term"], w["coefficient"], strict=True)) for m, w in weights.groupby("model_id")}


def scores(rows, model):
    """Probabilities of the rows that have every feature of the model, by row_id."""
    used = [f for f in FEATURES if f in model]
    rows = rows.dropna(subset=used)
    margin = model["intercept"] + rows[used].to_numpy(float) @ np.array([model[f] for f in used])
    return dict(zip(rows["row_id"], 1 / (1 + np.exp(-margin)), strict=True))


def auc(positives, negatives):
    p, n = np.array(positives)[:, None], np.array(negatives)[None, :]
    return ((p > n) + 0.5 * (p == n)).mean()


def average_precision(pairs):
    pos = [s for s, y in pairs if y == 1]
    return np.mean([sum(s >= t for s in pos) / sum(s >= t for s, _ in pairs) for t in pos])


def test_compare_models(spark, small, tables):
    rows, weights = tables
    test = rows[(rows.split == "test") & rows.label.notna()]
    labels = dict(zip(test.row_id, test.label, strict=True))
    got = {(r.model_a, r.model_b): r for r in J.compare_models(spark, small).collect()}
    assert set(got) == set(itertools.combinations(sorted(weights), 2))
    for (a, b), r in got.items():
        sa, sb = scores(test, weights[a]), scores(test, weights[b])
        ids = sorted(sa.keys() & sb.keys())
        pos, neg = [i for i in ids if labels[i] == 1], [i for i in ids if labels[i] == 0]
        placement = [{i: auc([s[i]], [s[j] for j in neg]) for i in pos} | {j: auc([s[i] for i in pos], [s[j]]) for j in neg} for s in (sa, sb)]
        apart = {i: placement[0][i] - placement[1][i] for i in ids}
        error = np.sqrt(np.var([apart[i] for i in pos], ddof=1) / len(pos) + np.var([apart[i] for i in neg], ddof=1) / len(neg))
        assert (r.positives, r.negatives) == (len(pos), len(neg))
        aucs = [auc([s[i] for i in pos], [s[i] for i in neg]) for s in (sa, sb)]
        assert (r.auc_a, r.auc_b, r.difference, r.std_error) == pytest.approx((*aucs, aucs[0] - aucs[1], error), rel=1e-9, abs=1e-12)


def test_release(spark, small, tables, tmp_path):
    rows, weights = tables
    val = rows[(rows.split == "val") & rows.label.notna()]
    labels, best = dict(zip(val.row_id, val.label, strict=True)), {}
    for m, model in weights.items():
        pairs = [(s, labels[i]) for i, s in scores(val, model).items()]

        def f1(t, pairs=pairs):
            tp = sum(s >= t and y == 1 for s, y in pairs)
            return 2 * tp / (sum(s >= t for s, _ in pairs) + sum(y == 1 for _, y in pairs))

        best[m] = average_precision(pairs), max((s for s, _ in pairs), key=lambda t: (f1(t), -t))
    chosen = max(best, key=lambda m: (best[m][0], -m))
    want = scores(rows[rows.split == "score"], weights[chosen])
    got = {r.row_id: r for r in J.release_model(spark, small, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for i, r in got.items():
        assert (r.model_id, r.threshold, r.proba) == (chosen, pytest.approx(best[chosen][1]), pytest.approx(want[i]))
        assert r.pred == (r.proba >= r.threshold)
    document = json.load(open(tmp_path / "evaluation" / f"model-{chosen}.json"))
    assert document["val"]["pr_auc"] == pytest.approx(best[chosen][0]) and 0 < document["test"]["roc_auc"] < 1
    left_out = {r.row_id for r in spark.read.parquet(str(tmp_path / "scored" / "quarantine")).collect()}
    assert left_out == set(rows[rows.split == "score"].row_id) - set(want)


def test_reason_codes(spark, small, tables):
    rows, weights = tables
    model, means = weights[1], rows[rows.split == "train"][FEATURES].mean()
    ids, want = scores(rows[rows.split == "score"], model), {}
    for _, row in rows[rows.row_id.isin(ids)].iterrows():
        parts = sorted((-model[f] * (row[f] - means[f]), at, f) for at, f in enumerate(FEATURES) if f in model)
        for position, (lowers, _, name) in enumerate([p for p in parts if p[0] < 0][:3], 1):
            want[row.row_id, position] = name, -lowers
    got = {(r.row_id, r.position): (r.feature, r.contribution) for r in J.reason_codes(spark, small).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9, abs=1e-12) for k in want)


def made_up_training_rows(spark, tmp_path, n=300, **fixed):
    """Invented rows whose label depends on f0; some are repeated, unlabelled or incomplete."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2))
    rows = [(i, "train", float(a), float(b), float(a + rng.normal() > 0.5)) for i, (a, b) in enumerate(x)]
    rows = [(*r[:4], fixed.get("label", r[4])) for r in rows]
    rows += [rows[0], (n, "train", None, 0.0, 1.0), (n + 1, "train", 0.0, float("nan"), 0.0), (n + 2, "train", 1.0, 1.0, None), (n + 3, "val", 1.0, 1.0, 1.0)]
    spark.createDataFrame(rows, "row_id long, split string, f0 double, f1 double, label double").write.parquet(f"{tmp_path}/feature_rows.parquet")
    return np.array([r[2:] for r in rows[:n]])


def fitted(x, y, c):
    """The optimum by plain Newton steps."""
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    x, beta, penalty = np.hstack([np.ones((len(x), 1)), x]), np.zeros(x.shape[1] + 1), np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(penalty + c * (x * (w * p * (1 - p))[:, None]).T @ x, penalty @ beta + c * x.T @ (w * (p - y)))
    return beta


def test_cross_validation_equals_separate_fits(spark, tmp_path):
    data = made_up_training_rows(spark, tmp_path)
    x, y, fold = data[:, :2], data[:, 2], np.arange(len(data)) % 5
    got = J.cross_validate_penalty(spark, str(tmp_path), output_root=str(tmp_path / "out")).collect()
    want = {}
    for c in (0.01, 0.1, 1.0, 10.0):
        measured = []
        for k in range(5):
            beta = fitted(x[fold != k], y[fold != k], c)
            s, held = beta[0] + x[fold == k] @ beta[1:], y[fold == k]
            measured.append((auc(s[held == 1], s[held == 0]), average_precision(list(zip(s, held, strict=True)))))
        want[c] = np.mean(measured, axis=0)
    assert [(r.c, r.folds) for r in got] == [(c, 5) for c in want]
    assert [(r.roc_auc, r.pr_auc) for r in got] == [pytest.approx(tuple(v)) for v in want.values()]
    chosen = max(want, key=lambda c: (round(want[c][0], 12), -c))
    assert [r.c for r in got if r.chosen] == [chosen]
    model = json.load(open(tmp_path / "out" / "model.json"))
    assert [model["intercept"], *model["coefficients"].values()] == pytest.approx(list(fitted(x, y, chosen)))


def test_one_class_and_unfinished_fits_fail(spark, tmp_path):
    made_up_training_rows(spark, tmp_path / "one", label=1.0)
    with pytest.raises(InvalidLabelError, match="single class"):
        J.cross_validate_penalty(spark, str(tmp_path / "one"))
    rows = spark.createDataFrame([(1.0, 0, 1.0), (2.0, 1, 1.0), (3.0, 0, 1.0)], "f0 double, label int, _w double")
    with pytest.raises(NotConvergedError, match="1 of 1"):
        newton_fits(rows, ["f0"], [Fit()], steps=1)
