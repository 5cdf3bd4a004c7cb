"""Logistic models: feature contracts, class weights, training and scoring.

A fitted model is a handful of coefficients, so scoring inlines them as
literals in one column expression: a map-only projection with no join, no
shuffle and no Python on the executors. Training uses MLlib's
``LogisticRegression`` (distributed L-BFGS) with the penalty rescaled so the
optimum is that of ``0.5 * |w|^2 + C * sum(weight_i * logloss_i)``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.lookup import constant_array
from tabspark.functions.text import is_missing
from tabspark.operators.clean import InvalidLabelError, MissingColumnError, require_columns

INTERCEPT = "intercept"
MAX_TERMS = 1_000_000
#: Up to so many features with a column each, regressions are fitted by Newton steps.
NEWTON_FEATURES = 1000
#: The most frequent features, whose part of the Hessian is kept as a full matrix.
COMMON_FEATURES = 1000


def _feature_number(name: str) -> tuple[int, str]:
    m = re.fullmatch(r"[A-Za-z_]*?(\d+)", name)
    return (int(m.group(1)), name) if m else (1 << 30, name)


@dataclass(frozen=True)
class LinearModel:
    """Intercept and per-feature coefficients; absent features weigh zero and are not used."""

    intercept: float
    coefficients: Mapping[str, float] = field(default_factory=dict)
    model_id: int | None = None

    @property
    def features(self) -> list[str]:
        """Features the model uses, in ascending feature number (the contract order)."""
        return sorted(self.coefficients, key=_feature_number)

    def margin(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f in self.features:
            expr = expr + F.col(f"`{f}`").cast("double") * F.lit(float(self.coefficients[f]))
        return expr

    def encoded_probability(self, features: Sequence[str], numbers: int) -> Column:
        """Probability of rows that hold the first ``numbers`` of the ``features`` as columns and name
        those of the others that are 1 in the array ``ones``; null when a column is null or NaN."""
        weights = constant_array([*(float(self.coefficients.get(f, 0.0)) for f in features), 0.0])
        own = LinearModel(self.intercept, {f: self.coefficients.get(f, 0.0) for f in features[:numbers]})
        margin = F.aggregate("ones", own.margin(), lambda total, i: total + F.get(weights, i))
        return F.when(~own.has_missing(), F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))

    def has_missing(self) -> Column:
        """True when a feature the model uses is null or NaN."""
        cond = F.lit(False)
        for f in self.features:
            cond = cond | is_missing(F.col(f"`{f}`").cast("double"))
        return cond

    def probability(self) -> Column:
        """1 / (1 + exp(-margin)); null when a used feature is null or NaN."""
        return F.when(~self.has_missing(), F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin())))


def load_models(weights: DataFrame, model_col: str = "model_id", term_col: str = "term", value_col: str = "coefficient") -> dict[int, LinearModel]:
    """Read a long (model, term, coefficient) table into models; its size is checked before collecting."""
    n = weights.count()
    if n > MAX_TERMS:
        raise ValueError(f"model table has {n} terms, more than the {MAX_TERMS} that are inlined into expressions")
    by_model: dict[int, dict[str, float]] = {}
    for r in weights.select(model_col, term_col, value_col).collect():
        by_model.setdefault(r[0], {})[r[1]] = r[2]
    return {
        m: LinearModel(terms.get(INTERCEPT, 0.0), {t: w for t, w in terms.items() if t != INTERCEPT}, m)
        for m, terms in by_model.items()
    }


def enforce_feature_contract(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ("row_id",)) -> DataFrame:
    """Keys then the contract features as double, in contract order; fails naming every missing feature."""
    require_columns(df, list(features), "contract feature")
    return df.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"`{f}`").cast("double").alias(f) for f in features])


def predict_proba(df: DataFrame, models: Mapping[int, LinearModel], keys: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per (model, input row): model_id, keys, proba. Each model is a literal expression."""
    structs = [
        F.struct(F.lit(m).cast("long").alias("model_id"), model.probability().alias("proba"))
        for m, model in sorted(models.items())
    ]
    out = df.select(*[F.col(f"`{k}`") for k in keys], F.explode(F.array(*structs)).alias("_m"))
    return out.select("_m.model_id", *keys, "_m.proba")


def score(df: DataFrame, model: LinearModel, threshold: float = 0.5, keys: Sequence[str] = ("row_id",)) -> tuple[DataFrame, DataFrame]:
    """Scored rows (keys, proba, pred) and quarantined rows (keys) whose used features are null or NaN."""
    require_columns(df, model.features, "model feature")
    flagged = df.select(*[F.col(f"`{k}`") for k in keys], model.has_missing().alias("_bad"), model.margin().alias("_m"))
    proba = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_m")))
    good = flagged.where(~F.col("_bad")).select(*keys, proba.alias("proba"))
    good = good.select(*keys, "proba", (F.col("proba") >= F.lit(float(threshold))).cast("int").alias("pred"))
    bad = flagged.where(F.col("_bad")).select(*keys)
    return good, bad


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (k * n_c) per label present; a single class gets 1.0.

    Rows without a label belong to no class and are not counted.
    """
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("int").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rows = counts.collect()
    n, k = sum(r["rows"] for r in rows), len(rows)
    data = [(r["label"], r["rows"], 1.0 if k == 1 else n / (k * r["rows"])) for r in rows]
    return df.sparkSession.createDataFrame(data, "label int, rows bigint, weight double")


def weight_expression(weights: Mapping[int, float], label: str = "label") -> Column:
    """A per-row weight looked up from a small {label: weight} map, as a CASE expression."""
    expr = None
    for lab, w in sorted(weights.items()):
        cond = F.col(label).cast("int") == F.lit(int(lab))
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr if expr is not None else F.lit(None).cast("double")


def resolve_weights(df: DataFrame, mode: str = "auto", stored: Mapping[int, float] | None = None, label: str = "label") -> dict[int, float]:
    """none: every class 1.0; balanced: computed from ``df``; auto: ``stored`` when given, else balanced."""
    if mode == "none":
        labels = df.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("label")).distinct()
        return {r["label"]: 1.0 for r in labels.collect()}
    if mode == "auto" and stored:
        return {int(k): float(v) for k, v in stored.items()}
    if mode in ("balanced", "auto"):
        return {r["label"]: r["weight"] for r in class_weights(df, label).collect()}
    raise ValueError("mode is 'none', 'balanced' or 'auto'")


def attach_weights(df: DataFrame, mode: str = "auto", stored: Mapping[int, float] | None = None, label: str = "label") -> DataFrame:
    """Adds a ``weight`` column by class (see ``resolve_weights``)."""
    return df.withColumn("weight", weight_expression(resolve_weights(df, mode, stored, label), label))


def complete_rows(df: DataFrame, features: Sequence[str]) -> Column:
    """True when none of ``features`` is null or NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & ~is_missing(F.col(f"`{f}`").cast("double"))
    return cond


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    weight: str | None = "weight",
    C: float = 1.0,
    max_iter: int = 200,
    tol: float = 1e-6,
    newton_steps: int = 30,
    newton_max_features: int = NEWTON_FEATURES,
    build_model: bool = True,
    ones: str | None = None,
):
    """Fit L2 logistic regression minimising 0.5 * |w|^2 + C * sum(weight_i * logloss_i).

    The intercept is free and features are not standardised. Up to
    ``newton_max_features`` features the optimum is found by distributed
    Newton steps from zero (each one pass: per-partition gradient and Hessian
    with NumPy, summed by a grouped aggregate), which land on the exact
    optimum in a few passes even when one-hot blocks that sum to one make the
    problem ill-conditioned. Wider models use MLlib's L-BFGS, with regParam =
    1 / (C * sum of weights) since MLlib minimises the weighted mean loss plus
    regParam / 2 * |w|^2. Returns a ``PipelineModel`` (feature assembly and an
    MLlib logistic model carrying the coefficients; None when ``build_model`` is
    off and Newton steps suffice) and a ``LinearModel``.

    Rows may name their one-hot features in the array column ``ones`` instead
    of holding a column for each (see ``newton_fits``). Then Newton steps fit
    any number of features; that is without a built model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    if ones and (build_model or not newton_steps):
        raise ValueError("rows with a column of ones are fitted by Newton steps only, without a built model")
    y = F.col(label)
    w = F.col(weight) if weight else F.lit(1.0)
    own = [f for f in features if f in df.columns] if ones else features
    marked = [F.col(f"`{ones}`")] if ones else []
    data = df.select(*[F.col(f"`{f}`").cast("double").alias(f) for f in own], *marked, y.cast("double").alias("label"), w.alias("_w"))
    data = data.persist()
    try:
        stats = data.agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos"), F.sum("_w").alias("w")).first()
        if not stats["neg"] or not stats["pos"]:
            raise InvalidLabelError("training rows hold a single class; logistic regression needs both")
        newton = (bool(ones) or len(features) <= newton_max_features) and newton_steps > 0
        if newton and not build_model:
            return None, newton_fits(data, features, [Fit(C)], newton_steps, ones=ones)[0]
        assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="_w",
            regParam=1.0 / (C * float(stats["w"])),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=0 if newton else max_iter,
            tol=tol,
            family="binomial",
        )
        pipeline = Pipeline(stages=[assembler, lr]).fit(data)
        fitted = pipeline.stages[-1]
        if newton:
            found = newton_fits(data, features, [Fit(C)], newton_steps)[0]
            beta = [found.intercept, *(found.coefficients[f] for f in features)]
            pipeline.stages[-1] = logistic_stage(beta, fitted.uid)
        else:
            beta = [float(fitted.intercept)] + [float(c) for c in fitted.coefficients.toArray()]
    finally:
        data.unpersist()
    coefs = dict(zip(features, beta[1:]))
    return pipeline, LinearModel(beta[0], coefs)


def logistic_stage(beta: Sequence[float], uid: str | None = None):
    """An MLlib logistic model with the given intercept and coefficients, so that it scores and saves like a fitted one."""
    from pyspark import SparkContext
    from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
    from pyspark.ml.common import _py2java
    from pyspark.ml.linalg import Vectors

    sc = SparkContext._active_spark_context
    new = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        uid or LogisticRegression().uid, _py2java(sc, Vectors.dense(beta[1:])), float(beta[0])
    )
    model = LogisticRegressionModel(new)
    model._transfer_params_from_java()
    return model


class NotConvergedError(RuntimeError):
    """A fit did not reach its optimum in the allowed number of steps."""


@dataclass(frozen=True)
class Fit:
    """One of several regressions fitted together: its ``C``, a weight per label on top of the rows' own, a fold it leaves out."""

    C: float = 1.0
    class_weights: Mapping[int, float] = field(default_factory=lambda: {0: 1.0, 1: 1.0})
    left_out: int | None = None


def _solve(common, rare, gradient):
    """The solution of a symmetric, positive definite system whose matrix is mostly zeros outside its first rows and columns.

    ``common`` is the full matrix of the first unknowns, ``rare`` the rest of
    the upper triangle as rows, columns and values. The rest is eliminated
    first, which is exact where its unknowns don't meet each other; conjugate
    gradients correct for those that do.
    """
    import numpy as np

    c, n = len(common), len(gradient) - len(common)
    if not n:
        return np.linalg.solve(common, gradient)
    row, col, value = rare
    beside = row < c
    (b_row, b_col, b), (s_row, s_col, s) = ((row[at], col[at] - c, value[at]) for at in (beside, ~beside))
    s_row, off = s_row - c, s_row - c != s_col
    bound = np.bincount(s_col, np.abs(s), n) + np.bincount(s_row[off], np.abs(s[off]), n)

    def down(x):
        return np.bincount(b_row, b * x[b_col], c)

    def up(x):
        return np.bincount(b_col, b * x[b_row], n)

    def times(x):
        x, y = x[:c], x[c:]
        among = np.bincount(s_row, s * y[s_col], n) + np.bincount(s_col[off], s[off] * y[s_row[off]], n)
        return np.concatenate([common @ x + down(y), up(x) + among])

    left = common.copy()
    order = np.argsort(b_col, kind="stable")
    for start in range(0, n, 4096):
        part = order[slice(*np.searchsorted(b_col, [start, start + 4096], sorter=order))]
        block = np.zeros((c, 4096))
        block[b_row[part], b_col[part] - start] = b[part] / np.sqrt(bound[b_col[part]])
        left -= block @ block.T
    inverse = np.linalg.inv(left)

    def nearly(r):
        x = inverse @ (r[:c] - down(r[c:] / bound))
        return np.concatenate([x, (r[c:] - up(x)) / bound])

    x, r = np.zeros(c + n), gradient
    toward = z = nearly(r)
    for _ in range(1000):
        if np.linalg.norm(r) <= 1e-10 * np.linalg.norm(gradient):
            break
        ahead = times(toward)
        length = (r @ z) / (toward @ ahead)
        x, rest = x + length * toward, r - length * ahead
        near = nearly(rest)
        toward, r, z = near + (rest @ near) / (r @ z) * toward, rest, near
    return x


def newton_fits(
    data: DataFrame, features: Sequence[str], fits: Sequence[Fit], steps: int = 30, tol: float = 1e-8, ones: str | None = None, common: int = COMMON_FEATURES
) -> list[LinearModel]:
    """The exact optima of several weighted L2 objectives over the same rows, found in shared passes.

    ``data`` has the features, ``label``, a row weight ``_w`` and, where a fit
    leaves a fold out, ``fold``. In each pass every partition reduces its rows
    to the gradient and Hessian of each unfinished fit with NumPy, a batch at a
    time, and a grouped sum adds the parts. Only the sums that are not zero reach
    the driver, which solves the system. Newton steps square the
    error, so after a step below ``tol`` the rest is rounding. Fails when a fit
    is not done after ``steps``.

    With ``ones``, only the first of the ``features`` need columns; that array
    column holds the numbers of the others that are 1 in a row, in ascending
    order and equally many in each row. ``len(features)`` stands for none. A row then costs
    as many additions as it has pairs of such features, however many there are.
    Of these, the ``common`` most frequent ones have a full matrix in each task;
    the sums of rarer ones are left to the grouped sum.
    """
    import numpy as np

    cols, d = list(features), len(features) + 1
    own = [c for c in cols if c in data.columns] if ones else cols
    e = len(own) + 1
    # Where the intercept and each feature stand in the system: common ones first, none last.
    place, c = np.arange(d + 1), d
    if ones and d - e > common:
        c = e + common
        seen = data.select(F.explode(ones).alias("i")).where(F.col("i") < d - 1).groupBy("i").count().toPandas()
        rows = np.zeros(d - e)
        rows[seen["i"].to_numpy() - e + 1] = seen["count"].to_numpy()
        place[e + np.argsort(-rows, kind="stable")] = np.arange(e, d)
    betas = np.zeros((len(fits), d))
    open_fits = list(range(len(fits)))
    penalty = np.array([0.0] + [1.0] * (d - 1))
    fold = F.col("fold") if any(f.left_out is not None for f in fits) else F.lit(0)
    x = F.array(*[F.col(f"`{c}`").cast("double") for c in own]).cast("array<double>").alias("x")
    marked = (F.col(f"`{ones}`") if ones else F.array()).cast("array<int>").alias("ones")
    packed = data.select(x, marked, F.col("label").cast("double").alias("label"), F.col("_w").cast("double").alias("_w"), fold.cast("long").alias("fold"))

    for _ in range(steps):
        # Plain values only, so that executors needn't import this package. The sums of
        # a fit are numbered: d for the gradient, then d for each row of the Hessian.
        todo = [(betas[i].copy(), [fits[i].class_weights.get(y, 0.0) for y in (0, 1)], fits[i].left_out) for i in open_fits]

        def parts(batches, todo=todo):
            import pyarrow as pa

            def sums(k, v):
                return pa.RecordBatch.from_arrays([pa.array(k), pa.array(v)], names=["k", "v"])

            g, h = np.zeros((len(todo), d)), np.zeros((len(todo), c, c))
            for batch in batches:
                y, w, fold = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "_w", "fold"))
                x = np.hstack([np.ones((len(y), 1)), batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(y), e - 1)])
                at = place[batch.column("ones").flatten().to_numpy(zero_copy_only=False).astype("int64") + 1]
                at = at.reshape(len(y), -1) if len(at) else at.reshape(len(y), 0)
                if c < d:
                    at = np.sort(at, axis=1)
                first, second = np.triu_indices(at.shape[1])
                near = np.minimum(at, c)
                pairs = (near[:, first] * (c + 1) + near[:, second]).ravel()
                rare, which = np.nonzero((at >= c) & (at < d))
                rare_pair, pair = np.nonzero((at[:, second] >= c) & (at[:, second] < d)) if len(rare) else (rare, which)

                def totals(places, values, size):
                    return np.bincount(places, np.repeat(values, len(places) // len(y)), size)

                for i, (beta, by_class, left_out) in enumerate(todo):
                    weight = w * np.where(y == 1, by_class[1], by_class[0])
                    if left_out is not None:
                        weight = weight * (fold != left_out)
                    p = 1.0 / (1.0 + np.exp(-(x @ beta[:e] + np.append(beta, 0.0)[at].sum(axis=1))))
                    away, curve = weight * (p - y), weight * p * (1.0 - p)
                    g[i, :e] += x.T @ away
                    h[i, :e, :e] += (x * curve[:, None]).T @ x
                    if len(pairs):
                        g[i] += totals(at.ravel(), away, d + 1)[:d]
                        for k in range(e):
                            h[i, k] += totals(near.ravel(), curve * x[:, k], c + 1)[:c]
                        h[i] += totals(pairs, curve, (c + 1) ** 2).reshape(c + 1, c + 1)[:c, :c]
                    if len(rare):
                        start = i * d * (d + 1) + d
                        beside = np.arange(e) * d + at[rare, which][:, None]
                        yield sums(start + beside.ravel(), (x[rare] * curve[rare, None]).ravel())
                        yield sums(start + at[rare_pair, first[pair]] * d + at[rare_pair, second[pair]], curve[rare_pair])
            upper = np.triu_indices(c)
            numbers = np.concatenate([np.arange(d), d + upper[0] * d + upper[1]])
            for i in range(len(todo)):
                values = np.concatenate([g[i], h[i][upper]])
                filled = np.flatnonzero(values)
                yield sums(i * d * (d + 1) + numbers[filled], values[filled])

        found = packed.mapInArrow(parts, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
        fit_of, k = np.divmod(found["k"].to_numpy(), d * (d + 1))
        v = found["v"].to_numpy()
        fitting, open_fits = open_fits, []
        for at, i in enumerate(fitting):
            mine = fit_of == at
            row, col = np.divmod(k[mine], d)
            total = fits[i].C * v[mine]
            gradient = penalty * betas[i]
            gradient[col[row == 0]] += total[row == 0]
            # The penalty adds 1 to the diagonal, also for features without rows.
            row, col, total = (np.concatenate(two) for two in ((row[row > 0] - 1, np.arange(d)), (col[row > 0], np.arange(d)), (total[row > 0], penalty)))
            near = col < c
            half = np.bincount(row[near] * c + col[near], total[near], c * c).reshape(c, c)
            step = _solve(half + half.T - np.diag(np.diag(half)), (row[~near], col[~near], total[~near]), gradient)
            betas[i] = betas[i] - step
            if not np.max(np.abs(step)) <= tol * max(1.0, float(np.max(np.abs(betas[i])))):
                open_fits.append(i)
        if not open_fits:
            return [LinearModel(float(b[0]), dict(zip(cols, map(float, b[place[1:d]]), strict=True))) for b in betas]
    raise NotConvergedError(f"{len(open_fits)} of {len(fits)} fits did not converge in {steps} steps")


def coefficient_table(spark, model: LinearModel, features: Sequence[str]) -> DataFrame:
    rows = [(INTERCEPT, model.intercept)] + [(f, model.coefficients.get(f, 0.0)) for f in features]
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_names(df: DataFrame, prefix: str = "f") -> list[str]:
    """Columns named ``<prefix><number>``, in number order."""
    names = [c for c in df.columns if re.fullmatch(rf"{prefix}\d+", c)]
    return sorted(names, key=_feature_number)


def as_int_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Integer label (1.0 becomes 1); fails when the column is absent."""
    require_columns(df, [label], "label column")
    if isinstance(df.schema[label].dataType, T.IntegerType):
        return df
    return df.withColumn(label, F.col(label).cast("int"))


__all__ = [
    "INTERCEPT",
    "Fit",
    "LinearModel",
    "MissingColumnError",
    "NotConvergedError",
    "as_int_label",
    "attach_weights",
    "class_weights",
    "coefficient_table",
    "complete_rows",
    "enforce_feature_contract",
    "feature_names",
    "fit_logistic",
    "load_models",
    "logistic_stage",
    "newton_fits",
    "predict_proba",
    "resolve_weights",
    "score",
    "weight_expression",
]
