"""Choosing, comparing, releasing and explaining models over ``feature_rows`` and ``model_weights``."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.text import nan_to_null
from tabspark.operators import clean as C
from tabspark.operators import evaluate as E
from tabspark.operators import model as M
from tabspark.plans.model_jobs import distinct_rows, features, models, training_rows
from tabspark.session import fresh_dir
from tabspark.sources import outputs as O
from tabspark.sources.files import read_text, write_text

log = logging.getLogger(__name__)
RELEASE = "release.json"


def cross_validate_penalty(
    spark: SparkSession, folder: str, strengths: Sequence[float] = (0.01, 0.1, 1.0, 10.0), folds: int = 5, output_root: str | None = None
) -> DataFrame:
    """Choose the regularisation strength C by cross-validation, then fit and save the model with it.

    All models of all folds are fitted in shared passes over the training rows,
    each with class weights balanced over the rows it sees. A row's fold is its
    ``row_id`` modulo ``folds``; a fold is skipped when it or the rest lacks a
    class. The highest mean ROC AUC wins, ties going to the lower C. Rows
    without a label are left out. The chosen model goes to ``model.json``.
    """
    train, names = training_rows(spark, folder)
    train = train.where("label is not null")
    C.assert_binary_label(train)
    train = train.withColumns({"fold": F.pmod("row_id", F.lit(folds)), "_w": F.lit(1.0)}).persist()
    try:
        counts = {(r["fold"], int(r["label"])): r["count"] for r in train.groupBy("fold", "label").count().collect()}
        total = [sum(n for (_, label), n in counts.items() if label == y) for y in (0, 1)]
        if not all(total):
            raise C.InvalidLabelError("training rows hold a single class; logistic regression needs both")

        def balanced(without: int | None = None) -> dict[int, float]:
            left = [total[y] - (counts.get((without, y), 0) if without is not None else 0) for y in (0, 1)]
            return {y: sum(left) / (2 * n) if n else 0.0 for y, n in enumerate(left)}

        used = [k for k in range(folds) if all(0 < counts.get((k, y), 0) < total[y] for y in (0, 1))]
        fits = [M.Fit(c, balanced(k), k) for c in strengths for k in used]
        fitted = dict(zip(((f.C, f.left_out) for f in fits), M.newton_fits(train, names, fits), strict=True)) if fits else {}

        def probability(c: float):
            out = F.lit(None).cast("double")
            for k in used:
                out = F.when(F.col("fold") == k, fitted[c, k].probability()).otherwise(out)
            return F.struct(F.lit(float(c)).alias("c"), out.alias("proba"))

        scored = train.where(F.col("fold").isin(used)).select("fold", "label", F.explode(F.array(*map(probability, strengths))).alias("s")).select("fold", "label", "s.*")
        found = E.areas(E.score_table(scored, ["c", "fold"]), ["c", "fold"]) if used else spark.createDataFrame([], "c double, roc_auc double, average_precision double")
        means = {r["c"]: r for r in found.groupBy("c").agg(F.avg("roc_auc").alias("roc_auc"), F.avg("average_precision").alias("pr_auc")).collect()}
        chosen = max(strengths, key=lambda c: (means[c]["roc_auc"] if c in means else 0.0, -c))
        model = M.newton_fits(train, names, [M.Fit(chosen, balanced())])[0]
    finally:
        train.unpersist()
    root = output_root or fresh_dir(spark, "cross-validation")
    document = {"C": chosen, "intercept": model.intercept, "coefficients": dict(model.coefficients)}
    write_text(os.path.join(root, "model.json"), json.dumps(document, indent=2))
    rows = [(float(c), len(used), means[c]["roc_auc"] if c in means else None, means[c]["pr_auc"] if c in means else None, c == chosen) for c in strengths]
    return spark.createDataFrame(rows, "c double, folds int, roc_auc double, pr_auc double, chosen boolean")


def choose_release(spark: SparkSession, folder: str, output_root: str) -> dict:
    """Evaluate every stored model and record the best one, with its tuned threshold, as released.

    Writes one evaluation document per model and then ``release.json``, which
    replaces an earlier release in one step. The best model has the highest
    average precision on split val, ties going to the lower id; its threshold
    has the highest F1 there, ties going to the lowest. Fails when val has no
    positives.
    """
    labelled = features(spark, folder).where("split in ('val', 'test') and label is not null").transform(distinct_rows)
    scored = M.predict_proba(labelled, models(spark, folder), keys=["split", "label"]).where("proba is not null")
    by = ["model_id", "split"]
    table = E.score_table(scored, by).persist()
    try:
        areas = {(r["model_id"], r["split"]): r for r in E.areas(table, by).collect()}
        f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("total_p"))
        best = table.where("split = 'val'").groupBy("model_id").agg(F.max_by("score", F.struct(f1, -F.col("score"))).alias("threshold"))
        thresholds = {r["model_id"]: r["threshold"] for r in best.collect()}
    finally:
        table.unpersist()
    on_val = {m: r["average_precision"] for (m, split), r in areas.items() if split == "val" and r["positives"]}
    if not on_val:
        raise C.InvalidLabelError("split val has no positives to choose a model by")
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    for m, pr_auc in on_val.items():
        test = areas.get((m, "test"))
        document = {"model_id": m, "generated_at": stamp, "val": {"pr_auc": pr_auc, "threshold": thresholds[m]}}
        document["test"] = {"roc_auc": test and test["roc_auc"], "pr_auc": test and test["average_precision"]}
        write_text(os.path.join(output_root, "evaluation", f"model-{m}.json"), json.dumps(document, indent=2))
    released = max(on_val, key=lambda m: (on_val[m], -m))
    release = {"model_id": released, "threshold": thresholds[released], "released_at": stamp}
    write_text(os.path.join(output_root, RELEASE), json.dumps(release, indent=2))
    return release


def score_with_release(spark: SparkSession, folder: str, release_root: str, output: str) -> DataFrame:
    """Score the unlabelled rows with the released model and threshold.

    Rows with a missing feature go to ``<output>/quarantine``, the others to
    ``<output>/predictions``, from where they are returned.
    """
    release = json.loads(read_text(os.path.join(release_root, RELEASE)))
    rows = features(spark, folder).where("split = 'score'").transform(distinct_rows)
    good, bad = M.score(rows, models(spark, folder)[release["model_id"]], release["threshold"])
    O.write_csv(good, os.path.join(output, "predictions"))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    written = spark.read.schema("row_id bigint, proba double, pred int").option("header", True).csv(os.path.join(output, "predictions"))
    return written.select("row_id", F.lit(release["model_id"]).cast("long").alias("model_id"), F.lit(release["threshold"]).cast("double").alias("threshold"), "proba", "pred")


def release_model(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Release the best stored model and score the unlabelled rows with what was released."""
    root = output_root or fresh_dir(spark, "release")
    choose_release(spark, folder, root)
    return score_with_release(spark, folder, root, os.path.join(root, "scored"))


def compare_models(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """For each pair of stored models, their ROC AUC on the same rows, the difference and its standard error.

    A positive's placement is the share of negatives with a lower score, a
    negative's the share of positives with a higher one, ties counting half.
    Placements come from one score table of all pairs. A row's two placements
    are subtracted before variances are taken, so what the models have in
    common cancels out.
    """
    known = models(spark, folder)
    rows = features(spark, folder).where((F.col("split") == split) & F.col("label").isNotNull()).transform(distinct_rows)
    probabilities = rows.select("row_id", F.col("label").cast("int").alias("label"), *[m.probability().alias(f"p{i}") for i, m in known.items()])
    pairs = [(a, b) for a in sorted(known) for b in sorted(known) if a < b]
    schema = "model_a long, model_b long, positives long, negatives long, auc_a double, auc_b double, difference double, std_error double"
    if not pairs:
        return spark.createDataFrame([], schema)
    both = [
        F.when(F.col(f"p{a}").isNotNull() & F.col(f"p{b}").isNotNull(), F.array(*[F.struct(F.lit(a).cast("long").alias("model_a"), F.lit(b).cast("long").alias("model_b"), F.lit(side).alias("side"), F.col(f"p{m}").alias("score")) for side, m in (("a", a), ("b", b))]))
        for a, b in pairs
    ]
    pair = ["model_a", "model_b"]
    scored = probabilities.select("row_id", "label", F.explode(F.flatten(F.array_compact(F.array(*both)))).alias("s")).select("row_id", "label", "s.*")
    table = E.score_table(scored, [*pair, "side"], score="score")
    lower_negatives = (F.col("total_n") - F.col("fp") + F.col("n") / 2) / F.nullif("total_n", F.lit(0))
    higher_positives = (F.col("tp") - F.col("p") / 2) / F.nullif("total_p", F.lit(0))
    placed = scored.join(table, [*pair, "side", "score"]).withColumn("placement", F.when(F.col("label") == 1, lower_negatives).otherwise(higher_positives))
    paired = placed.groupBy(*pair, "row_id", "label").agg(*[F.max(F.when(F.col("side") == side, F.col("placement"))).alias(side) for side in "ab"])

    def of(label: int, value):
        return F.when(F.col("label") == label, value)

    found = paired.groupBy(*pair).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.avg(of(1, F.col("a"))).alias("auc_a"),
        F.avg(of(1, F.col("b"))).alias("auc_b"),
        *[F.when(F.count(of(y, F.lit(1))) > 1, F.var_samp(of(y, F.col("a") - F.col("b")))).alias(f"variance{y}") for y in (0, 1)],
    )
    error = F.sqrt(F.col("variance1") / F.col("positives") + F.col("variance0") / F.col("negatives"))
    every = spark.createDataFrame(pairs, "model_a long, model_b long").join(found, pair, "left").na.fill(0, ["positives", "negatives"])
    return every.select(*pair, "positives", "negatives", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"), F.when((F.col("positives") > 1) & (F.col("negatives") > 1), error).alias("std_error"))


def reason_codes(spark: SparkSession, folder: str, model_id: int = 1, most: int = 3) -> DataFrame:
    """Per unlabelled row, the features that raise its score most against the average training row.

    A feature contributes its coefficient times its distance from the training
    mean. Only contributions above zero count, so a row can have fewer than
    ``most``; ties go to the lower feature number. Rows that the model can't
    score are left out.
    """
    model = models(spark, folder)[model_id]
    names, rows = model.features, features(spark, folder).transform(distinct_rows)
    means = rows.where("split = 'train'").agg(*[F.avg(nan_to_null(F.col(f).cast("double"))).alias(f) for f in names]).first()
    parts = [
        F.struct((F.lit(-float(model.coefficients[f])) * (F.col(f) - F.lit(means[f]))).alias("lowers"), F.lit(at).alias("at"), F.lit(f).alias("feature"))
        for at, f in enumerate(names)
        if means[f] is not None
    ]
    if not parts:
        return spark.createDataFrame([], "row_id long, position int, feature string, contribution double")
    top = F.slice(F.array_sort(F.filter(F.array(*parts), lambda part: part["lowers"] < 0)), 1, most)
    found = rows.where((F.col("split") == "score") & ~model.has_missing()).select("row_id", F.posexplode(top).alias("at", "part"))
    return found.select("row_id", (F.col("at") + 1).alias("position"), "part.feature", (-F.col("part.lowers")).alias("contribution"))
