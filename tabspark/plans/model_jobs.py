"""Training, scoring and processed-split jobs over ``feature_rows``, ``model_weights`` and the scoring tables."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import clean as C
from tabspark.operators import evaluate as E
from tabspark.operators import model as M
from tabspark.session import fresh_dir
from tabspark.sources import outputs as O
from tabspark.sources.files import write_text
from tabspark.sources.tables import read_table

log = logging.getLogger(__name__)

LABELLED_SPLITS = ("train", "val", "test")
PREDICTION_HEADER = "row_id,proba,pred"


def features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_rows")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each row_id once. Rows sharing a row_id are exact copies, so a whole-row distinct (a hash
    aggregate on the columns) gives the same rows as keeping one per row_id, without sorting."""
    return df.dropDuplicates()


def models(spark: SparkSession, folder: str) -> dict[int, M.LinearModel]:
    return M.load_models(read_table(spark, folder, "model_weights"))


def _run(spark: SparkSession, folder: str, run_id: int):
    rows = read_table(spark, folder, "scoring_runs").where(F.col("run_id") == run_id).collect()
    if not rows:
        raise ValueError(f"run {run_id} is not in scoring_runs")
    return rows[0]


def enforce_feature_contract(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Scoring input bound to model ``model_id``'s contract: row_id, then its features in order."""
    model = models(spark, folder)[model_id]
    return M.enforce_feature_contract(features(spark, folder), model.features)


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class probability of every feature row under every stored model."""
    return M.predict_proba(features(spark, folder), models(spark, folder))


def batch_score(
    spark: SparkSession,
    folder: str,
    run_id: int = 1,
    threshold: float | None = None,
    output_root: str | None = None,
    evaluation_path: str | None = None,
) -> DataFrame:
    """Scoring job: the run's model over every feature row, written under the run's output folder.

    The threshold is ``threshold`` if given, else the tuned threshold of an
    evaluation document at ``evaluation_path``, else the run's, else 0.5.
    Rows with a null or NaN feature the model uses go to a quarantine table
    beside the output. The output folder is replaced as a whole, so a rerun
    after a stop leaves neither partial nor duplicate rows. Returns the rows
    read back from what was written.
    """
    run = _run(spark, folder, run_id)
    model = models(spark, folder)[run["model_id"]]
    if threshold is None and evaluation_path is not None:
        from tabspark.plans.scoring_reports import read_threshold_star

        threshold = read_threshold_star(evaluation_path, default=run["threshold"] if run["threshold"] is not None else 0.5)
    t = threshold if threshold is not None else (run["threshold"] if run["threshold"] is not None else 0.5)
    root = output_root or fresh_dir(spark, "batch-score")
    good, bad = M.score(features(spark, folder), model, t)
    out = os.path.join(root, run["output_path"])
    O.write_csv(good, out)
    bad.write.mode("overwrite").parquet(out.rstrip("/") + "_quarantine")
    return spark.read.schema("row_id bigint, proba double, pred int").option("header", True).csv(out)


def score_and_evaluate(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Scores labelled feature rows with one model, then ROC AUC and average precision per split."""
    model = models(spark, folder)[model_id]
    rows = features(spark, folder).where(F.col("split").isin(*LABELLED_SPLITS))
    rows = rows.transform(distinct_rows)
    scored = rows.where(~model.has_missing()).select(
        "split", "row_id", F.col("label").cast("int").alias("label"), model.probability().alias("proba")
    )
    table = E.score_table(scored, ["split"])
    ar = E.areas(table, ["split"])
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(ar, on="split").select(
        "split", "rows", "positives", "roc_auc", F.col("average_precision").alias("pr_auc")
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return M.class_weights(features(spark, folder).where(F.col("split") == "train"))


def attach_weights(spark: SparkSession, folder: str, mode: str = "auto", stored: dict | None = None) -> DataFrame:
    train = M.as_int_label(features(spark, folder).where(F.col("split") == "train"))
    return M.attach_weights(train, mode, stored).select("row_id", "label", "weight")


def load_processed_split(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """One processed split in contract order: row_id, split, f0..fN as double, integer label."""
    df = features(spark, folder).where(F.col("split") == split)
    names = M.feature_names(df)
    df = M.as_int_label(df)
    return df.select("row_id", "split", *[F.col(f).cast("double").alias(f) for f in names], "label")


def validate_binary_label(spark: SparkSession, folder: str) -> DataFrame:
    df = features(spark, folder).where(F.col("split").isin(*LABELLED_SPLITS))
    return C.validate_binary_label(df, "label", "split").select("split", "rows", "invalid", "ok")


def write_splits(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Writes labelled rows as one CSV folder per split (header, integer label, row key) and reads them back."""
    df = features(spark, folder).where(F.col("split").isin(*LABELLED_SPLITS))
    names = M.feature_names(df)
    root = output_root or fresh_dir(spark, "splits")
    out = df.select("row_id", *names, F.col("label").cast("int").alias("label"), "split")
    O.write_csv(out, root, partition_by=["split"])
    schema = "row_id bigint, " + ", ".join(f"{n} double" for n in names) + ", label int, split string"
    back = spark.read.schema(schema).option("header", True).csv(root)
    return back.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
    )


def training_rows(spark: SparkSession, folder: str, split: str = "train") -> tuple[DataFrame, list[str]]:
    """Rows of a split with each row_id once and no null or NaN feature."""
    df = features(spark, folder).where(F.col("split") == split).transform(distinct_rows)
    names = M.feature_names(df)
    return df.where(M.complete_rows(df, names)), names


def _fit(spark: SparkSession, folder: str, mode: str, C_: float = 1.0):
    train, names = training_rows(spark, folder)
    unlabelled = train.where(F.col("label").isNull()).count()
    if unlabelled:
        log.info("%d training rows without a label are left out", unlabelled)
    train = train.where(F.col("label").isNotNull())
    C.assert_binary_label(train)
    train = M.as_int_label(train)
    weighted = M.attach_weights(train, mode)
    pipeline, model = M.fit_logistic(weighted, names, C=C_, build_model=False)
    return pipeline, model, names


def train_logistic_regression(spark: SparkSession, folder: str, C_: float = 1.0) -> DataFrame:
    """Coefficients of class-weighted (balanced) L2 logistic regression on the training rows."""
    _, model, names = _fit(spark, folder, "balanced", C_)
    return M.coefficient_table(spark, model, names)


def train_unweighted_logistic(spark: SparkSession, folder: str, C_: float = 1.0) -> DataFrame:
    """The same regression with every row weighing 1.0."""
    _, model, names = _fit(spark, folder, "none", C_)
    return M.coefficient_table(spark, model, names)


def train_and_save(spark: SparkSession, folder: str, output_root: str | None = None, C_: float = 1.0) -> DataFrame:
    """Training job: validate labels, fit balanced logistic regression, measure val and test, save model and metrics."""
    labelled = features(spark, folder).where(F.col("split").isin(*LABELLED_SPLITS)).transform(distinct_rows)
    names = M.feature_names(labelled)
    complete = M.complete_rows(labelled, names)
    left_out = labelled.groupBy("split").agg(F.count_if(~complete).alias("n")).collect()
    for r in left_out:
        if r["n"]:
            log.info("split %s: %d rows left out for null or NaN features", r["split"], r["n"])
    C.assert_binary_label(labelled.where(complete))
    usable = M.as_int_label(labelled.where(complete))
    train = usable.where(F.col("split") == "train")
    weighted = M.attach_weights(train, "balanced")
    pipeline, model = M.fit_logistic(weighted, names, C=C_)

    held = usable.where(F.col("split").isin("val", "test")).select(
        "split", "row_id", "label", model.probability().alias("proba")
    ).withColumn("run_id", F.lit(0))
    group = ["split"]
    ar = E.areas(E.score_table(held, group), group)
    rt = E.rates(E.confusion_cells(held, 0.5, group))
    both = ar.join(rt, on=group).withColumnRenamed("average_precision", "pr_auc")
    wanted = {"val": ["roc_auc", "pr_auc", "accuracy", "f1", "precision", "recall"], "test": ["roc_auc", "pr_auc", "accuracy", "f1"]}
    rows = []
    for r in both.collect():
        rows += [(r["split"], m, float(r[m]) if r[m] is not None else None) for m in wanted.get(r["split"], [])]
    out = spark.createDataFrame(rows, "split string, metric string, value double")

    root = output_root or fresh_dir(spark, "train")
    pipeline.write().overwrite().save(os.path.join(root, "model"))
    write_text(os.path.join(root, "metrics.json"), json.dumps({f"{s}/{m}": v for s, m, v in rows}, indent=2))
    return out


def rescore_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes each run's probabilities from features and the run's model; counts disagreements.

    The run's model is chosen by a CASE over model ids with coefficients
    inlined, so the only join is scored pairs to feature rows on row_id.
    """
    scored = read_table(spark, folder, "scored_rows").where(F.col("proba").isNotNull())
    pairs = E.first_copies(scored).select("run_id", "row_id", "proba")
    run_models = read_table(spark, folder, "scoring_runs").select("run_id", "model_id")
    feats = features(spark, folder).transform(distinct_rows)
    ms = models(spark, folder)
    expected = None
    missing = None
    for m, model in sorted(ms.items()):
        cond = F.col("model_id") == F.lit(m)
        expected = F.when(cond, model.probability()) if expected is None else expected.when(cond, model.probability())
        missing = F.when(cond, model.has_missing()) if missing is None else missing.when(cond, model.has_missing())
    joined = pairs.join(run_models, on="run_id").join(feats.withColumn("_has", F.lit(True)), on="row_id", how="left")
    flagged = joined.select(
        "run_id",
        "model_id",
        "proba",
        (F.col("_has").isNull() | F.coalesce(missing, F.lit(True))).alias("_missing"),
        expected.alias("_expected"),
    )
    per_run = flagged.groupBy("run_id", "model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_missing")).alias("missing_features"),
        F.count_if(~F.col("_missing") & (F.abs(F.col("proba") - F.col("_expected")) > 0.00005)).alias("mismatched"),
    )
    return run_models.join(per_run, on=["run_id", "model_id"], how="left").select(
        "run_id",
        "model_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("missing_features", F.lit(0)).cast("long").alias("missing_features"),
        F.coalesce("mismatched", F.lit(0)).cast("long").alias("mismatched"),
    )


def prediction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's scored rows once per (run, row), with the decision at the run's threshold."""
    scored = read_table(spark, folder, "scored_rows").where(F.col("proba").isNotNull())
    pairs = E.first_copies(scored).select("run_id", "row_id", "proba")
    t = read_table(spark, folder, "scoring_runs").select("run_id", F.col("threshold"))
    p = pairs.join(t, on="run_id", how="left").withColumn("t", F.coalesce("threshold", F.lit(0.5)))
    return p.select("run_id", "row_id", "proba", (F.col("proba") >= F.col("t")).cast("int").alias("pred"))


def _run_folders(spark: SparkSession, folder: str, with_rows: DataFrame) -> dict[int, str]:
    present = {r["run_id"] for r in with_rows.select("run_id").distinct().collect()}
    runs = read_table(spark, folder, "scoring_runs").select("run_id", "output_path").collect()
    return {r["run_id"]: r["output_path"] for r in runs if r["run_id"] in present}


def write_predictions(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Writes row_id, proba, pred with a header under each run's output folder; counts per run."""
    preds = prediction_rows(spark, folder).persist()
    root = output_root or fresh_dir(spark, "predictions")
    folders = _run_folders(spark, folder, preds)
    O.write_per_group(preds.where(F.col("run_id").isin(list(folders))), "run_id", folders, root, ["row_id", "proba", "pred"])
    counts = preds.where(F.col("run_id").isin(list(folders))).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("pred") == 1).alias("positives")
    )
    result = spark.createDataFrame(counts.collect(), "run_id bigint, rows bigint, positives bigint")
    preds.unpersist()
    return result


def audit_predictions(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Writes predictions, then reads every run folder back: files, rows, header check, agreement."""
    root = output_root or fresh_dir(spark, "predictions")
    written = write_predictions(spark, folder, root)
    folders = _run_folders(spark, folder, written)
    audit = O.audit_csv_folders(spark, {g: os.path.join(root, p) for g, p in folders.items()}, PREDICTION_HEADER)
    return audit.join(written.select("run_id", F.col("rows").alias("_w")), on="run_id", how="left").select(
        "run_id", "files", "rows", "header_ok", F.coalesce(F.col("rows") == F.col("_w"), F.lit(False)).alias("matches")
    )


def feature_drift_by_split(spark: SparkSession, folder: str, bins: int = 10, baseline: str = "train") -> DataFrame:
    """Input drift: population stability index of every feature in each split against the training split.

    Bins are equal-width over the training range of the feature (values
    outside it fall in the end bins); nulls and NaN are left out. All
    features go through one unpivot and one grouped count, then the small
    (feature, split, bin) table is compared with the baseline split.
    """
    df = features(spark, folder)
    names = M.feature_names(df)
    long = df.select(
        "split", F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])).alias("kv")
    ).select("split", "kv.feature", F.nanvl("kv.value", F.lit(None).cast("double")).alias("value")).where(F.col("value").isNotNull())
    ranges = long.where(F.col("split") == baseline).groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width > 0, F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1))).otherwise(F.lit(0))
    binned = long.join(ranges, on="feature").groupBy("feature", "split", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = binned.select("feature", "split").distinct().select("feature", "split", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(binned, on=["feature", "split", "bin"], how="left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    totals = full.groupBy("feature", "split").agg(F.sum("rows").alias("total"))
    shares = full.join(totals, on=["feature", "split"]).withColumn("share", (F.col("rows") + 0.5) / (F.col("total") + 0.5 * bins))
    base = shares.where(F.col("split") == baseline).select("feature", "bin", F.col("share").alias("base"))
    return (
        shares.where(F.col("split") != baseline)
        .join(base, on=["feature", "bin"])
        .groupBy("feature", "split")
        .agg(F.first("total").alias("rows"), F.sum((F.col("share") - F.col("base")) * F.log(F.col("share") / F.col("base"))).alias("psi"))
    )
