"""Evaluation reports over scoring output (``scored_rows`` and ``scoring_runs``).

Single-run reports filter on run and split before anything else, so the
predicates reach the Parquet scan. A (run_id, row_id) pair counts once: the
earliest written copy is kept.
"""

from __future__ import annotations

import json
import logging
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import evaluate as E
from tabspark.sources.files import read_text, write_text
from tabspark.sources.tables import read_table

log = logging.getLogger(__name__)

GROUP = ["run_id", "split"]
ROWS_PER_TASK = 1_000_000


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_rows")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_runs")


def _pairs(spark, folder, run_id, split):
    return E.labelled_pairs(scored(spark, folder), run_id, split)


def confusion_matrix(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test", threshold: float = 0.5) -> DataFrame:
    return E.confusion_cells(_pairs(spark, folder, run_id, split), threshold).select("tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test", threshold: float = 0.5) -> DataFrame:
    cells = E.confusion_cells(_pairs(spark, folder, run_id, split), threshold)
    return E.rates(cells).select("rows", "accuracy", "precision", "recall", "f1")


def classification_report(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test", threshold: float = 0.5) -> DataFrame:
    return E.class_report(E.confusion_cells(_pairs(spark, folder, run_id, split), threshold))


def _table(spark, folder, run_id, split, with_next=False):
    return E.score_table(_pairs(spark, folder, run_id, split), GROUP, with_next=with_next)


def roc_auc(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test") -> DataFrame:
    return E.areas(_table(spark, folder, run_id, split), GROUP).select("positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test") -> DataFrame:
    return E.areas(_table(spark, folder, run_id, split), GROUP).select("positives", "average_precision")


def roc_curve(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test") -> DataFrame:
    return E.roc_points(_table(spark, folder, run_id, split, True), GROUP).select("step", "threshold", "fpr", "tpr")


def pr_curve(spark: SparkSession, folder: str, run_id: int = 1, split: str = "test") -> DataFrame:
    return E.pr_points(_table(spark, folder, run_id, split, True), GROUP).select("step", "threshold", "precision", "recall", "baseline")


def _sweep(spark, folder, run_id, split, shifted):
    curve = E.pr_points(_table(spark, folder, run_id, split, True), GROUP, below_full_recall=shifted)
    return E.sweep(curve, shifted=shifted)


def threshold_sweep(spark: SparkSession, folder: str, run_id: int = 1, split: str = "val") -> DataFrame:
    return _sweep(spark, folder, run_id, split, False).select("step", "threshold", "precision", "recall", "f1")


def threshold_sweep_shifted(spark: SparkSession, folder: str, run_id: int = 1, split: str = "val") -> DataFrame:
    return _sweep(spark, folder, run_id, split, True).select("step", "threshold", "precision", "recall", "f1")


def best_threshold(spark: SparkSession, folder: str, run_id: int = 1, split: str = "val", alignment: str = "correct") -> DataFrame:
    if alignment not in ("correct", "shifted"):
        raise ValueError("alignment is 'correct' or 'shifted'")
    return E.best_threshold(_sweep(spark, folder, run_id, split, alignment == "shifted"))


def split_metrics(spark: SparkSession, folder: str, run_id: int = 1, threshold: float = 0.5) -> DataFrame:
    """Validation and test metrics of one run at a fixed threshold, keyed (split, metric)."""
    pairs = E.labelled_pairs(scored(spark, folder), run_id).where(F.col("split").isin("val", "test"))
    ar = E.areas(E.score_table(pairs, GROUP), GROUP)
    rt = E.rates(E.confusion_cells(pairs, threshold, GROUP))
    both = ar.join(rt, on=GROUP, how="full")
    metrics = {
        "val": ["roc_auc", "pr_auc", "accuracy", "f1", "precision", "recall"],
        "test": ["roc_auc", "pr_auc", "accuracy", "f1"],
    }
    named = both.withColumnRenamed("average_precision", "pr_auc")
    out = None
    for split, names in metrics.items():
        part = named.where(F.col("split") == split).select(
            F.inline(F.array(*[F.struct(F.col("split"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names]))
        )
        out = part if out is None else out.unionByName(part)
    return out


def _run_thresholds(spark, folder, default: float = 0.5) -> DataFrame:
    return runs(spark, folder).select("run_id", "model_id", F.coalesce("threshold", F.lit(default)).alias("t"))


def metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every run on its labelled rows: counts, ROC AUC, average precision, F1 at the run's threshold."""
    pairs = E.labelled_pairs(scored(spark, folder))
    ar = E.areas(E.score_table(pairs, ["run_id"]), ["run_id"])
    t = _run_thresholds(spark, folder).select("run_id", "t")
    with_t = pairs.join(t, on="run_id", how="left").withColumn("t", F.coalesce("t", F.lit(0.5)))
    f1 = E.rates(E.confusion_cells(with_t, F.col("t"), ["run_id"])).select("run_id", "rows", "f1")
    return ar.join(f1, on="run_id").select(
        "run_id", "rows", "positives", "roc_auc", F.col("average_precision").alias("pr_auc"), "f1"
    )


def metrics_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model over all its runs' labelled test rows, pooled as (run, row) observations."""
    pairs = E.labelled_pairs(scored(spark, folder), split="test")
    m = pairs.join(runs(spark, folder).select("run_id", "model_id"), on="run_id")
    ar = E.areas(E.score_table(m, ["model_id"]), ["model_id"])
    counts = m.groupBy("model_id").agg(F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("rows"))
    return counts.join(ar, on="model_id").select(
        "model_id", "runs", "rows", "positives", "roc_auc", F.col("average_precision").alias("pr_auc")
    )


def score_histogram_by_run(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Scores per run in fixed bins of width 1/bins, split by label state (1, 0, unlabelled)."""
    s = scored(spark, folder).where(F.col("proba").isNotNull())
    pairs = E.first_copies(s)
    b = F.least(F.floor(F.col("proba") * bins), F.lit(bins - 1)).cast("int")
    state = F.coalesce(F.col("label").cast("string"), F.lit("unlabelled"))
    return pairs.groupBy("run_id", b.alias("bin"), state.alias("label_state")).agg(F.count(F.lit(1)).alias("rows"))


def approx_roc_auc(spark: SparkSession, folder: str, bins: int = 1 << 17) -> DataFrame:
    """ROC AUC per run from a fixed-size score histogram; runs with one class are left out."""
    pairs = E.labelled_pairs(scored(spark, folder))
    return E.binned_areas(pairs, ["run_id"], bins).where(F.col("roc_auc_approx").isNotNull())


def retried_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs written more than once per run, extra copies, and pairs whose copies disagree.

    Hardly any pair repeats, so counting takes memory for every row of a task;
    tasks therefore get about ROWS_PER_TASK rows each, however large the table is.
    """
    s = scored(spark, folder)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(s.count() / ROWS_PER_TASK))
    s = s.repartition(tasks, "run_id", "row_id")
    per_pair = s.groupBy("run_id", "row_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_distinct(F.struct("proba", "label", "split")).alias("versions"),
    ).where(F.col("c") > 1)
    per_run = per_pair.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("repeated_pairs"),
        F.sum(F.col("c") - 1).alias("extra_rows"),
        F.count_if(F.col("versions") > 1).alias("conflicting_pairs"),
    )
    return per_run.join(runs(spark, folder).select("run_id", "attempts"), on="run_id", how="left").select(
        "run_id", "attempts", "repeated_pairs", "extra_rows", "conflicting_pairs"
    )


def top_rows(spark: SparkSession, folder: str, run_id: int = 1, k: int = 10) -> DataFrame:
    """The k highest-scored rows of a run (row_id breaks ties), as a distributed top-k."""
    s = scored(spark, folder).where((F.col("run_id") == run_id) & F.col("proba").isNotNull())
    top = E.first_copies(s).orderBy(F.desc("proba"), F.asc("row_id")).limit(k)
    from pyspark.sql import Window

    pos = F.row_number().over(Window.orderBy(F.desc("proba"), F.asc("row_id")))
    return top.select(pos.cast("int").alias("position"), "row_id", "proba", "label")


def apply_threshold(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Decisions for every scored row: the override, else the run's threshold, else 0.5."""
    t = _run_thresholds(spark, folder).select("run_id", F.col("t").alias("run_t"))
    s = scored(spark, folder).join(t, on="run_id", how="left")
    chosen = F.lit(float(threshold)) if threshold is not None else F.coalesce("run_t", F.lit(0.5))
    s = s.withColumn("threshold", chosen)
    return s.select("run_id", "row_id", "proba", "threshold", E.predicted(s, F.col("threshold")).alias("pred"))


def evaluation_metrics(pairs: DataFrame, tuning_split: str = "val", report_split: str = "test") -> tuple[DataFrame, float | None]:
    """The evaluation job's long-form metrics and the tuned threshold, for one run's labelled pairs."""
    tune = pairs.where(F.col("split") == tuning_split)
    curve = E.pr_points(E.score_table(tune, GROUP, with_next=True), GROUP)
    best = E.best_threshold(E.sweep(curve)).collect()
    t_star = best[0]["threshold"] if best else None
    test = pairs.where(F.col("split") == report_split).cache()
    ar = E.areas(E.score_table(test, GROUP), GROUP).collect()
    roc, ap = (ar[0]["roc_auc"], ar[0]["average_precision"]) if ar else (None, None)
    rows = [
        ("summary", "roc_auc", roc),
        ("summary", "pr_auc", ap),
        ("summary", "threshold_default", 0.5),
        ("summary", "threshold_star", t_star),
    ]
    for section, t in (("at_default", 0.5), ("at_star", t_star)):
        if t is None:
            continue
        cells = E.confusion_cells(test, t)
        r = cells.collect()[0]
        rep = {x["name"]: x for x in E.class_report(cells).collect()}
        rows += [(section, c, float(r[c])) for c in ("tn", "fp", "fn", "tp")]
        for cls in ("1", "0"):
            rows += [(section, f"{m}_{cls}", rep[cls][m]) for m in ("precision", "recall", "f1")]
        rows.append((section, "accuracy", rep["accuracy"]["precision"]))
        for avg, name in (("macro avg", "macro"), ("weighted avg", "weighted")):
            rows += [(section, f"{name}_{m}", rep[avg][m]) for m in ("precision", "recall", "f1")]
    test.unpersist()
    out = pairs.sparkSession.createDataFrame(rows, "section string, metric string, value double")
    return out, t_star


def write_evaluation(metrics: DataFrame, t_star: float | None, out_dir: str, job_name: str) -> str:
    """Write the evaluation document (job name, UTC stamp, metrics); the scoring job reads threshold_star from it."""
    import datetime as dt

    doc = {"job_name": job_name, "generated_at": dt.datetime.now(dt.timezone.utc).isoformat(), "test": {}}
    for r in metrics.collect():
        doc["test"].setdefault(r["section"], {})[r["metric"]] = r["value"]
    doc["test"]["threshold_star"] = t_star
    path = os.path.join(out_dir, "evaluation.json")
    write_text(path, json.dumps(doc, indent=2))
    return path


def read_threshold_star(path: str, default: float = 0.5) -> float:
    """The tuned threshold from an evaluation document, or ``default`` when it cannot be read."""
    try:
        t = json.loads(read_text(path))["test"]["threshold_star"]
        return float(t) if t is not None else default
    except Exception as exc:
        log.warning("threshold not readable from %s (%s); using %s", path, exc, default)
        return default


def evaluation_report(
    spark: SparkSession, folder: str, run_id: int = 1, tuning_split: str = "val", output_root: str | None = None
) -> DataFrame:
    """Evaluation job for one run: areas, default and tuned thresholds, confusion cells and class reports.

    Writes ``evaluation.json`` (job name, UTC stamp, metrics, threshold_star)
    under ``output_root``; ``read_threshold_star`` gives the scoring job its threshold.
    """
    from tabspark.session import fresh_dir

    metrics, t_star = evaluation_metrics(E.labelled_pairs(scored(spark, folder), run_id), tuning_split)
    metrics = metrics.cache()
    write_evaluation(metrics, t_star, output_root or fresh_dir(spark, "evaluation"), f"evaluate-run-{run_id}")
    return metrics


def score_drift_by_run(spark: SparkSession, folder: str, baseline_run: int = 1, bins: int = 20) -> DataFrame:
    """Score drift: population stability index of each run's score distribution against a baseline run.

    Each (run_id, row_id) pair counts once; scores are binned into ``bins``
    equal-width bins. A PSI above about 0.2 is commonly read as a shift worth a look.
    """
    pairs = E.first_copies(scored(spark, folder).where(F.col("proba").isNotNull()))
    binned = E.score_bins(pairs, ["run_id"], bins)
    return E.stability_index(binned, "run_id", baseline_run, bins).select("run_id", "rows", "psi")


def calibration_by_run(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Reliability of each run's probabilities: per score decile, rows, mean score and observed positive rate."""
    pairs = E.labelled_pairs(scored(spark, folder))
    return E.calibration(pairs, ["run_id"], bins).select("run_id", "bin", "rows", "mean_proba", "positive_rate")
