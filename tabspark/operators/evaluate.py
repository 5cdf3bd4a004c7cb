"""Evaluation of scored rows: confusion cells, rates, curves and areas.

Curves and areas share one *score table*: per group (a run, a split, a model)
and per distinct score, the positives ``p`` and negatives ``n`` holding it,
with running totals ``tp`` and ``fp`` over scores at or above it. The table is
built with a grouped count (partial aggregation first, so a hot score or a
huge run costs no more than its distinct scores) and ``ordered_scan`` for the
running totals, so no group is sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.operators.ranking import ordered_scan, probability_bucket


def _groups(by: Sequence[str]) -> list[str]:
    """Curves are computed per group; a whole table is one group named by a constant column."""
    by = list(by)
    if not by:
        raise ValueError("name at least one group column (add a constant column to treat the table as one group)")
    return by


def first_copies(df: DataFrame, keys: Sequence[str] = ("run_id", "row_id"), order: str = "scored_at") -> DataFrame:
    """One row per key: the earliest written copy (ties broken by the remaining values).

    Retried tasks write a row again; the first write is the one that counts.
    A row number over the key needs one shuffle and one sort, where an
    aggregate picking a struct would sort on both sides of the shuffle.
    """
    from pyspark.sql import Window

    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in rest])
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def labelled_pairs(scored: DataFrame, run_id: int | None = None, split: str | None = None) -> DataFrame:
    """Scored rows with a score and a label, one per (run_id, row_id); filters reach the scan."""
    df = scored
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    df = df.where(F.col("proba").isNotNull() & F.col("label").isNotNull())
    return first_copies(df)


def predicted(df: DataFrame, threshold: Column | float, score: str = "proba") -> Column:
    """1 where the score is at least the threshold, else 0 (null score gives null)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(F.col(score).isNotNull(), (F.col(score) >= t).cast("int"))


def confusion_cells(df: DataFrame, threshold: Column | float = 0.5, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """tn, fp, fn, tp per group at a threshold; all four always present."""
    pred = predicted(df, threshold)
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def rates(cells: DataFrame) -> DataFrame:
    """Adds rows, accuracy and positive-class precision, recall and F1 to confusion cells."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    return cells.select(
        "*",
        rows.alias("rows"),
        _ratio(tp + tn, rows).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def class_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and support-weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    s1, s0 = tp + fn, tn + fp
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    acc = _ratio(tp + tn, rows)

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, rows)

    entries = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", acc, acc, acc, rows),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), rows),
    ]
    return cells.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("name"),
                        p.alias("precision"),
                        r.alias("recall"),
                        f.alias("f1"),
                        s.cast("long").alias("support"),
                    )
                    for n, p, r, f, s in entries
                ]
            )
        )
    )


def score_table(
    pairs: DataFrame, by: Sequence[str] = (), score: str = "proba", label: str = "label", with_next: bool = False
) -> DataFrame:
    """Per group and distinct score (descending): p, n, tp, fp, rank, and class totals total_p, total_n.

    ``rank`` is 1 for the highest score of the group. With ``with_next`` the
    next lower score and its p and n are added as ``next_score``,
    ``next_p``, ``next_n``.
    """
    by = _groups(by)
    y = F.col(label)
    counts = pairs.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")
    ).withColumn("one", F.lit(1))
    scanned = ordered_scan(
        counts,
        by=by,
        order="score",
        bucket=probability_bucket(F.col("score")),
        sums=["p", "n", "one"],
        following=["score", "p", "n"] if with_next else (),
        descending=True,
    )
    totals = counts.groupBy(*by).agg(F.sum("p").alias("total_p"), F.sum("n").alias("total_n"))
    cols = [*by, "score", "p", "n", F.col("cum_p").alias("tp"), F.col("cum_n").alias("fp"), F.col("cum_one").alias("rank")]
    if with_next:
        cols += ["next_score", "next_p", "next_n"]
    out = scanned.select(*cols)
    return out.join(totals, on=by)


def areas(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC (ties count half) and average precision per group, from a score table.

    roc_auc = sum(n * (tp - p / 2)) / (P * N), null with one class;
    average_precision = sum(p / P * tp / (tp + fp)), null without positives.
    """
    P, N = F.first("total_p"), F.first("total_n")
    auc_num = F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0))
    ap = F.sum(F.col("p").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp")))
    return table.groupBy(*by).agg(
        P.cast("long").alias("positives"),
        N.cast("long").alias("negatives"),
        F.when((P > 0) & (N > 0), auc_num / (P.cast("double") * N.cast("double"))).alias("roc_auc"),
        F.when(P > 0, ap / P.cast("double")).alias("average_precision"),
    )


def roc_points(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC curve from a score table built ``with_next``: origin first, collinear interior points dropped.

    A score point is dropped when its step in (its own n, p) equals its step
    out (the next lower score's n, p); the highest and lowest are kept.
    Returns ``by, step, threshold, fpr, tpr``.
    """
    by = _groups(by)
    keep = (F.col("rank") == 1) | F.col("next_score").isNull() | (F.col("p") != F.col("next_p")) | (F.col("n") != F.col("next_n"))
    kept = table.where(keep).withColumn("one", F.lit(1))
    numbered = ordered_scan(
        kept, by=by, order="score", bucket=probability_bucket(F.col("score")), sums=["one"], descending=True
    )
    points = numbered.select(
        *by,
        (F.col("cum_one") + 1).cast("int").alias("step"),
        F.col("score").alias("threshold"),
        F.when(F.col("total_n") > 0, F.col("fp") / F.col("total_n").cast("double")).alias("fpr"),
        F.when(F.col("total_p") > 0, F.col("tp") / F.col("total_p").cast("double")).alias("tpr"),
    )
    origin = table.groupBy(*by).agg(F.lit(1).alias("step")).select(
        *by, F.col("step").cast("int"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def pr_points(table: DataFrame, by: Sequence[str] = (), below_full_recall: bool = False) -> DataFrame:
    """Precision-recall curve from a score table built ``with_next``, ascending threshold.

    Scores run from the highest down to the first where every positive is found,
    or with ``below_full_recall`` down to the lowest; then an end row (threshold
    null, precision 1, recall 0). Without positives every recall but the end
    row's is 1. Each row carries the prevalence ``baseline`` and
    ``shifted_threshold``: the next lower score (0.0 for the lowest), which the
    end row takes as the highest score.
    Returns ``by, step, threshold, precision, recall, baseline, shifted_threshold``.
    """
    by = _groups(by)
    wanted = F.lit(True) if below_full_recall else (F.col("rank") == 1) | (F.col("tp") - F.col("p") < F.col("total_p"))
    kept = table.where(wanted)
    k = kept.join(kept.groupBy(*by).agg(F.max("rank").alias("K")), on=by)
    base = (F.col("total_p") / (F.col("total_p") + F.col("total_n")).cast("double")).alias("baseline")
    rows = k.select(
        *by,
        (F.col("K") - F.col("rank") + 1).cast("int").alias("step"),
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.when(F.col("total_p") > 0, F.col("tp") / F.col("total_p").cast("double")).otherwise(1.0).alias("recall"),
        base,
        F.coalesce("next_score", F.lit(0.0)).alias("shifted_threshold"),
    )
    end = k.where(F.col("rank") == 1).select(
        *by,
        (F.col("K") + 1).cast("int").alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        base,
        F.col("score").alias("shifted_threshold"),
    )
    return rows.unionByName(end)


def sweep(curve: DataFrame, shifted: bool = False) -> DataFrame:
    """Threshold sweep over a precision-recall curve: f1 = 2 P R / (P + R + 1e-12).

    With ``shifted`` the threshold column is the curve's shifted one, which
    pairs every precision and recall with the next lower threshold; the curve
    should then reach ``below_full_recall``.
    """
    p, r = F.col("precision"), F.col("recall")
    t = F.col("shifted_threshold") if shifted else F.col("threshold")
    keys = [c for c in curve.columns if c not in ("step", "threshold", "precision", "recall", "baseline", "shifted_threshold")]
    return curve.select(*keys, "step", t.alias("threshold"), p, r, (2 * p * r / (p + r + 1e-12)).alias("f1"))


def best_threshold(sweep_rows: DataFrame) -> DataFrame:
    """The sweep row with the highest f1; ties go to the lowest threshold (a top-1, not a sort)."""
    return (
        sweep_rows.where(F.col("threshold").isNotNull())
        .orderBy(F.desc("f1"), F.asc("threshold"))
        .limit(1)
        .select("threshold", "precision", "recall", "f1")
    )


def binned_areas(pairs: DataFrame, by: Sequence[str], bins: int = 1 << 17, score: str = "proba", label: str = "label") -> DataFrame:
    """ROC AUC per group from a fixed-size histogram of scores in [0, 1].

    Scores in the same bin count as ties, so the error is at most half the
    share of positive-negative pairs sharing a bin; the summary has at most
    ``bins`` rows per group whatever the group's size.
    """
    from pyspark.sql import Window

    by = list(by)
    s, y = F.col(score), F.col(label)
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = pairs.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")
    )
    w = Window.partitionBy(*by).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("tp", F.sum("p").over(w))
    P, N = F.sum("p"), F.sum("n")
    return cum.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        F.when((P > 0) & (N > 0), F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)) / (P.cast("double") * N)).alias(
            "roc_auc_approx"
        ),
    )


def score_bins(pairs: DataFrame, by: Sequence[str], bins: int, score: str = "proba") -> DataFrame:
    """Rows per group and equal-width score bin on [0, 1] (a score of 1.0 goes to the last bin)."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return pairs.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))


def stability_index(binned: DataFrame, group: str, baseline: object, bins: int, smoothing: float = 0.5) -> DataFrame:
    """Population stability index of every group's bin shares against the baseline group's.

    PSI = sum over bins of (p - q) * ln(p / q), with p the group's share and q
    the baseline's; ``smoothing`` rows are added to every bin so empty bins stay
    finite. Works on the small binned table (groups x bins rows).
    """
    grid = binned.select(group).distinct().select(group, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(binned, on=[group, "bin"], how="left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    totals = full.groupBy(group).agg(F.sum("rows").alias("total"))
    shares = full.join(totals, on=group).withColumn(
        "share", (F.col("rows") + smoothing) / (F.col("total") + smoothing * bins)
    )
    base = shares.where(F.col(group) == F.lit(baseline)).select("bin", F.col("share").alias("base"))
    return shares.join(base, on="bin").groupBy(group).agg(
        F.first("total").alias("rows"),
        F.sum((F.col("share") - F.col("base")) * F.log(F.col("share") / F.col("base"))).alias("psi"),
    )


def calibration(pairs: DataFrame, by: Sequence[str], bins: int = 10, score: str = "proba", label: str = "label") -> DataFrame:
    """Per group and equal-width score bin: rows, mean score and observed positive rate."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return pairs.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_proba"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
    )
