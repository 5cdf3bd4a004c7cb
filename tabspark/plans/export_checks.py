"""Checks of new CSV exports against what is known of the subscribers, before anything is scored."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.plans import subscriber_reports as subs
from tabspark.plans.saved_model_jobs import export_records
from tabspark.session import fresh_dir
from tabspark.sources import csv as X
from tabspark.sources import telco
from tabspark.sources.files import read_text, write_text

log = logging.getLogger(__name__)
NUMERIC = list(telco.NUMERIC_COLUMNS)
TEXT = [c for c in telco.DATA_COLUMNS if c not in NUMERIC]


def _texts(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct non-null text values per column and ``keys``, with their rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TEXT])
    return df.select(*keys, F.inline(cells)).where("value is not null").groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("rows"))


def save_baseline(spark: SparkSession, folder: str, baseline: str) -> None:
    """Save what the known subscribers hold: the values of every text column and the range of every numeric one."""
    known = subs.cleaned(spark, folder)
    _texts(known).select("column", "value").write.mode("overwrite").parquet(os.path.join(baseline, "values"))
    bounds = known.agg(*[F.struct(F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))).alias(c) for c in NUMERIC]).first()
    write_text(os.path.join(baseline, "ranges.json"), json.dumps({c: list(bounds[c]) for c in NUMERIC}, indent=2))


def check_exports(spark: SparkSession, exports: str, baseline: str, report: str) -> DataFrame:
    """One row per export file and data column: whether the file lacks it, records, missing and unseen values.

    A value is unseen when the baseline saved by ``save_baseline`` doesn't hold
    it, or when a number lies outside its range. Text compares exactly after
    trimming. Files with a header and no record are listed too. Writes the
    table to ``report`` and warns of every file that lacks a column or holds
    unseen values.
    """
    ranges = json.loads(read_text(os.path.join(baseline, "ranges.json")))
    records = export_records(spark, exports)

    def outside(c: str):
        low, high = ranges[c]
        return F.col(c).isNotNull() if low is None else (F.col(c) < low) | (F.col(c) > high)

    per_file = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in telco.DATA_COLUMNS], *[F.count_if(outside(c)).alias(f"unseen_{c}") for c in NUMERIC]
    )
    known = spark.read.parquet(os.path.join(baseline, "values"))
    unseen = _texts(records, "file_path").join(known, ["column", "value"], "left_anti").groupBy("file_path", "column").agg(F.sum("rows").alias("unseen_texts"))

    files = X.file_columns(spark, exports).join(per_file, "file_path", "left")
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            (~F.array_contains("names", c)).alias("absent"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce(f"missing_{c}", F.lit(0)).alias("missing"),
            (F.coalesce(f"unseen_{c}", F.lit(0)) if c in NUMERIC else F.lit(0)).cast("long").alias("unseen_numbers"),
        )
        for c in telco.DATA_COLUMNS
    ]
    found = files.select("file_path", F.inline(F.array(*cells))).join(unseen, ["file_path", "column"], "left")
    found.select("file_path", "column", "absent", "rows", "missing", (F.col("unseen_numbers") + F.coalesce("unseen_texts", F.lit(0))).alias("unseen")).write.mode("overwrite").parquet(report)

    checked = spark.read.parquet(report)
    doubtful = checked.where("absent or unseen > 0").groupBy("file_path").agg(F.array_sort(F.collect_list(F.when(F.col("absent"), F.col("column")))).alias("absent"), F.sum("unseen").alias("unseen"))
    for r in doubtful.toLocalIterator():
        log.warning("%s lacks columns %s and holds %d unseen values", r["file_path"], r["absent"], r["unseen"])
    return checked


def check_exports_against_baseline(spark: SparkSession, folder: str, exports: str, output_root: str | None = None) -> DataFrame:
    """Save the baseline of the known subscribers of ``folder``, then check the files under ``exports`` against it."""
    root = output_root or fresh_dir(spark, "export-checks")
    save_baseline(spark, folder, os.path.join(root, "baseline"))
    return check_exports(spark, exports, os.path.join(root, "baseline"), os.path.join(root, "report"))
