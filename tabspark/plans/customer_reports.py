"""Reports on customers rather than records: who is likely to leave, how long customers stay, how the model held up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.operators import clean as C
from tabspark.operators import evaluate as E
from tabspark.operators import features as FT
from tabspark.operators.ranking import numbered
from tabspark.operators.saved_model import SavedModel, fit_prepared, fit_saved_model
from tabspark.plans import subscriber_reports as subs
from tabspark.session import fresh_dir
from tabspark.sources import outputs as O
from tabspark.sources import telco

NUMERIC, CATEGORICAL = list(telco.NUMERIC_COLUMNS), list(telco.CATEGORICAL_COLUMNS)


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest cleaned record: ``customerID`` and the data columns.

    Of records loaded at the same time the one from the greatest file counts,
    then the one whose values compare smallest. Both steps aggregate before
    they shuffle, so a customer with very many records costs no more.
    """
    cleaned = C.clean_table(subs.subscribers(spark, folder), id_columns=(), meta_columns=("customerID", *telco.META_COLUMNS))
    loaded = ["customerID", "ingested_at", "source_file"]
    smallest = cleaned.groupBy(*loaded).agg(F.min(F.struct(*telco.DATA_COLUMNS)).alias("record"))
    latest = smallest.groupBy("customerID").agg(F.max_by("record", F.struct("ingested_at", "source_file")).alias("record"))
    return latest.select("customerID", "record.*")


def retention_curve_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still subscribed by month of tenure, per contract type (a Kaplan-Meier estimate).

    Customers who are still active count as at risk up to their tenure. Only
    the table of contract types and tenures is scanned in order.
    """
    customers = C.binarize_label(current_records(spark, folder)).where("tenure is not null")
    months = customers.groupBy("Contract", "tenure").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("label") == 1).alias("churned"))
    contract = Window.partitionBy("Contract")
    months = months.withColumn("at_risk", F.sum("customers").over(contract.orderBy(F.desc("tenure"))))
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(contract.orderBy("tenure"))
    return months.select("Contract", F.col("tenure").cast("long").alias("tenure"), "at_risk", "churned", staying.alias("survival"))


def list_customers_at_risk(customers: DataFrame, model: SavedModel, work: str, output: str) -> DataFrame:
    """Rank customers without label 1 by expected lost revenue; writes the list in that order and returns it.

    ``customers`` are current records. Ties go to the lower ``customerID``;
    those without a monthly charge come last. ``work`` is a new folder for
    intermediate rows.
    """
    proba = model.probability()
    staying = C.binarize_label(customers).where("label = 0").select("customerID", "MonthlyCharges", proba.alias("proba"))
    staying = staying.withColumn("revenue_at_risk", F.col("proba") * F.col("MonthlyCharges"))
    ranked = numbered(staying, [F.desc_nulls_last("revenue_at_risk"), F.asc("customerID")], work)
    O.write_csv(ranked.orderBy("position"), output)
    return ranked


def retention_list(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Current customers who have not churned, those first whose predicted churn puts most monthly revenue at risk."""
    root = output_root or fresh_dir(spark, "retention")
    model = fit_saved_model(subs.labelled(spark, folder), NUMERIC, CATEGORICAL)
    return list_customers_at_risk(current_records(spark, folder), model, os.path.join(root, "ranked"), os.path.join(root, "list"))


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """For each quarter, train on all records loaded before it and measure on its own.

    Values are counted once per quarter; each quarter's medians, scales and
    vocabularies come from the sum of the earlier counts. Quarters before which
    only one class was seen are left out.
    """
    quarter = F.to_date(F.date_trunc("quarter", "ingested_at"))
    path = os.path.join(fresh_dir(spark, "backtest"), "labelled")
    subs.labelled(spark, folder).withColumn("quarter", quarter).write.parquet(path)
    labelled = spark.read.parquet(path)
    counts = FT.value_counts(labelled, NUMERIC, CATEGORICAL, by=["quarter"]).persist()
    classes = labelled.groupBy("quarter").agg(*[F.count_if(F.col("label") == y).alias(f"n{y}") for y in (0, 1)]).orderBy("quarter").collect()
    scored, before = [], [0, 0]
    for r in classes:
        if all(before):
            earlier = counts.where(F.col("quarter") < r["quarter"]).groupBy("column", "number", "text").agg(F.sum("rows").alias("rows"))
            state = FT.fit_counted(earlier, NUMERIC, CATEGORICAL)
            weights = {y: sum(before) / (2 * before[y]) for y in (0, 1)}
            model = fit_prepared(state, labelled.where(F.col("quarter") < r["quarter"]), "auto", weights)
            rows = labelled.where(F.col("quarter") == r["quarter"]).select("quarter", "label", model.probability().alias("proba"))
            scored.append(rows.withColumn("train_rows", F.lit(sum(before)).cast("long")))
        before = [before[0] + r["n0"], before[1] + r["n1"]]
    counts.unpersist()
    if not scored:
        return spark.createDataFrame([], "quarter date, train_rows long, rows long, positives long, roc_auc double, pr_auc double, precision double, recall double")
    every = scored[0]
    for rows in scored[1:]:
        every = every.unionAll(rows)
    by = ["quarter", "train_rows"]
    areas = E.areas(E.score_table(every, by), by)
    return areas.join(E.rates(E.confusion_cells(every, 0.5, by)), by).select(*by, "rows", "positives", "roc_auc", F.col("average_precision").alias("pr_auc"), "precision", "recall")
