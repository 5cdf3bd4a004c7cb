"""Cleaning and profiling reports over the raw subscriber table.

Each function reads ``subscribers`` from a folder of Parquet tables and
returns a DataFrame; nothing is collected except column-sized statistics.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import has_padding, label_from_text, nan_to_null, parse_number, trim_white_space
from tabspark.operators import clean as C
from tabspark.operators import profile as P
from tabspark.session import fresh_dir
from tabspark.sources import telco
from tabspark.sources.files import write_text
from tabspark.sources.tables import read_table

log = logging.getLogger(__name__)
PROFILED = telco.DATA_COLUMNS


def _write_json(path: str, doc: dict) -> None:
    write_text(path, json.dumps(doc, indent=2, default=str))


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw subscriber records; cleaning every text column is the heavy step, so small scans are spread."""
    return read_table(spark, folder, "subscribers")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber table after ``clean_table``, in the cleaned column order."""
    return C.clean_table(subscribers(spark, folder)).select(*telco.CLEAN_COLUMNS)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned subscribers with the target mapped to an integer label (unmapped rows dropped)."""
    return C.binarize_label(cleaned(spark, folder)).select(
        *telco.NUMERIC_COLUMNS, *telco.META_COLUMNS, *telco.CATEGORICAL_COLUMNS, "label"
    )


def drop_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_identifiers(subscribers(spark, folder)).select(*telco.CLEAN_COLUMNS)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    s = subscribers(spark, folder)
    return s.select("customerID", F.col("TotalCharges").alias("TotalCharges_raw"), parse_number("TotalCharges").alias("TotalCharges"))


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    return C.trim_strings(subscribers(spark, folder)).select("customerID", *telco.CLEAN_COLUMNS)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = C.drop_identifiers(subscribers(spark, folder))
    s = C.nans_to_null(C.trim_strings(C.coerce_numeric(s)))
    return C.drop_empty_rows(s).select(*telco.CLEAN_COLUMNS)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with an integer label; the rows dropped for a null or unmapped target are counted and logged."""
    outcome = C.label_outcomes(cleaned(spark, folder)).first()
    log.info("labels: kept %s, dropped %s null and %s unmapped", outcome["kept"], outcome["dropped_null"], outcome["dropped_unmapped"])
    return labelled(spark, folder)


def unmapped_label_rows(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Counts of rows whose target cannot be mapped, per raw value; the rows themselves go to a quarantine table."""
    df = cleaned(spark, folder)
    root = output_root or fresh_dir(spark, "quarantine")
    C.unmapped_label_rows(df).write.mode("overwrite").parquet(os.path.join(root, "unmapped_labels"))
    return C.unmapped_label_counts(df)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_overview(cleaned(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_profile(cleaned(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts(cleaned(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_distinct_counts(cleaned(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.target_distribution(cleaned(spark, folder))


def iqr_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.iqr_outlier_counts(cleaned(spark, folder), telco.NUMERIC_COLUMNS)


def iqr_outlier_counts_unguarded(spark: SparkSession, folder: str) -> DataFrame:
    return P.iqr_outlier_counts(cleaned(spark, folder), telco.NUMERIC_COLUMNS, guard_zero_iqr=False).select("column", "outliers")


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_quartiles(cleaned(spark, folder), telco.NUMERIC_COLUMNS)


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.numeric_histogram(cleaned(spark, folder), telco.NUMERIC_COLUMNS)


def null_drilldown(spark: SparkSession, folder: str, column: str = "TotalCharges", by: str = "tenure") -> DataFrame:
    return P.null_drilldown(cleaned(spark, folder), column, by)


def missingness_matrix(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Null flags of the first rows ordered by load time, file and customer (kept only for ordering)."""
    s = C.clean_table(
        subscribers(spark, folder),
        id_columns=[c for c in telco.ID_COLUMNS if c != "customerID"],
        meta_columns=telco.META_COLUMNS + ("customerID",),
    )
    order = ["ingested_at", "source_file", "customerID"] + list(telco.DATA_COLUMNS)
    return P.missingness_matrix(s, order, telco.DATA_COLUMNS, n)


def target_rate_by(spark: SparkSession, folder: str, column: str = "PaymentMethod", top: int = 12) -> DataFrame:
    return P.target_rate_by(cleaned(spark, folder), column, top=top)


def target_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.target_rate_report(cleaned(spark, folder), telco.CATEGORICAL_COLUMNS)


def churn_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Which contract type churns most: churn rate in percent per cleaned Contract value, all groups."""
    return P.target_rate_by(cleaned(spark, folder), "Contract", top=None, keep_empty=True).withColumnRenamed("value", "Contract")


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return P.target_correlation(cleaned(spark, folder), telco.NUMERIC_COLUMNS)


def mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return P.mutual_information(cleaned(spark, folder), telco.CATEGORICAL_COLUMNS)


def sample_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` cleaned rows, or all if there are fewer, chosen by the seed alone."""
    return P.sample_rows(cleaned(spark, folder), n, seed).select(*telco.CLEAN_COLUMNS)


def profile_report(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Per data column: role, rows, nulls, distinct values and IQR outliers (numeric columns only).

    Also writes the report document (rows, columns, roles, null, distinct and
    outlier counts, target counts) as ``report.json`` under ``output_root``.
    """
    df = cleaned(spark, folder).cache()
    try:
        nulls = {r["column"]: (r["rows"], r["nulls"]) for r in P.null_counts(df).collect()}
        distinct = {r["column"]: r["distinct_values"] for r in P.distinct_counts(df).collect()}
        outliers = {r["column"]: r["outliers"] for r in P.iqr_outlier_counts(df, telco.NUMERIC_COLUMNS).collect()}
    finally:
        df.unpersist()
    rows = [
        (c, P.column_role(df, c), nulls[c][0], nulls[c][1], distinct[c], outliers.get(c))
        for c in telco.DATA_COLUMNS
    ]
    targets = P.target_distribution(cleaned(spark, folder)).collect()
    doc = {
        "rows": rows[0][2] if rows else 0,
        "columns": [r[0] for r in rows],
        "roles": {r[0]: r[1] for r in rows},
        "null_counts": {r[0]: r[3] for r in rows},
        "nunique": {r[0]: r[4] for r in rows},
        "outliers_iqr_count": {r[0]: r[5] for r in rows if r[5] is not None},
        "target": telco.TARGET,
        "target_counts": {("null" if t["value"] is None else t["value"]): t["rows"] for t in targets},
    }
    _write_json(os.path.join(output_root or fresh_dir(spark, "profile"), "report.json"), doc)
    return spark.createDataFrame(
        rows, "column string, role string, rows bigint, nulls bigint, distinct_values bigint, outliers bigint"
    )


def profile_digest(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Short profile: rows and columns, target counts, null columns, top correlations and top mutual informations.

    Also writes the digest document, values rounded half-even to 3 places and
    stamped in UTC, as ``profile_digest.json`` under ``output_root``.
    """
    df = cleaned(spark, folder).cache()
    try:
        data_cols = P.data_columns(df)
        rows: list[tuple] = []
        dist = P.target_distribution(df).collect()
        total = sum(r["rows"] for r in dist)
        rows += [("rows", "rows", float(total)), ("rows", "cols", float(len(data_cols)))]
        rows += [("target_counts", r["value"], float(r["rows"])) for r in dist]
        rows += [("null_columns", r["column"], float(r["nulls"])) for r in P.null_profile(df).collect()]
        rows += [("top_numeric_corr", r["column"], r["r"]) for r in P.target_correlation(df, telco.NUMERIC_COLUMNS).limit(5).collect()]
        rows += [("top_categorical_mi", r["column"], r["mi"]) for r in P.mutual_information(df, telco.CATEGORICAL_COLUMNS).limit(5).collect()]
    finally:
        df.unpersist()
    out = spark.createDataFrame(rows, "section string, name string, value double")
    doc: dict = {"generated_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    for r in out.select("section", "name", F.bround("value", 3).alias("v")).collect():
        doc.setdefault(r["section"], {})["null" if r["name"] is None else r["name"]] = r["v"]
    _write_json(os.path.join(output_root or fresh_dir(spark, "profile"), "profile_digest.json"), doc)
    return out


def profile_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality audit per export file, in one grouped pass over the raw records.

    Cleaned values are derived from the raw row inside the same projection, so
    the table is read once and the per-file counts come out of one aggregate
    (partial aggregation keeps a huge file from landing on one task).
    """
    raw = subscribers(spark, folder)
    ids, meta = set(telco.ID_COLUMNS), set(telco.META_COLUMNS)
    has_data = F.lit(False)
    for f in raw.schema.fields:
        if f.name in ids or f.name in meta:
            continue
        if f.name in telco.NUMBER_TEXT_COLUMNS:
            value = parse_number(F.col(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = nan_to_null(F.col(f.name))
        else:
            value = F.col(f.name)  # trimming keeps null-ness, so the raw value decides
        has_data = has_data | value.isNotNull()
    padded_cols = list(telco.CATEGORICAL_COLUMNS) + [telco.TARGET]
    padded = sum((has_padding(c).cast("int") for c in padded_cols), F.lit(0))
    unmapped = label_from_text(trim_white_space(F.col(telco.TARGET))).isNull()
    null_tc = parse_number(F.col("TotalCharges")).isNull()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_data).alias("empty_rows"),
        F.count_if(has_data & null_tc).alias("null_total_charges"),
        F.count_if(has_data & unmapped).alias("unmapped_target"),
        F.sum(padded).cast("long").alias("padded_values"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def churn_rate_by_tenure_band(spark: SparkSession, folder: str, width: int = 12, max_tenure: int = 72) -> DataFrame:
    """Churn rate in percent per tenure cohort: bands of ``width`` months (0-12, 13-24, ...).

    Tenures below 0 or above ``max_tenure`` months are impossible exports and
    form an ``invalid`` band; a null tenure is a group of its own. Rate as
    churn_rate_by_contract: Yes rows over rows with a target.
    """
    df = cleaned(spark, folder)
    t = F.col("tenure")
    upper = F.greatest(F.ceil(t / width), F.lit(1)) * width
    band = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when((t < 0) | (t > max_tenure), F.lit("invalid"))
        .otherwise(F.concat((upper - width + F.when(upper == width, 0).otherwise(1)).cast("string"), F.lit("-"), upper.cast("string")))
    )
    order = F.when(t.isNull(), F.lit(1 << 30)).when((t < 0) | (t > max_tenure), F.lit(1 << 29)).otherwise(upper)
    return (
        df.groupBy(band.alias("tenure_band"), order.alias("_o"))
        .agg(F.count_if(F.col("Churn").isNotNull()).alias("rows_with_target"), F.count_if(F.col("Churn") == "Yes").alias("_pos"))
        .select(
            "tenure_band",
            "rows_with_target",
            F.when(F.col("rows_with_target") > 0, 100.0 * F.col("_pos") / F.col("rows_with_target")).alias("share"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )
