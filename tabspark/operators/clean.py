"""Cleaning of raw records: identifiers, lenient numbers, trimming, empty rows, labels.

Every step is a single projection or filter, so the whole cleaning pass fuses
into one whole-stage-codegen stage right after the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import is_missing, label_from_text, nan_to_null, parse_number, trim_white_space
from tabspark.sources import telco


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


class InvalidLabelError(ValueError):
    """A label column holds values other than 0 and 1."""


def _q(name: str) -> Column:
    """Column reference that survives dots and other odd characters in a name."""
    return F.col(f"`{name}`")


def drop_identifiers(df: DataFrame, id_columns: Iterable[str] = telco.ID_COLUMNS) -> DataFrame:
    """Drop identifier columns, matching names exactly (case-sensitive)."""
    drop = set(id_columns)
    return df.select(*[_q(c) for c in df.columns if c not in drop])


def coerce_numeric(df: DataFrame, columns: Iterable[str] = telco.NUMBER_TEXT_COLUMNS) -> DataFrame:
    """Parse text columns as double; values that are not plain numbers become null."""
    cols = set(c for c in columns if c in df.columns)
    return df.select(*[parse_number(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])


def trim_strings(df: DataFrame, exclude: Iterable[str] = ("customerID", "source_file")) -> DataFrame:
    """Strip Unicode white space from both ends of every string column but ``exclude``."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in skip:
            out.append(trim_white_space(_q(f.name)).alias(f.name))
        else:
            out.append(_q(f.name))
    return df.select(*out)


def nans_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes null in every floating-point column."""
    return df.select(
        *[
            nan_to_null(_q(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else _q(f.name)
            for f in df.schema.fields
        ]
    )


def drop_empty_rows(df: DataFrame, meta_columns: Iterable[str] = telco.META_COLUMNS) -> DataFrame:
    """Drop rows whose data columns (all but ``meta_columns``) are all null or NaN."""
    meta = set(meta_columns)
    data = [f for f in df.schema.fields if f.name not in meta]
    if not data:
        return df
    present = []
    for f in data:
        c = _q(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            present.append(~is_missing(c))
        else:
            present.append(c.isNotNull())
    keep = present[0]
    for p in present[1:]:
        keep = keep | p
    return df.where(keep)


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "column") -> None:
    """Fail, naming every missing one, unless all ``columns`` are present (by exact name)."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnError(f"missing {what}{'s' if len(missing) > 1 else ''}: {', '.join(missing)}")


def clean_table(
    df: DataFrame,
    target: str = telco.TARGET,
    id_columns: Iterable[str] = telco.ID_COLUMNS,
    number_text_columns: Iterable[str] = telco.NUMBER_TEXT_COLUMNS,
    meta_columns: Iterable[str] = telco.META_COLUMNS,
) -> DataFrame:
    """The cleaning step shared by every job.

    Drops identifier columns, parses number-like text columns, trims every other
    text column, turns NaN into null and drops rows with no data. Fails when the
    target column is absent (checked on the schema, before any data is read).
    """
    require_columns(df, [target], "target column")
    meta = set(meta_columns)
    ids = set(id_columns)
    numbers = set(number_text_columns)
    out, present = [], []
    for f in df.schema.fields:
        if f.name in ids:
            continue
        raw = _q(f.name)
        if f.name in meta:
            out.append(raw)
            continue
        if f.name in numbers and isinstance(f.dataType, T.StringType):
            value = parse_number(raw)
            present.append(value.isNotNull())
        elif isinstance(f.dataType, T.StringType):
            value = trim_white_space(raw)
            present.append(raw.isNotNull())  # trimming keeps null-ness
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = nan_to_null(raw)
            present.append(~is_missing(raw))
        else:
            value = raw
            present.append(raw.isNotNull())
        out.append(value.alias(f.name))
    keep = F.lit(False)
    for p in present:
        keep = keep | p
    return df.where(keep).select(*out)


def label_expression(df: DataFrame, target: str) -> Column:
    """Integer 0/1 label for ``target`` chosen by its type; null where it cannot be mapped.

    Text maps yes/true/1 and no/false/0 in any case; booleans are cast. A numeric
    target must hold only 0 and 1 (see ``check_numeric_target``).
    """
    dtype = df.schema[target].dataType
    c = _q(target)
    if isinstance(dtype, T.StringType):
        return label_from_text(c)
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    if isinstance(dtype, T.NumericType):
        return F.when(nan_to_null(c).isin(0, 1), c.cast("int"))
    raise InvalidLabelError(f"target {target!r} has unsupported type {dtype.simpleString()}")


def check_numeric_target(df: DataFrame, target: str, limit: int = 10) -> None:
    """Fail when a numeric target holds values other than 0, 1 and null, listing up to ``limit``."""
    dtype = df.schema[target].dataType
    if not isinstance(dtype, T.NumericType):
        return
    c = _q(target)
    bad = df.where(c.isNotNull() & ~c.isin(0, 1)).select(c.cast("string").alias("v")).distinct().limit(limit)
    values = [r.v for r in bad.collect()]
    if values:
        raise InvalidLabelError(f"target {target!r} is not binary; offending values: {', '.join(values)}")


def binarize_label(df: DataFrame, target: str = telco.TARGET, label: str = "label") -> DataFrame:
    """Replace ``target`` by an integer 0/1 ``label``; rows with null or unmapped targets are dropped."""
    check_numeric_target(df, target)
    lab = label_expression(df, target)
    rest = [_q(c) for c in df.columns if c != target]
    return df.select(*rest, lab.alias(label)).where(F.col(label).isNotNull())


def label_outcomes(df: DataFrame, target: str = telco.TARGET) -> DataFrame:
    """One row: rows kept by ``binarize_label`` and rows dropped for a null or an unmapped target."""
    lab = label_expression(df, target)
    c = _q(target)
    return df.agg(
        F.count_if(lab.isNotNull()).alias("kept"),
        F.count_if(c.isNull()).alias("dropped_null"),
        F.count_if(c.isNotNull() & lab.isNull()).alias("dropped_unmapped"),
    )


def unmapped_label_rows(df: DataFrame, target: str = telco.TARGET) -> DataFrame:
    """Rows whose target cannot be mapped to 0/1 (null included), for quarantine."""
    return df.where(label_expression(df, target).isNull())


def unmapped_label_counts(df: DataFrame, target: str = telco.TARGET) -> DataFrame:
    """Count of unmapped rows per raw target value, most frequent first, null last among ties."""
    return (
        unmapped_label_rows(df, target)
        .groupBy(_q(target).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    )


def validate_binary_label(df: DataFrame, label: str = "label", by: str | None = "split") -> DataFrame:
    """Per group: rows, labels that are not exactly 0 or 1 (null and NaN included) and an ok flag.

    Runs before any integer cast, so 0.5 is caught rather than truncated to 0.
    """
    c = _q(label)
    invalid = c.isNull() | ~c.isin(0, 1)
    if isinstance(df.schema[label].dataType, (T.DoubleType, T.FloatType)):
        invalid = invalid | F.isnan(c)
    keys = [_q(by)] if by else []
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(invalid).alias("invalid")
    ).withColumn("ok", F.col("invalid") == 0)


def assert_binary_label(df: DataFrame, label: str = "label", limit: int = 10) -> None:
    """Fail, listing up to ``limit`` offending values, unless every label is exactly 0 or 1."""
    c = _q(label)
    invalid = c.isNull() | ~c.isin(0, 1)
    if isinstance(df.schema[label].dataType, (T.DoubleType, T.FloatType)):
        invalid = invalid | F.isnan(c)
    bad = df.where(invalid).select(c.cast("string").alias("v")).distinct().limit(limit).collect()
    if bad:
        shown = ", ".join("null" if r.v is None else r.v for r in bad)
        raise InvalidLabelError(f"label {label!r} must be 0 or 1; offending values: {shown}")
