"""Profiling aggregates over a cleaned table.

Each report is one or two aggregate passes over all columns at once (unpivot
then group, or one wide ``agg``), never a pass per column. Only column-sized
results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import is_missing, nan_to_null
from tabspark.operators.ranking import column_quantiles
from tabspark.sources import telco


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating-point columns."""
    col = _q(c)
    return is_missing(col) if _is_float(df, c) else col.isNull()


def data_columns(df: DataFrame, meta_columns: Sequence[str] = telco.META_COLUMNS) -> list[str]:
    meta = set(meta_columns)
    return [c for c in df.columns if c not in meta]


def column_role(df: DataFrame, c: str, target: str = telco.TARGET) -> str:
    """numeric for number types, target for the target, categorical for everything else."""
    if c == target:
        return "target"
    return "numeric" if isinstance(df.schema[c].dataType, T.NumericType) else "categorical"


def numeric_columns(df: DataFrame, target: str = telco.TARGET, meta_columns: Sequence[str] = telco.META_COLUMNS) -> list[str]:
    return [c for c in data_columns(df, meta_columns) if column_role(df, c, target) == "numeric"]


def categorical_columns(df: DataFrame, target: str = telco.TARGET, meta_columns: Sequence[str] = telco.META_COLUMNS) -> list[str]:
    return [c for c in data_columns(df, meta_columns) if column_role(df, c, target) == "categorical"]


def _long(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def table_overview(df: DataFrame, target: str = telco.TARGET, meta_columns: Sequence[str] = telco.META_COLUMNS) -> DataFrame:
    """Per data column: type, role, row count and non-null count, from one aggregate."""
    cols = data_columns(df, meta_columns)
    r = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(~_missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(cols)]).first()
    rows = [
        (c, df.schema[c].dataType.simpleString(), column_role(df, c, target), int(r["_rows"]), int(r[f"_nn{i}"]))
        for i, c in enumerate(cols)
    ]
    return _long(df, rows, "column string, data_type string, role string, rows bigint, non_null bigint")


def null_counts(df: DataFrame, meta_columns: Sequence[str] = telco.META_COLUMNS) -> DataFrame:
    """Per data column: rows and nulls (NaN counted as null), every column present."""
    cols = data_columns(df, meta_columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    ).select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col("rows"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
        )
    )


def null_profile(df: DataFrame, meta_columns: Sequence[str] = telco.META_COLUMNS) -> DataFrame:
    """Columns with nulls: count and rate, most nulls first, then by name."""
    return (
        null_counts(df, meta_columns)
        .where(F.col("nulls") > 0)
        .select("column", "nulls", (F.col("nulls") / F.col("rows")).alias("rate"))
        .orderBy(F.desc("nulls"), F.asc("column"))
    )


def _present(df: DataFrame, c: str) -> Column:
    """The column's value with NaN as null."""
    col = _q(c)
    return nan_to_null(col) if _is_float(df, c) else col


def distinct_counts(df: DataFrame, meta_columns: Sequence[str] = telco.META_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per data column.

    Text compares by code points; numbers by value. All columns are counted in
    one aggregate (Spark expands the distinct keys and shuffles them once).
    """
    cols = data_columns(df, meta_columns)
    r = df.agg(*[F.count_distinct(_present(df, c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    return r.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(cols)]))
    )


def approx_distinct_counts(
    df: DataFrame, meta_columns: Sequence[str] = telco.META_COLUMNS, lg_k: int = 14, exact_below: int = 1000
) -> DataFrame:
    """Distinct counts from mergeable HLL sketches, made exact for small columns.

    One pass builds a DataSketches HLL sketch per column (2^``lg_k`` slots,
    about 0.8% relative error at the default). Sketches are compact binary
    buffers merged across tasks, so memory stays fixed however large the
    table. Columns whose estimate is under ``exact_below`` are then counted
    exactly in a second, cheap pass.
    """
    cols = data_columns(df, meta_columns)

    def sketchable(c: str) -> Column:
        v = _present(df, c)
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return v.cast("long")
        return v.cast("string")

    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c), lg_k)).alias(f"_a{i}") for i, c in enumerate(cols)]
    ).first()
    values = {c: int(est[f"_a{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if values[c] < exact_below]
    if small:
        ex = df.agg(*[F.count_distinct(_present(df, c)).alias(f"_e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            values[c] = int(ex[f"_e{i}"])
    return _long(df, [(c, values[c]) for c in cols], "column string, approx_distinct bigint")


def _total(df: DataFrame) -> int:
    """Row count, taken once so shares can use it as a literal instead of a single-task window."""
    return df.count()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (null is a value) and the share of all rows."""
    total = _total(df)
    return (
        df.groupBy(_q(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows") / F.lit(float(total)))
        .orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    )


def target_distribution(df: DataFrame, target: str = telco.TARGET) -> DataFrame:
    """Count and share of every raw target value, null included."""
    return value_counts(df, target)


def _numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, value) for numeric columns, values as double."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.column", "_kv.value")


def _columns_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")


def quartiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Exact interpolated quantiles per numeric column; every column present, nulls where no values."""
    q = column_quantiles(df, columns, probs)
    rows = [(c, *(q[c] if q[c] is not None else [None] * len(probs))) for c in columns]
    schema = "column string, " + ", ".join(f"q_{i} double" for i in range(len(probs)))
    return _long(df, rows, schema)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Q1, median and Q3 per numeric column from Greenwald-Khanna summaries.

    Rank error is at most n / ``accuracy``; n is exact. All columns share one
    aggregate pass.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _present(df, c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_p{i}")]
    r = df.agg(*aggs)
    return r.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"_n{i}").alias("n"),
                        F.col(f"_p{i}")[0].alias("q1"),
                        F.col(f"_p{i}")[1].alias("median"),
                        F.col(f"_p{i}")[2].alias("q3"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def iqr_outlier_counts(df: DataFrame, columns: Sequence[str], guard_zero_iqr: bool = True) -> DataFrame:
    """Values strictly outside [Q1 - 1.5 IQR, Q3 + 1.5 IQR] per numeric column.

    Quartiles are exact and interpolated. With the guard, a column with no
    values or a zero or non-finite IQR reports 0 outliers. The fences are
    column-sized, so they are applied as literals in one counting pass.
    """
    qs = quartiles(df, columns).collect()
    fences = {r["column"]: (r["q_0"], r["q_1"]) for r in qs}
    aggs = []
    for i, c in enumerate(columns):
        q1, q3 = fences[c]
        if q1 is None:
            aggs.append(F.lit(0).cast("long").alias(f"_o{i}"))
            continue
        iqr = q3 - q1
        finite = iqr == iqr and iqr not in (float("inf"), float("-inf"))
        if guard_zero_iqr and (iqr == 0 or not finite):
            aggs.append(F.lit(0).cast("long").alias(f"_o{i}"))
            continue
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        v = _present(df, c).cast("double")
        aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"_o{i}"))
    r = df.agg(*aggs).first()
    rows = [(c, fences[c][0], fences[c][1], int(r[f"_o{i}"])) for i, c in enumerate(columns)]
    return _long(df, rows, "column string, q1 double, q3 double, outliers bigint")


def numeric_histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per numeric column, empty bins kept.

    Bin b covers [lo + b w, lo + (b + 1) w); the last bin also holds the
    maximum. A constant column is widened by 0.5 on each side.
    """
    long = _numeric_long(df, columns).where(~is_missing(F.col("value")))
    stats = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    stats = stats.select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v, lo, w = F.col("value"), F.col("lo"), F.col("w")
    b0 = F.floor((v - lo) / w).cast("int")
    b1 = F.when(v < lo + b0 * w, b0 - 1).when(v >= lo + (b0 + 1) * w, b0 + 1).otherwise(b0)
    b = F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1))
    counts = long.join(stats, on="column").groupBy("column", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, on=["column", "bin"], how="left")
        .select(
            "column",
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def null_drilldown(df: DataFrame, column: str = "TotalCharges", by: str = "tenure") -> DataFrame:
    """Rows where ``column`` is null, counted by the value of ``by`` (in its own order, null last)."""
    sel = df.where(_missing(df, column))
    total = _total(sel)
    return (
        sel.groupBy(_q(by).alias("_g"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("rate", F.col("rows") / F.lit(float(max(total, 1))))
        .orderBy(F.asc_nulls_last("_g"))
        .select(F.col("_g").cast("string").alias("g_value"), "rows", "rate")
    )


def missingness_matrix(df: DataFrame, order: Sequence[str], columns: Sequence[str], n: int = 1000) -> DataFrame:
    """Null flags per cell of the first ``n`` rows in a fixed order (a distributed top-n, not a full sort)."""
    keys = [_q(c).asc() for c in order]
    top = df.orderBy(*keys).limit(n)
    pos = F.row_number().over(Window.orderBy(*keys))
    return top.select(pos.cast("int").alias("position"), *[_missing(df, c).alias(f"null_{c}") for c in columns])


def _rate_aggs(target: str, positive: str) -> list[Column]:
    t = _q(target)
    return [
        F.count_if(t.isNotNull()).alias("rows_with_target"),
        F.count_if(t == F.lit(positive)).alias("_pos"),
    ]


def target_rate_report(df: DataFrame, columns: Sequence[str], target: str = telco.TARGET, positive: str = "Yes") -> DataFrame:
    """Share (percent) of rows whose target equals ``positive`` for every value of every column.

    All columns go through one unpivot and one grouped aggregate. Groups
    without any non-null target are left out.
    """
    long = df.select(
        _q(target).alias("_t"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value")) for c in columns])).alias("_kv"),
    ).select("_kv.column", "_kv.value", "_t")
    return (
        long.groupBy("column", "value")
        .agg(*_rate_aggs("_t", positive))
        .where(F.col("rows_with_target") > 0)
        .select("column", "value", "rows_with_target", (100.0 * F.col("_pos") / F.col("rows_with_target")).alias("share"))
    )


def target_rate_by(
    df: DataFrame, column: str, target: str = telco.TARGET, positive: str = "Yes", top: int | None = 12, keep_empty: bool = False
) -> DataFrame:
    """Target rate in percent per value of one column, highest first (value order breaks ties, null last)."""
    g = df.groupBy(_q(column).alias("value")).agg(*_rate_aggs(target, positive))
    if not keep_empty:
        g = g.where(F.col("rows_with_target") > 0)
    g = g.select(
        "value",
        "rows_with_target",
        F.when(F.col("rows_with_target") > 0, 100.0 * F.col("_pos") / F.col("rows_with_target")).alias("share"),
    ).orderBy(F.desc_nulls_last("share"), F.asc_nulls_last("value"))
    return g.limit(top) if top is not None else g


def _binary_target(target: str, positive: str, negative: str) -> Column:
    t = _q(target)
    return F.when(t == F.lit(positive), F.lit(1.0)).when(t == F.lit(negative), F.lit(0.0))


def target_correlation(
    df: DataFrame, columns: Sequence[str], target: str = telco.TARGET, positive: str = "Yes", negative: str = "No"
) -> DataFrame:
    """Pearson r of each numeric column with the 0/1 target over pairwise non-null rows.

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)`` in one aggregate, so a
    constant side gives null instead of a division error.
    """
    y = _binary_target(target, positive, negative)
    aggs = []
    for i, c in enumerate(columns):
        x = _present(df, c).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"_c{i}"),
            F.regr_sxy(y, x).alias(f"_sxy{i}"),
            F.regr_sxx(y, x).alias(f"_sxx{i}"),
            F.regr_syy(y, x).alias(f"_syy{i}"),
        ]
    r = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        den = F.col(f"_sxx{i}") * F.col(f"_syy{i}")
        rr = F.when((F.col(f"_c{i}") >= 2) & (den > 0), F.col(f"_sxy{i}") / F.sqrt(den))
        structs.append(F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").cast("long").alias("pairs"), rr.alias("r")))
    return r.select(F.inline(F.array(*structs))).orderBy(F.desc_nulls_last("r"), F.asc("column"))


def mutual_information(df: DataFrame, columns: Sequence[str], target: str = telco.TARGET) -> DataFrame:
    """Mutual information (nats) between each categorical column and the raw target classes.

    Rows with a null target are left out; null is a value of its own. One
    unpivot and one grouped count give the joint table; marginals come from
    window sums over that small table.
    """
    t = _q(target)
    long = df.where(t.isNotNull()).select(
        t.alias("_t"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value")) for c in columns])).alias("_kv"),
    ).select("_kv.column", "_kv.value", "_t")
    joint = long.groupBy("column", "value", "_t").agg(F.count(F.lit(1)).cast("double").alias("cxt"))
    cx = F.sum("cxt").over(Window.partitionBy("column", "value"))
    ct = F.sum("cxt").over(Window.partitionBy("column", "_t"))
    n = F.sum("cxt").over(Window.partitionBy("column"))
    terms = joint.select("column", "cxt", cx.alias("cx"), ct.alias("ct"), n.alias("n"))
    mi = terms.groupBy("column").agg(
        F.sum(F.col("cxt") / F.col("n") * F.log(F.col("cxt") * F.col("n") / (F.col("cx") * F.col("ct")))).alias("mi")
    )
    allc = _columns_frame(df, columns).select("column")
    return allc.join(mi, on="column", how="left").select("column", F.coalesce("mi", F.lit(0.0)).alias("mi")).orderBy(
        F.desc("mi"), F.asc("column")
    )


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of the whole row.

    The hash depends only on row values, so the same seed picks the same rows
    whatever the partitioning; the pick is a distributed top-n, not a sort.
    """
    h = F.xxhash64(F.lit(seed), *[_q(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")
