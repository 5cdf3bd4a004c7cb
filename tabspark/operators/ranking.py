"""Running totals and neighbours along an ordering without a single hot task.

A plain ``Window.partitionBy(g).orderBy(x)`` sends every row of a group to one
task, and a group can hold a third of the data (one run, one class, one
column). Here the ordering is cut into buckets by an expression that is
monotone in the ordering. Per-bucket totals are tiny, so their offsets are
taken with a window over the bucket table. Each row then adds its bucket's
offset to a running sum inside its own bucket. Only one shuffle touches the
full input, and a bucket holds a slice of a group rather than the whole group.

Used for the exact stratified split, exact order statistics (quartiles,
medians) and the score table behind ROC and precision-recall curves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hash_bucket(h: Column, bits: int = 14) -> Column:
    """Bucket of a 64-bit hash: its top ``bits`` bits, monotone in the hash."""
    return F.shiftright(h, 64 - bits)


def probability_bucket(p: Column, buckets: int = 1 << 14, span: float = 36.0) -> Column:
    """Bucket of a value in [0, 1] on the logit scale, so scores piled near 0 or 1 still spread.

    Monotone non-decreasing in ``p``; equal values share a bucket.
    """
    logit = F.log(p) - F.log1p(-p)
    scaled = F.floor((F.least(F.greatest(logit, F.lit(-span)), F.lit(span)) + span) / (2 * span) * buckets)
    return (
        F.when(p <= 0, F.lit(0))
        .when(p >= 1, F.lit(buckets - 1))
        .otherwise(F.least(scaled.cast("int"), F.lit(buckets - 1)))
    )


def value_bucket(v: Column, lo: Column, hi: Column, buckets: int = 1 << 14) -> Column:
    """Bucket of any double between its group's ``lo`` and ``hi``, on an asinh (log-like) scale."""
    a, alo, ahi = F.asinh(v), F.asinh(lo), F.asinh(hi)
    width = ahi - alo
    raw = F.floor((a - alo) / width * buckets).cast("int")
    return F.when(width > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1))).otherwise(F.lit(0))


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    bucket: Column,
    sums: Sequence[str] = (),
    following: Sequence[str] = (),
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and next-row values along ``order`` within groups ``by``.

    For each column ``s`` in ``sums`` adds ``cum_<s>``: the sum of ``s`` over all
    rows of the group up to and including this row. For each column ``c`` in
    ``following`` adds ``next_<c>``: the value of ``c`` on the next row in the
    order (null on the group's last row). ``bucket`` must be an integer
    expression that never decreases along ascending ``order``; with
    ``descending`` the whole ordering is reversed. Rows with equal ordering
    values are taken in ``tiebreak`` order (arbitrary without one).
    """
    by = list(by)
    d = df.withColumn(BUCKET, bucket)
    border = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    rorder = [F.col(order).desc() if descending else F.col(order).asc()] + [F.col(t).asc() for t in tiebreak]

    # Per-bucket totals and the first row of every bucket: one row per (group, bucket).
    aggs = [F.sum(s).alias(f"_tot_{s}") for s in sums]
    if following:
        first = F.struct(*[F.col(c).alias(c) for c in following])
        key = F.struct(F.col(order), *[F.col(t) for t in tiebreak])
        if descending:
            aggs.append(F.max_by(first, key).alias("_first"))
        else:
            aggs.append(F.min_by(first, key).alias("_first"))
    per_bucket = d.groupBy(*by, BUCKET).agg(*aggs)

    wb = Window.partitionBy(*by).orderBy(border)
    bcols = [F.col(c) for c in by] + [F.col(BUCKET)]
    for s in sums:
        bcols.append(
            F.coalesce(F.sum(f"_tot_{s}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_off_{s}")
        )
    if following:
        bcols.append(F.lead("_first").over(wb).alias("_next_first"))
    offsets = per_bucket.select(*bcols)

    joined = d.join(offsets, on=_same(d, offsets, by + [BUCKET]), how="inner").select(
        d["*"], *[offsets[c] for c in offsets.columns if c not in by and c != BUCKET]
    )

    wr = Window.partitionBy(*by, BUCKET).orderBy(*rorder)
    out = [F.col(c) for c in df.columns]
    for s in sums:
        out.append((F.col(f"_off_{s}") + F.sum(s).over(wr.rowsBetween(Window.unboundedPreceding, 0))).alias(f"cum_{s}"))
    if following:
        last_in_bucket = F.lead(F.lit(1)).over(wr).isNull()
        for c in following:
            out.append(
                F.when(last_in_bucket, F.col("_next_first").getField(c)).otherwise(F.lead(c).over(wr)).alias(f"next_{c}")
            )
    return joined.select(*out)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list | None]:
    """Exact quantiles per column, interpolated at position p * (n - 1); None for a column without values.

    Null and NaN are ignored. Distinct values are counted first, so a heavily
    repeated value costs one row, then order statistics are located with
    ``ordered_scan`` rather than holding a column's values in one buffer. Each
    column's count and range are literals in that scan.
    """
    if not columns:
        return {}
    vals = F.array(*[F.struct(F.lit(c).alias("column"), F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias("value")) for c in columns])
    counts = df.select(F.inline(vals)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("cnt"))
    return counted_quantiles(counts, columns, probs)


def counted_quantiles(counts: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list | None]:
    """``column_quantiles`` from counted values: rows of ``column``, a ``value`` that occurs once per column, and ``cnt``."""
    stats = {r["column"]: r for r in counts.groupBy("column").agg(F.sum("cnt").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    if not stats:
        return dict.fromkeys(columns)

    wanted = {i: [p * (r["n"] - 1) for p in probs] for i, r in stats.items()}
    ranks = {i: sorted({f(at) for at in places for f in (math.floor, math.ceil)}) for i, places in wanted.items()}
    of_column = F.create_map(*[
        x for i, r in stats.items()
        for x in (F.lit(i), F.struct(F.lit(r["lo"]).alias("lo"), F.lit(r["hi"]).alias("hi"), F.array(*[F.lit(k).cast("long") for k in ranks[i]]).alias("ranks")))
    ])[F.col("column")]
    scanned = ordered_scan(
        counts.withColumn("_of", of_column),
        by=["column"],
        order="value",
        bucket=value_bucket(F.col("value"), F.col("_of.lo"), F.col("_of.hi")),
        sums=["cnt"],
    )
    # A value with the ranks [cum - cnt, cum - 1] answers the wanted ranks among them.
    hits = F.filter("_of.ranks", lambda k: (k >= F.col("cum_cnt") - F.col("cnt")) & (k < F.col("cum_cnt")))
    at_rank = {(r["column"], r["rank"]): r["value"] for r in scanned.select("column", "value", F.explode(hits).alias("rank")).collect()}

    def between(i: str, at: float) -> float:
        low, high = at_rank[i, math.floor(at)], at_rank[i, math.ceil(at)]
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: [between(c, at) for at in wanted[c]] if c in wanted else None for c in columns}


def numbered(df: DataFrame, order: Sequence[Column], path: str, name: str = "position") -> DataFrame:
    """Every row with its place, from 1, along an ordering of the whole table.

    The rows are sorted by ranges over all tasks and written to ``path`` with
    their number inside their range; only the ranges' row counts reach the
    driver. The ordering should be total, so that a task that runs again gives
    the same numbers.
    """
    df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    written, before, offsets = df.sparkSession.read.parquet(path), 0, []
    part = F.shiftright(name, 33)
    for r in sorted(written.groupBy(part.alias("part")).count().collect()):
        offsets += [F.lit(r["part"]), F.lit(before + 1 - (r["part"] << 33))]
        before += r["count"]
    return written.withColumn(name, F.col(name) + F.create_map(*offsets)[part]) if offsets else written
