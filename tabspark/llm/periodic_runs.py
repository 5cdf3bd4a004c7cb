"""Periodic runs: stretches of a text in which the same few words repeat over and over.

In a run of period q, words q apart are equal: it is a diagonal of the text
compared with itself. The words are read in order. A word's earlier occurrence
lengthens the match on the diagonal of that lag; when the next word breaks the
match, the diagonal ends and, if long enough, gives a run at once.

The diagonals stay sparse, because a word alone doesn't open one: for periods up
to 2**k, the last 2**k words must have occurred before, and only the nearest
occurrence counts. Inside a run that is the word one period earlier (a nearer one
would mean a shorter period), so each length of context follows a single diagonal
at a time and no run is missed. Even a text of one endless word takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])


def _follow_diagonals(words: np.ndarray, lags: np.ndarray, span: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every diagonal, given the words in order whose last ``span`` words occurred ``lags`` earlier."""
    last = period = matched = 0
    for word, lag in zip(words.tolist(), lags.tolist(), strict=True):
        if lag == period and word == last + 1:
            matched += 1
        else:
            if matched:
                yield last + 2 - matched - period - span, matched + period + span - 1, period
            period, matched = lag, 1
        last = word
    if matched:
        yield last + 2 - matched - period - span, matched + period + span - 1, period


def find_runs(words: np.ndarray, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period, in a text whose words are given as numbers from 0.

    A run is as long as its period allows on both sides, has no shorter period,
    and holds at least ``least_words`` words and ``least_periods`` (3 or more) periods.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")
    n, span, runs = len(words), 1, []
    ends, contexts = np.arange(n), np.asarray(words, dtype=np.int64)
    while len(ends) and least_periods * (span // 2 + 1) <= n:
        order = np.argsort(contexts, kind="stable")
        ends, contexts = ends[order], contexts[order]
        again = contexts[1:] == contexts[:-1]
        later, lags = ends[1:][again], (ends[1:] - ends[:-1])[again]
        fitting = np.flatnonzero((lags > span // 2) & (lags <= span))
        fitting = fitting[np.argsort(later[fitting])]
        for run in _follow_diagonals(later[fitting], lags[fitting], span):
            if run[1] >= max(least_words, least_periods * run[2]):
                runs.append(run)
        # A context twice as long can only occur again where both of its halves do.
        repeated = np.append(again, False) | np.insert(again, 0, False)
        number = np.full(n, -1, dtype=np.int64)
        number[ends[repeated]] = np.insert(np.cumsum(~again), 0, 0)[repeated]
        ends = np.flatnonzero(number[span:] >= 0) + span
        ends = ends[number[ends - span] >= 0]
        contexts = number[ends - span] * n + number[ends]
        span *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, least_words: int, least_periods: int) -> dict:
    words = text.split()  # at ASCII white space, as ``text`` is bytes
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), least_words, least_periods)
    if runs:
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    return {"n_words": len(inside) - 1 if runs else len(words), "runs": [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], "text": b" ".join(words).decode()}


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Every document with its periodic runs and its text without their repetitions.

    Returns one row per input row: the id, ``n_words``, ``runs`` (an array of
    start word, length and period, by start) and ``text``. Of each run the text
    keeps the first period; its words are joined by single spaces. Words are
    separated by ASCII white space and compared exactly. A null or empty text
    has no words, no runs and an empty text. Ids may be null or repeated.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(at, 500).columns
                found = pa.array([_collapse(t.as_py() or b"", least_words, least_periods) for t in texts.cast(pa.large_binary())], type=_FOUND)
                yield pa.RecordBatch.from_arrays([ids, *found.flatten()], names=["id", "n_words", "runs", "text"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    return source.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)


def _stronger_first(a: Column, b: Column) -> Column:
    """Order of two runs: more periods first, then the smaller start and period."""
    periods = b["length"] * a["period"] - a["length"] * b["period"]
    return F.signum(F.when(periods != 0, periods).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Takes rows as ``collapse_runs`` does. ``exponent_milli`` is the strongest
    run's number of periods in thousandths; without a run it is null, as are
    ``start``, ``length`` and ``period``.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs, id_col, text_col).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.get(F.array_sort("runs", _stronger_first), F.lit(0)).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
    return found.select(id_col, "n_runs", "top.*", F.expr("top.length * 1000 div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
