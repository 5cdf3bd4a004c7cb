"""Scoring texts with online logistic mixing of hashed-context predictors.

Every token has a code of eight bits, from its hash. The model predicts the code
bit by bit. Each predictor looks up how often a bit was set in training after
the same context (nothing, the last token's code, the last two, the last short
token), and a gate adds up their log odds with weights that depend on how much
each predictor has seen. The weights are refined along each text, block by
block, always after the block was scored. The share that a token has among
those with its code comes from exact counts over the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import saved
from tabspark.llm.words import hashed_words, mix
from tabspark.sources.tables import read_table

BITS = 8
CODES = 1 << BITS
#: Cells of each predictor's table, a fixed size; contexts that share a cell share its counts.
CELLS = 1 << 19
PREDICTORS = 4
BLOCK_TOKENS = 256
LEARNING_RATE = 0.003
#: Added to every count of a token, and for each code as the count of all unseen tokens with it.
SMOOTHING = 0.1
#: Tokens that make up at least one in so many of all: at most this many tokens, so their counts are broadcast.
FREQUENT = 200_000
#: Weights of a predictor's opinion, by how much it has seen in powers of eight.
GATES = 6
_FIRST_WEIGHTS = np.array([0.1] * GATES + [0.05, 0.2, 0.3, 0.35, 0.4, 0.4] * (PREDICTORS - 1), dtype=np.float32)
END = np.uint64(0x9D39247E33776D41)

_PART = 1 << 13
_SHIFTS = np.arange(BITS - 1, -1, -1)
_TABLES = (np.arange(PREDICTORS) * 2 * CELLS)[:, None, None]
_LEADING = 1 << np.arange(BITS)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and hashed tokens of each text: its words, then one end."""
    for first, words, bounds in hashed_words(column):
        for i in range(len(bounds) - 1):
            yield first + i, np.append(words[bounds[i] : bounds[i + 1]], END)


def _cells(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's cell for every bit of every token (predictor, token, bit), and the bits themselves."""
    codes = (tokens >> np.uint64(64 - BITS)).astype(np.int64)
    last = np.concatenate([[0], codes[:-1] + 1])
    before = np.concatenate([[0], last[:-1]])
    # The last token whose hash ends in three zero bits stands for the topic: frequent words tell the language.
    topical = np.where((tokens & np.uint64(7)) == 0, np.arange(1, len(tokens) + 1), 0)
    topic = np.concatenate([[0], np.maximum.accumulate(topical)[:-1]])
    topic = np.where(topic > 0, codes[topic - 1] + 1, 0)
    bits = (codes[:, None] >> _SHIFTS) & 1
    nodes = (codes[:, None] >> (_SHIFTS + 1)) | _LEADING  # the bits so far, after a leading one
    contexts = np.stack([np.zeros_like(last), last, last * 257 + before + 257, topic + 100_000])
    rows = (mix(contexts.astype(np.uint64)) >> np.uint64(40)).astype(np.int64)
    return (rows[:, :, None] + nodes * 97) & (CELLS - 1), bits


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each cell's bit was clear and set in a task's texts, as parts of the tables."""
    counts = np.zeros(PREDICTORS * 2 * CELLS, dtype=np.int32)
    waiting, n = [], 0
    for batch in batches:
        for _, tokens in _tokens(batch.column(0)):
            cells, bits = _cells(tokens)
            waiting.append((cells + bits * CELLS + _TABLES).reshape(-1))
            n += len(waiting[-1])
            if n > len(counts):
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.int32)
                waiting, n = [], 0
    if waiting:
        counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.int32)
    parts = counts.reshape(-1, _PART)
    used = np.flatnonzero(parts.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], names=["part", "counts"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
    if sums:
        top = [np.minimum(s, 2**31 - 1).astype(np.int32).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(top, pa.binary())], names=["part", "counts"])


def train_predictors(texts: DataFrame) -> np.ndarray:
    """The predictors' tables (predictor, bit value, cell) over column ``text``; their size does not depend on the corpus."""
    parts = texts.select("text").mapInArrow(_count_bits, "part long, counts binary")
    counts = np.zeros((PREDICTORS * 2 * CELLS // _PART, _PART), dtype=np.int32)
    for row in parts.repartition("part").mapInArrow(_add_parts, "part long, counts binary").toLocalIterator():
        counts[row.part] = np.frombuffer(row["counts"], dtype=np.int32)
    return counts.reshape(PREDICTORS, 2, CELLS)


class Mixer:
    """Predicts the code bits of a text's tokens from trained tables."""

    def __init__(self, counts: np.ndarray) -> None:
        clear, set_ = counts[:, 0].astype(np.float32), counts[:, 1].astype(np.float32)
        self.odds = np.log((set_ + 0.4) / (clear + 0.4)).reshape(-1)
        seen = np.minimum(np.log2(clear + set_ + 1).astype(np.int8) // 3, GATES - 1)
        self.gates = (seen + GATES * np.arange(PREDICTORS)[:, None]).astype(np.int8).reshape(-1)

    def log_probability(self, tokens: np.ndarray) -> float:
        """Natural logarithm of the probability of all code bits."""
        cells, bits = _cells(tokens)
        cells += _TABLES // 2
        odds, gates = self.odds[cells], self.gates[cells]
        weights = _FIRST_WEIGHTS.copy()
        total = 0.0
        for at in range(0, len(tokens), BLOCK_TOKENS):
            block = slice(at, at + BLOCK_TOKENS)
            mixed = (weights[gates[:, block]] * odds[:, block]).sum(axis=0)
            likely = 1 / (1 + np.exp(-mixed))
            total += float(np.log(np.where(bits[block], likely, 1 - likely) + 1e-9).sum())
            if at + BLOCK_TOKENS < len(tokens):
                steps = np.bincount(gates[:, block].reshape(-1), (odds[:, block] * (bits[block] - likely)).reshape(-1), PREDICTORS * GATES)
                weights += LEARNING_RATE * np.clip(steps, -50, 50).astype(np.float32)
        return total


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words, bounds in hashed_words(batch.column(0)):
            tokens, counts = np.unique(words, return_counts=True)
            ends = len(bounds) - 1
            yield pa.RecordBatch.from_arrays([pa.array(np.append(tokens, END).view(np.int64)), pa.array(np.append(counts, ends))], names=["token", "n"])


class TokenScorer:
    """What one pass over the texts adds up: everything but the counts of rare tokens."""

    def __init__(self, tables: np.ndarray, frequent: np.ndarray, counts: np.ndarray, masses: np.ndarray) -> None:
        self.mixer = Mixer(tables)
        self.frequent, self.logs = frequent, np.log10(counts + SMOOTHING)
        self.masses = np.log10(masses)

    def score(self, tokens: np.ndarray) -> tuple[int, float, float, np.ndarray]:
        """Frequent tokens, the logarithms of their counts, those of the codes' share, and the rare tokens."""
        at = np.searchsorted(self.frequent, tokens)
        at[at == len(self.frequent)] = 0
        known = self.frequent[at] == tokens if len(self.frequent) else np.zeros(len(tokens), dtype=bool)
        coded = self.mixer.log_probability(tokens) / np.log(10) - self.masses[(tokens >> np.uint64(64 - BITS)).astype(np.int64)].sum()
        return int(known.sum()), float(self.logs[at[known]].sum()), float(coded), tokens[~known]


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Logarithms (base 10) of the probability of each text, learned from the rows where ``held_out`` is false.

    Tokens are the words between white space, A-Z lower-cased, and one end per
    text, so a null or empty text has one token. Returns one row per input row,
    repeated ones too: the id, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (smoothed token frequencies
    alone), ``score`` (the mixing model) and ``bits_per_byte``, the same score
    as bits spent on each byte of UTF-8 (null without text).
    """
    source = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    training = source.where(~F.coalesce("held_out", F.lit(False))).select("text")
    counts = saved(training.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    code = F.shiftrightunsigned("token", 64 - BITS)
    masses = np.full(CODES, SMOOTHING)
    for row in counts.groupBy(code.alias("code")).agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():
        masses[row.code] += row.mass
    often = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    tokens, numbers = often["token"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(tokens)
    shared = docs.sparkSession.sparkContext.broadcast((train_predictors(training), tokens[order], numbers[order], masses))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TokenScorer(*shared.value)
        for batch in batches:
            sizes, found, lengths = [], [], pc.fill_null(pc.binary_length(batch.column(2)), 0).cast(pa.int64())
            for _, text in _tokens(batch.column(2)):
                sizes.append(len(text))
                found.append(scorer.score(text))
            known, logs, coded, rare = zip(*found, strict=True) if found else ([], [], [], [])
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32))
            rare = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *rare]).view(np.int64)))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), lengths, pa.array(known, pa.int64()), pa.array(logs, pa.float64()), pa.array(coded, pa.float64()), rare]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "held_out", "n_tokens", "n_bytes", "known", "logs", "coded", "rare"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_bytes long, known long, logs double, coded double, rare array<long>"
    # Rows are numbered before they are saved, as ids may repeat.
    scored = saved(source.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"))
    both = scored.drop("rare").join(rare, "row", "left")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return both.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("coded")).alias("score"),
        F.when(F.col("n_bytes") > 0, -(logs + F.col("coded")) * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each of the ``documents``, learned from nine tenths of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), held_out)
