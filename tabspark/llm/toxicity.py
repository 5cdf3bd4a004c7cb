"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words that toxic documents use
in many different places and, outside quotation marks, much more often than
clean ones. All terms stand in one
trie. Levenshtein automata of one edit run over it together, so reading a word
once tells which terms it matches exactly or misspelled; most words leave the
trie after two or three letters. What a match adds to a document's score
depends on its context: matches inside quotation marks, and misspelled ones,
count by how much more often toxic documents than clean ones hold such matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import saved
from tabspark.sources.tables import read_table

#: At most so many labelled documents are learned from, the ones with the least hashed ids.
MOST_LABELLED = 50_000
#: A term stands unquoted in at least so many toxic documents, after as many different words, and is this much likelier there.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 60.0
#: Shorter terms have too many neighbours to be matched misspelled.
SHORTEST_MISSPELLED = 5
WINDOW = 80

_WORD = re.compile(r"[^\W\d_]\w*")
_QUOTES = (('"', '"'), ("“", "”"), ("„", "“"), ("«", "»"))


class LexiconAutomaton:
    """Finds the lexicon terms within one edit of a word.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to. States and steps are built when first needed and kept, so later
    words only follow a table.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.terms[node] = term
        self.known: dict[frozenset, int] = {frozenset(): 0}
        self.places: list[frozenset] = [frozenset()]
        self.steps: list[dict[str, int]] = [{}]
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}  # a letter left out
        key = frozenset((n, e) for n, e in places if not e or (n, 0) not in places)
        if key not in self.known:
            self.known[key] = len(self.places)
            self.places.append(key)
            self.steps.append({})
        return self.known[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.places[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))  # a letter too many
                places.update((child, 1) for child in self.children[node].values())  # a wrong letter
        self.steps[state][letter] = found = self._state(places)
        return found

    def match(self, word: str) -> tuple[str, bool] | None:
        """The matched term and whether the word misspells it; an exact match comes first."""
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not state:
                return None
        found = [(edits, self.terms[node]) for node, edits in self.places[state] if node in self.terms]
        found = [(e, t) for e, t in found if not e or len(t) >= SHORTEST_MISSPELLED]
        if not found:
            return None
        edits, term = min(found)
        return term, bool(edits)


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks stand open before and close after a stretch of text."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return any((before.count(a) % 2 == 1 if a == b else before.rfind(a) > before.rfind(b)) and b in after for a, b in _QUOTES)


def find_terms(text: str | None, automaton: LexiconAutomaton) -> set[tuple[str, bool, bool]]:
    """The (term, misspelled, quoted) that occur in a text."""
    text = (text or "").lower()
    matched = {word: found for word in set(_WORD.findall(text)) if (found := automaton.match(word))}
    if not matched:
        return set()
    return {(*matched[m[0]], _quoted(text, *m.span())) for m in _WORD.finditer(text) if m[0] in matched}


@dataclass
class Lexicon:
    """What was learned: the log odds of toxic documents, and what each kind of match adds to them."""

    prior: float
    weights: dict[tuple[str, bool, bool], float]

    def terms(self) -> list[str]:
        return sorted({term for term, _, _ in self.weights})

    def score(self, found: set[tuple[str, bool, bool]]) -> float:
        odds = self.prior + sum(self.weights[f] for f in found)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word, by label, and a 64-bit set of the (hashed) words before it."""
    for batch in batches:
        documents: tuple[Counter, Counter] = (Counter(), Counter())
        before: dict[str, int] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = _WORD.findall((text or "").lower())
            documents[toxic].update(set(words))
            if toxic:
                for previous, word in zip(["", *words], words, strict=False):
                    before[word] = before.get(word, 0) | 1 << (sum(previous.encode()) * 31 + len(previous)) % 63
        words = [w for w in documents[1] if 3 <= len(w) <= 40]
        counts = [pa.array([c[w] for w in words], pa.int64()) for c in (documents[1], documents[0])]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts, pa.array([before[w] for w in words], pa.int64())], names=["word", "toxic", "clean", "before"])


def _count_matches(terms: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(find_terms(text, automaton))
            keys = list(seen[0] | seen[1])
            columns = [pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array([seen[label][k] for k in keys], pa.int64()) for label in (1, 0))], names=["term", "misspelled", "quoted", "toxic", "clean"])

    return count


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn terms and weights from the documents that ``labels`` marks 1 (toxic) or 0.

    At most ``MOST_LABELLED`` labels are used, which makes their table small
    enough to send to every task. Null or other labels, and labels without a
    document, are left out. Without toxic or clean examples nothing is learned.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    sample = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic"))
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    prior = math.log((n_toxic + 0.5) / (n_clean + 0.5))
    if not n_toxic or not n_clean:
        return Lexicon(min(prior, -1.0), {})

    def ratio(toxic: float, clean: float) -> float:
        return (toxic + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))

    words = sample.where("toxic = 1").mapInArrow(_count_words, "word string, toxic long, clean long, before long")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("before")).alias("before"))
    candidates = [r.word for r in words.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("before") >= LEAST_DOCUMENTS)).collect()]

    schema = "term string, misspelled boolean, quoted boolean, toxic long, clean long"
    exact = _unquoted_counts(sample, candidates)
    terms = sorted(w for w, (toxic, clean) in exact.items() if toxic >= LEAST_DOCUMENTS and ratio(toxic, clean) >= LEAST_RATIO)
    counts = {(t, m, q): np.zeros(2) for t in terms for m in (False, True) for q in (False, True)}
    if terms:
        found = sample.mapInArrow(_count_matches(terms), schema).groupBy("term", "misspelled", "quoted").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        for r in found.collect():
            counts[r.term, r.misspelled, r.quoted] += r.toxic, r.clean
    # Misspelled and quoted matches are rare: each term starts from what they are like for all terms.
    usual = sum(clean for (_, misspelled, _), (_, clean) in counts.items() if misspelled) / max(1, len(terms))
    weights = {}
    for (term, misspelled, quoted), (toxic, clean) in counts.items():
        expected = 0.02 * exact[term][0] if misspelled or quoted else 0.0
        weights[term, misspelled, quoted] = math.log(ratio(toxic + expected, clean + usual * misspelled))
    return Lexicon(prior, weights)


def _unquoted_words(text: str, wanted: frozenset[str]) -> set[str]:
    """The wanted words that stand somewhere in a text outside quotation marks."""
    if not any(mark in text for pair in _QUOTES for mark in pair):
        return set(wanted.intersection(_WORD.findall(text)))
    found: set[str] = set()
    for m in _WORD.finditer(text):
        if m[0] in wanted and m[0] not in found and not _quoted(text, *m.span()):
            found.add(m[0])
    return found


def _unquoted_counts(sample: DataFrame, words: list[str]) -> dict[str, tuple[int, int]]:
    """Toxic and clean documents that hold each of the words outside quotation marks."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(_unquoted_words((text or "").lower(), wanted))
            keys = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([seen[label][k] for k in keys], pa.int64()) for label in (1, 0))], names=["word", "toxic", "clean"])

    rows = sample.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return {r.word: (r.toxic, r.clean) for r in rows.collect()}


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability between 0 and 1 that a text is toxic; a null or empty text gets that of a text without terms."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(lexicon.terms())
        for texts in batches:
            yield pa.array([lexicon.score(find_terms(t.as_py(), automaton)) for t in texts], pa.float64())

    return score(text.cast("string"))


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from four fifths of ``labels``; ``held_out`` marks the rest."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    lexicon = learn_lexicon(docs, labels.where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The documents with a toxicity below one half, with their columns unchanged."""
    return docs.where(toxicity(F.col(text_col), lexicon) < 0.5)
