"""From raw documents to token ids: the steps that make a training corpus, each written before the next begins.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, personal data gets pseudonyms, and
what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.llm.decontamination import drop_contaminated
from tabspark.llm.near_duplicates import drop_near_duplicates
from tabspark.llm.personal_data import replace_personal_data, session_key
from tabspark.llm.storage import saved
from tabspark.llm.tokens import tokenizer_at
from tabspark.llm.toxicity import drop_toxic, learn_lexicon
from tabspark.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from those of ``docs`` that ``labels`` covers."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms; set ``corpus.pseudonym.key`` in the session to a secret of your own."""
    return replace_personal_data(docs, session_key(spark))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return tokenizer_at(spark).encode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_pseudonyms),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns ``doc_id`` and ``tokens``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
