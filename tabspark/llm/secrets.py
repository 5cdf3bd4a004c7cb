"""Secrets in texts, and how many owners share them.

Patterns find assignments of passwords and tokens, cloud access keys and long
hexadecimal strings. The same value in the repositories of many owners is an
example that people copy; a value that only one owner has looks live. So the
hashed values are counted over the whole corpus by distinct repositories and
owners, and the places of live-looking values are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import saved
from tabspark.sources.tables import read_table

#: Per kind, in the order of reports: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A value looks live if no more owners than this have it.
LIVE_OWNERS = 1

_FINDING = "array<struct<start:int,rank:int,end:int,value:bigint,length:int>>"


def _findings(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Places of the leftmost non-overlapping matches whose value is long enough; empty for most texts after one look."""
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FINDING).alias("findings"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["found"])
        finding = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(piece["value"]).alias("value"), F.length(piece["value"]).alias("length"))
        kept = F.when(F.length(piece["value"]) >= least, F.array(finding)).otherwise(F.array().cast(_FINDING))
        return F.struct(end.alias("at"), F.concat(done["findings"], kept).alias("findings"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step)["findings"]).otherwise(F.array().cast(_FINDING))


def find_secrets(docs: DataFrame, text_col: str = "text", repository: Column | None = None, owner: Column | None = None) -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of (start, kind, end, repositories, owners, live, value_start).

    Offsets count characters, ends are exclusive. ``repositories`` and
    ``owners`` say how many distinct ones hold the same value anywhere. Every
    row is kept; a null or empty text has an empty array, and a row without
    repository or owner adds none to the counts. A ``secrets`` column is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.array_sort(F.concat(*[_findings(text, rank, *KINDS[kind]) for rank, kind in enumerate(KINDS)]))
    rest = [c for c in docs.columns if c not in (text_col, "secrets")]
    repository, owner = (F.lit(None) if c is None else c for c in (repository, owner))
    row = F.struct(*[F.col(f"`{c}`") for c in rest]) if rest else F.struct(F.lit(0).alias("none"))
    scanned = saved(docs.select(row.alias("row"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), found.alias("findings")))

    places = scanned.where(F.size("findings") > 0).withColumn("id", F.monotonically_increasing_id())
    held = scanned.select("repository", "owner", F.explode("findings.value").alias("value")).distinct()
    shares = held.groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
    shares = shares.groupBy("value").agg(F.sum("repositories").cast("int").alias("repositories"), F.count("owner").cast("int").alias("owners"))
    each = places.select("id", F.explode("findings").alias("f")).join(shares, F.col("f.value") == shares["value"])
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("f.rank") + 1)
    secret = F.struct(F.col("f.start").alias("start"), F.col("f.rank").alias("rank"), kind.alias("kind"), F.col("f.end").alias("end"), "repositories", "owners", (F.col("owners") <= LIVE_OWNERS).alias("live"), (F.col("f.end") - F.col("f.length")).alias("value_start"))
    secrets = each.groupBy("id").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    with_some = places.select("id", "row").join(secrets, "id").select("row", "secrets")
    with_none = scanned.where(F.size("findings") == 0).select("row", F.array().cast(secrets.schema["secrets"].dataType).alias("secrets"))
    return with_some.unionAll(with_none).select(*([F.col("row").getField(c).alias(c) for c in rest]), "secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each of the ``documents``: counts per kind, a digest of their places, and all places with the live-looking values.

    A document's source is its owner, and each language of a source a repository.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    found = find_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def span(start: Column, rank: Column, kind: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), rank.alias("rank"), kind.alias("kind"), end.alias("end"))

    base = F.transform("secrets", lambda s: span(s["start"], s["rank"], s["kind"], s["end"]))
    live = F.transform(F.filter("secrets", lambda s: s["live"]), lambda s: span(s["value_start"], F.lit(len(KINDS)), F.lit("live"), s["end"]))
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == F.lit(kind)), F.lit(False))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.array_distinct(F.concat(base, live))).alias("spans"), F.size(live).cast("long").alias("n_live"))
