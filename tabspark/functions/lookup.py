"""Small fitted tables (vocabularies, coefficients) as constants inside expressions.

Each table is one JSON literal that Spark parses once while it plans, so that
thousands of entries cost no more calls than one.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabspark.functions.text import apart

# Texts from this length on are looked up by their SHA-256, which keeps plans small.
LONG_TEXT = 64
# A lookup compares with about so many entries.
BUCKET_ENTRIES = 4


def constant_array(values: Sequence[float], kind: str = "double") -> Column:
    """An array of numbers."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def looked_up(text: Column, entries: Mapping[str, float], kind: str, default: float) -> Column:
    """What ``entries`` hold for ``text``, as type ``kind``; ``default`` for null and any other text."""
    buckets: list[dict[str, float]] = [{} for _ in range(1 + len(entries) // BUCKET_ENTRIES)]
    for entry, value in entries.items():
        name = entry if len(entry) < LONG_TEXT else hashlib.sha256(entry.encode()).hexdigest()
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{kind}>>")
    key = apart(text, lambda t: F.when(F.length(t) < LONG_TEXT, t).otherwise(F.sha2(t, 256)))
    found = apart(key, lambda k: F.try_element_at(F.get(table, (F.crc32(k) % len(buckets)).cast("int")), k))
    return F.coalesce(found, F.lit(default).cast(kind))
