"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def union_by_name(frames: list[DataFrame], sort_columns: bool = True) -> DataFrame:
    """Bag union of parts matched by column name; a part without a column gives null; duplicates stay.

    Columns are cast to string before the union, so a column that is a number
    in one part and text in another keeps its values; types are decided later.
    """
    if not frames:
        raise ValueError("nothing to union")
    from pyspark.sql import functions as F

    as_text = [f.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in f.columns]) for f in frames]
    out = as_text[0]
    for f in as_text[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*sorted(out.columns)) if sort_columns else out
