"""Intermediate tables in the folder that driver and executors share, and columns that live only in them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tabspark.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive a lost executor, and Spark
    knows the table's true size when it picks a join. Like Spark's own
    checkpoints, the files stay until the folder's owner clears it.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
