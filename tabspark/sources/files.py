"""Small text files (JSON documents, fitted state) on the file system that also holds the data.

Paths are resolved as Spark resolves them: by their scheme, else on the
session's default file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def write_text(path: str, text: str) -> None:
    """Write ``text`` as UTF-8 to ``path``, creating parent folders.

    A file there is replaced in one step: readers find the old text or the new one.
    """
    context = SparkSession.getActiveSession().sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    target, written = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    fs = target.getFileSystem(conf)
    out = fs.create(written, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    how = context._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(written), fs.makeQualified(target), how)


def read_text(path: str) -> str:
    """Read a UTF-8 text file written by ``write_text``."""
    rows = SparkSession.getActiveSession().read.text(path, wholetext=True).collect()
    return rows[0].value if rows else ""
