"""Streaming jobs: scoring, running profiles, per-run confusion and CSV ingest.

Every job writes through ``foreachBatch`` into a folder per epoch, replacing
that folder when an epoch is replayed after a failure, and keeps its progress
in a checkpoint. Restarting from the checkpoint therefore neither loses nor
repeats output. Aggregating jobs keep their running counts in the state store
and publish the complete result each epoch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabspark.operators import clean as C
from tabspark.operators.model import LinearModel
from tabspark.sources import csv as X
from tabspark.sources import telco


def _start(frame: DataFrame, write_batch, checkpoint: str, mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _snapshot_writer(output: str):
    """Writes the complete running result of each epoch as the newest snapshot."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"epoch={epoch:012d}"))

    return write


def read_epochs(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows written by an epoch-per-folder job."""
    return spark.read.schema(schema).parquet(output).drop("epoch")


def read_latest_snapshot(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest complete result written by a running-aggregate job (listed through Hadoop, any file system)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("epoch="))
    return spark.read.schema(schema).parquet(os.path.join(output, epochs[-1]))


def score_stream(stream: DataFrame, model: LinearModel, output: str, checkpoint: str, threshold: float = 0.5, **kw) -> StreamingQuery:
    """Scores feature rows as they arrive; rows with a null or NaN used feature go to ``output``/_quarantine."""
    flagged = stream.select("row_id", model.has_missing().alias("_bad"), model.probability().alias("proba"))
    good_dir, bad_dir = os.path.join(output, "scored"), os.path.join(output, "_quarantine")

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        good = batch.where(~F.col("_bad")).select("row_id", "proba", (F.col("proba") >= F.lit(float(threshold))).cast("int").alias("pred"))
        good.write.mode("overwrite").parquet(os.path.join(good_dir, f"epoch={epoch}"))
        batch.where(F.col("_bad")).select("row_id").write.mode("overwrite").parquet(os.path.join(bad_dir, f"epoch={epoch}"))
        batch.unpersist()

    return _start(flagged, write, checkpoint, **kw)


def clean_stream(stream: DataFrame) -> DataFrame:
    """The subscriber cleaning step on a stream (it is row-wise, so it streams as is)."""
    return C.clean_table(stream)


def null_profile_stream(stream: DataFrame, output: str, checkpoint: str, meta: Sequence[str] = telco.META_COLUMNS, **kw) -> StreamingQuery:
    """Running rows and nulls per data column of a cleaned stream, every column present."""
    cleaned = clean_stream(stream)
    data = [c for c in cleaned.columns if c not in set(meta)]
    long = cleaned.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").isNull().alias("is_null")) for c in data])).alias("kv"))
    agg = long.groupBy(F.col("kv.column").alias("column")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("kv.is_null")).alias("nulls")
    )
    return _start(agg, _snapshot_writer(output), checkpoint, mode="complete", **kw)


def target_rate_stream(stream: DataFrame, column: str, output: str, checkpoint: str, target: str = telco.TARGET, positive: str = "Yes", **kw) -> StreamingQuery:
    """Running rows with a target and positive rows per value of ``column`` on a cleaned stream."""
    cleaned = clean_stream(stream)
    t = F.col(f"`{target}`")
    agg = cleaned.groupBy(F.col(f"`{column}`").alias(column)).agg(
        F.count_if(t.isNotNull()).alias("rows_with_target"), F.count_if(t == F.lit(positive)).alias("positives")
    )
    return _start(agg, _snapshot_writer(output), checkpoint, mode="complete", **kw)


def run_confusion_stream(
    stream: DataFrame, runs: DataFrame, output: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Confusion cells per run at the run's threshold, each (run_id, row_id) counted once.

    The first copy of a pair to arrive counts, and later ones are dropped
    however late they come: the pairs seen are kept for good, so no row is lost.
    For long streams keep that state on disk, with Spark's RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).
    The static run table is joined to the stream for thresholds.
    """
    usable = stream.where(F.col("proba").isNotNull() & F.col("label").isNotNull())
    once = usable.dropDuplicates(["run_id", "row_id"])
    t = runs.select("run_id", F.col("threshold").alias("_t"))
    joined = once.join(t, on="run_id", how="left")
    pred = (F.col("proba") >= F.coalesce(F.col("_t"), F.lit(0.5))).cast("int")
    y = F.col("label")
    agg = joined.groupBy("run_id").agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )
    return _start(agg, _snapshot_writer(output), checkpoint, mode="complete", **kw)


STREAM_TYPES = {"SeniorCitizen": "bigint", "tenure": "bigint", "MonthlyCharges": "double", "TotalCharges": "double"}


def ingest_csv_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, columns: Sequence[str], max_files: int = 1000, **kw
) -> StreamingQuery:
    """Ingests export files as they land under ``source``: each new file is read, aligned by header,
    cleaned and typed, and written once. The file source's checkpoint remembers which files were
    taken, so a restart does not ingest a file again. Files that wait together are
    read together, up to ``max_files``: a batch costs more than most files.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*{.csv,.csv.gz}")
        .option("maxFilesPerTrigger", max_files)
        .load(source)
        .select("path")
    )

    def write(batch: DataFrame, epoch: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        paths = [p for p in paths if p.endswith(".csv") or p.endswith(".csv.gz")]
        if not paths:
            return
        raw = X.scan_records(spark, source, columns=columns, paths=paths)
        for c in columns:
            if c not in raw.columns:
                raw = raw.withColumn(c, F.lit(None).cast("string"))
        cleaned = C.clean_table(raw, meta_columns=("file_path", "line_no"))
        typed = cleaned.select(
            "file_path", "line_no",
            *[F.col(c).try_cast(STREAM_TYPES[c]).alias(c) if c in STREAM_TYPES and c != "TotalCharges" else F.col(c)
              for c in cleaned.columns if c not in ("file_path", "line_no")],
        )
        typed.write.mode("overwrite").parquet(os.path.join(output, f"epoch={epoch}"))

    return _start(listing, write, checkpoint, **kw)
