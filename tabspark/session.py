"""Session helpers: a tuned local session for tests and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tabspark") -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Where it is unset, local sessions get a fresh temporary folder, recorded in
    the session so that later calls share it. Elsewhere that is an error:
    executors on other machines could not read such a folder.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors can reach")
        base = tempfile.mkdtemp(prefix="tabspark-")
        spark.sparkContext.setCheckpointDir(base)
    return str(base).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared one, on the file system that Spark resolves it to.

    Returns a plain path if that is the local file system and also the
    session's default one, else a full URI.
    """
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    folder = hadoop.Path(f"{shared_dir(spark)}/tabspark-work/{name}-{uuid.uuid4().hex}")
    fs = folder.getFileSystem(conf)
    fs.mkdirs(folder)
    full = fs.makeQualified(folder).toUri()
    local = full.getScheme() == hadoop.FileSystem.getDefaultUri(conf).getScheme() == "file"
    return full.getPath() if local else full.toString()
