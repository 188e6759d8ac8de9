"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_spark(app_name: str = "retention", master: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one tuned for these jobs.

    On a cluster the session normally exists already (spark-submit); this only adds
    the settings the jobs rely on: UTC session time, adaptive execution with skew
    splitting, and Arrow for the few pandas kernels.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. A fresh private folder is created only in local mode with
    nothing configured (a laptop or a test run); a cluster without the setting is an error, as its
    machines don't share local folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    path = tempfile.mkdtemp(prefix="retention-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable across lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables of one job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "retention-scratch", name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system its path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def input_tag(spark: SparkSession, *paths: str) -> str:
    """Short digest of input files (path, size, time of change) naming derived tables of those inputs."""
    there = [p for p in paths if path_exists(spark, p)]
    if not there:
        return hashlib.sha1(repr(paths).encode()).hexdigest()[:16]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(there)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
                      F.sum(F.hash("path", "length", "modificationTime").cast("long"))).first()
    return hashlib.sha1(repr((paths, tuple(state))).encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder under the shared checkpoint folder for one job's outputs over given inputs."""
    return scratch_path(spark, f"{job}/{input_tag(spark, *inputs)}")
