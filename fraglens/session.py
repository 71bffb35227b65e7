"""Spark session settings the jobs rely on.

All epoch and date logic is UTC, so the session time zone is pinned to UTC.
Adaptive execution stays on: it coalesces small shuffles, turns joins against
small runtime inputs into broadcast joins (a size check with sort-merge as the
fallback) and splits skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fraglens") -> SparkSession:
    """A session with the library's settings; master and partition count stay as configured unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session.

    Parquet's vectored reads can wait forever on a local file system once a
    task was cancelled, which Spark does whenever a query needs only a few
    rows, so they are switched off.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, used as given.

    A session on one machine may leave it unset and gets a fresh temporary
    folder. On a cluster no such folder is seen by all executors, so there a
    missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="fraglens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint folder for a job's own output; Spark creates it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """The same rows without their lineage, written once to the shared checkpoint folder and read back."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Keeps the rows of an iterative job in shared storage, step by step.

    Each step is written once and read back without its lineage. The step
    before it, which this object wrote itself, is then removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, work_dir(spark, name)
        self.number = 0

    def store(self, df: DataFrame) -> DataFrame:
        self.number += 1
        path = f"{self.root}/{self.number}"
        df.write.parquet(path)
        if self.number > 1:
            before = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.number - 1}")
            before.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(before, True)
        return self.spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python inside tasks (page parsing) need the package on the
    executors; it is zipped from the driver's copy and added like
    ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="fraglens-pkg-"), "fraglens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
