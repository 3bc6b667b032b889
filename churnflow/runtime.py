"""Where jobs keep the files they write between steps.

Jobs that cut lineage, stage a bundle or keep streaming progress write under
the shared folder the session names in ``spark.checkpoint.dir``.  On a cluster
that setting must point at storage every executor can reach.  Only where all
work runs in one process (a ``local`` master) is a missing setting replaced
by a fresh temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when a cluster has none."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.match(r"local(\[|$)", context.master):
            folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        if not folder:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        context.setCheckpointDir(folder)
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def durable_dir(spark: SparkSession) -> str:
    """Where files outlive the application: the configured shared folder itself,
    below which Spark gives each application a folder of its own."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Staged:
    """Tables written to the shared folder during one run.

    Writing a table cuts its lineage: later steps read it again instead of
    recomputing it, and a lost executor loses none of it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_dir(spark, purpose)
        self.written = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: int) -> None:
        """Remove the table of the given number, once nothing reads it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
