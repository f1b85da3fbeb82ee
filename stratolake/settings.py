"""Where the lake lives: a shared folder named by the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "stratolake.lake.root"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Executors may be lost at any time, so intermediate tables and lakes
    built by runnable jobs go to this shared folder, never to a
    machine-local temporary directory.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """The lake folder: ``stratolake.lake.root`` if set, else a folder under the shared dir."""
    value = spark.conf.get(LAKE_ROOT_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/stratolake"


def fresh_lake(spark: SparkSession, label: str) -> str:
    """A new, empty lake folder for one run of a job, under the lake root."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the shared folder."""
    path = f"{shared_dir(spark)}/checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def staged(frame: DataFrame, label: str) -> DataFrame:
    """The frame written as Parquet to a new folder under the shared dir, and read again.

    Use it where several later steps read one costly result: they then share
    it, and a lost executor costs no recomputation.
    """
    path = f"{shared_dir(frame.sparkSession)}/staged/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
