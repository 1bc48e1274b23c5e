"""Session construction with the settings the jobs are written for."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidewatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session: UTC clock, adaptive execution, Arrow on, checkpoint files cleaned.

    Every job is written to be independent of the session time zone, but UTC
    keeps displayed timestamps equal to the stored instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_dir(spark: SparkSession, name: str) -> str:
    """A shared folder for job outputs and saved models: under the checkpoint folder, else the SQL warehouse."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tidewatch/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for what one run of a job writes, so that no other run replaces it."""
    return storage_dir(spark, f"{name}/{uuid.uuid4().hex}")


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that a job reads more than once.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are
    written there with a reliable checkpoint: lineage is cut and the data
    survives the loss of executors. Without one the rows are persisted to
    memory and disk and recomputed from lineage if lost.
    """
    spark = df.sparkSession
    folder = checkpoint_root(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
