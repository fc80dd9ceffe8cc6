"""Spark session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the folder the cluster
names in ``spark.checkpoint.dir`` (also settable with ``SparkContext.setCheckpointDir``), so the
files live on shared storage and survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tagtide",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off.

    ``driver_memory`` sizes the driver JVM when this call starts it; in local mode the driver
    JVM also runs every task, so give it the memory the executors would have.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the running context first, then from ``spark.checkpoint.dir``; it is an error when
    neither is set, because a machine-local fallback would not survive executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one output of one call."""
    return f"{work_root(spark)}/tagtide/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
