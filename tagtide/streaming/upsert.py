"""Keyed tables kept current from Structured Streaming queries.

The streaming query keeps one aggregate per key in its state store and emits, each micro-batch, the keys that
changed (update mode). ``foreachBatch`` writes those rows as partition ``batch_id=<id>`` of ``<table>/changes`` with
dynamic partition overwrite, so a batch replayed after a restart replaces its own partition and nothing is counted
twice.

When the changes have grown to the size of the last snapshot, the next batch first writes a new snapshot of all
rows so far. A line in ``<table>/snapshot_log`` makes it count: until that line is written, readers use the snapshot
before it and the changes since, so a compaction that stops halfway loses nothing. Reading the current table thus
costs about as much as its rows, not as all changes ever made.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream of Parquet files under ``path`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless a provider is already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def batch_writer(table_path: str, key: list[str], transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch's changed rows as its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        compact(batch.sparkSession, table_path, key, upto=batch_id - 1)
        rows = transform(batch) if transform else batch
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{table_path}/changes"))

    return write


def run_upsert(updates: DataFrame, table_path: str, checkpoint: str, key: list[str],
               transform: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
               query_name: str | None = None):
    """Start the streaming aggregate ``updates`` into the keyed table; with ``available_now`` the
    query reads what is there, commits and stops."""
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table_path, key, transform)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _parts(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The last finished snapshot, and the changes after it; either can be missing."""
    log, changes = _parquet(spark, f"{table_path}/snapshot_log"), _parquet(spark, f"{table_path}/changes")
    if log is None:
        return None, changes
    last = log.agg(F.max(F.struct("upto", "path")).alias("last")).first()["last"]
    return spark.read.parquet(last["path"]), changes.filter(F.col("batch_id") > last["upto"])


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    cols = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def current(spark: SparkSession, table_path: str, key: list[str]) -> DataFrame:
    """Per key the row written by the highest batch."""
    snapshot, changes = _parts(spark, table_path)
    return _latest(changes if snapshot is None else snapshot.withColumn("batch_id", F.lit(-1)).unionByName(changes), key)


def compact(spark: SparkSession, table_path: str, key: list[str], upto: int, force: bool = False) -> bool:
    """Write a snapshot of all rows up to batch ``upto`` when the changes since the last one outnumber its rows.

    Returns whether a snapshot was written. Older snapshots and changes stay on disk, unread.
    """
    snapshot, changes = _parts(spark, table_path)
    changes = changes and changes.filter(F.col("batch_id") <= upto)
    grown = changes.count() if changes else 0
    if not grown or not (force or grown > (snapshot.count() if snapshot else 0)):
        return False
    rows = changes if snapshot is None else snapshot.withColumn("batch_id", F.lit(-1)).unionByName(changes)
    path = f"{table_path}/snapshots/{uuid.uuid4().hex}"
    _latest(rows, key).write.parquet(path)
    spark.createDataFrame([(upto, path)], "upto bigint, path string").coalesce(1).write.mode("append").parquet(f"{table_path}/snapshot_log")
    return True
