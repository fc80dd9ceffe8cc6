"""Streaming jobs of the labelling loop: records, answers, tag counts and scores kept current as rows arrive.

Each job is a streaming aggregate whose state holds one entry per key, written with
``tagtide.streaming.upsert``. Late and repeated rows are merged by the same order rules as the
batch jobs (latest timestamp, then greatest text or tags, null lowest), so after the whole input
has been read each table equals its batch counterpart, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import normalize_tags, parse_tags
from tagtide.operators.models import TagModels
from tagtide.operators.models import score_records as score_batch
from tagtide.sources.tables import CODED_ANSWERS, COMMENTS
from tagtide.streaming import upsert


def comments_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None,
                    available_now: bool = True):
    """Upsert arriving comments by uid: latest received_at wins (ties: greatest text, then tags)."""
    upsert.use_rocksdb_state(spark)
    rows = upsert.read_stream(spark, source, COMMENTS, glob)
    agg = rows.groupBy("uid").agg(F.max(F.struct("received_at", "text", "tags", "survey_id")).alias("_r"),
                                  F.count(F.lit(1)).alias("n_rows"))
    out = agg.select("uid", "_r.text", "_r.tags", "_r.survey_id", "_r.received_at", F.col("n_rows").cast("bigint"))
    return upsert.run_upsert(out, table, checkpoint, ["uid"], available_now=available_now)


def latest_answers(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None,
                   available_now: bool = True):
    """Upsert coders' answers by uid: latest coded_at wins (ties: greatest tags, then coder)."""
    upsert.use_rocksdb_state(spark)
    rows = upsert.read_stream(spark, source, CODED_ANSWERS, glob)
    agg = rows.groupBy("uid").agg(F.max(F.struct("coded_at", "tags", "coder_id")).alias("_r"),
                                  F.count(F.lit(1)).alias("n_answers"))
    out = agg.select("uid", normalize_tags(F.col("_r.tags")).alias("tags"), "_r.coder_id", "_r.coded_at",
                     F.col("n_answers").cast("bigint"))
    return upsert.run_upsert(out, table, checkpoint, ["uid"], available_now=available_now)


def tag_counts(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None,
               available_now: bool = True):
    """Distinct records per tag and in total, kept current.

    Each row yields one ('record', uid) marker and one ('tag', uid, tag) pair per parsed tag;
    streaming de-duplication keeps each pair once, so repeats and late rows add nothing.
    """
    upsert.use_rocksdb_state(spark)
    rows = upsert.read_stream(spark, source, COMMENTS, glob)
    marks = rows.select("uid", F.explode(F.array_union(
        F.array(F.struct(F.lit("record").alias("kind"), F.lit("").alias("tag"))),
        F.transform(parse_tags("tags"), lambda t: F.struct(F.lit("tag").alias("kind"), t.alias("tag"))))).alias("_m"))
    pairs = marks.select("uid", "_m.kind", "_m.tag").dropDuplicates(["uid", "kind", "tag"])
    counts = pairs.groupBy("kind", "tag").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return upsert.run_upsert(counts, table, checkpoint, ["kind", "tag"], available_now=available_now)


def tag_summary_view(spark: SparkSession, table: str) -> DataFrame:
    """``Tag_Name, Pos_Count, Pos_Rate`` from the current tag counts."""
    cur = upsert.current(spark, table, ["kind", "tag"])
    total = cur.filter(F.col("kind") == "record").agg(F.max("n")).scalar()
    return cur.filter(F.col("kind") == "tag").select(
        F.col("tag").alias("Tag_Name"), F.col("n").alias("Pos_Count"), (F.col("n") / total).alias("Pos_Rate"))


def score_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                 models: TagModels, threshold: float = 0.6, glob: str | None = None, available_now: bool = True):
    """Score arriving comments with a round's models; each changed uid is re-scored from its current row."""
    upsert.use_rocksdb_state(spark)
    rows = upsert.read_stream(spark, source, COMMENTS, glob)
    current = rows.groupBy("uid").agg(F.max(F.struct("received_at", "text")).alias("_r"))
    current = current.select("uid", F.col("_r.text").alias("text"))

    def score(batch: DataFrame) -> DataFrame:
        return score_batch(batch, models, threshold)

    return upsert.run_upsert(current, table, checkpoint, ["uid", "tag"], transform=score, available_now=available_now)
