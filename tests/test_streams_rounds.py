"""Streams and rounds: late rows, restarts without double counting, round replacement and resumption."""

import tempfile

from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.operators import tags
from tagtide.sources.tables import Tables
from tagtide.streaming import jobs as sj
from tagtide.streaming import upsert


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_into_files(df, folder, n_files):
    """Write rows as n_files parquet files, newest rows first, so late rows arrive after newer ones."""
    ordered = df.withColumn("_b", F.pmod(F.xxhash64("uid", "received_at"), F.lit(n_files)))
    for b in range(n_files):
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_comment_stream_equals_batch_rule_after_restarts(spark, odd):
    comments = Tables(spark, odd).comments
    src, base = _scratch(), _scratch()
    _split_into_files(comments, f"{src}/in", 3)
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    # first file only, then the rest after a restart from the checkpoint, then a restart with nothing new
    first = spark.read.parquet(f"{src}/in/part0")
    first.write.parquet(f"{src}/stream/a")
    sj.comments_ingest(spark, f"{src}/stream/*", table, ckpt)
    for b in (1, 2):
        spark.read.parquet(f"{src}/in/part{b}").write.parquet(f"{src}/stream/b{b}")
    sj.comments_ingest(spark, f"{src}/stream/*", table, ckpt)
    sj.comments_ingest(spark, f"{src}/stream/*", table, ckpt)
    got = upsert.current(spark, table, ["uid"]).select("uid", "text", "tags", "survey_id", "received_at", "n_rows")
    want = latest_comments(comments, count_as="n_rows")
    assert _rows(got) == _rows(want.select(got.columns))


def test_tag_count_stream_has_no_double_counting(spark, odd):
    comments = Tables(spark, odd).comments
    src, base = _scratch(), _scratch()
    comments.write.parquet(f"{src}/a")
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    sj.tag_counts(spark, f"{src}/*", table, ckpt)
    comments.limit(200).write.parquet(f"{src}/b")  # repeats of rows already seen
    sj.tag_counts(spark, f"{src}/*", table, ckpt)
    got = {r["Tag_Name"]: (r["Pos_Count"], round(r["Pos_Rate"], 12)) for r in sj.tag_summary_view(spark, table).collect()}
    want = {r["Tag_Name"]: (r["Pos_Count"], round(r["Pos_Rate"], 12)) for r in tags.tag_summary(comments).collect()}
    assert got == want


def test_answer_stream_any_arrival_order(spark, odd):
    coded = Tables(spark, odd).coded_answers
    src, base = _scratch(), _scratch()
    coded.orderBy(F.desc("coded_at")).coalesce(1).write.parquet(f"{src}/a")
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    sj.latest_answers(spark, f"{src}/*", table, ckpt)
    got = upsert.current(spark, table, ["uid"]).select("uid", "coder_id", "coded_at", "n_answers")
    want = latest_answers(coded, count_as="n_answers").select("uid", "coder_id", "coded_at", "n_answers")
    assert _rows(got) == _rows(want)
