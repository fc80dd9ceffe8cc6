"""Streams that go on from an earlier call, and their tables: snapshots, changes and stopped compactions."""

import pytest
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.functions.tags import normalize_tags
from tagtide.operators import tags
from tagtide.operators.models import ModelStore, score_records
from tagtide.plans import stream_jobs
from tagtide.session import fresh_path
from tagtide.sources.tables import Tables
from tagtide.streaming import upsert

COMMENT_COLUMNS = ["uid", "text", "tags", "survey_id", "received_at", "n_rows"]


def _scored(t, state):
    models = ModelStore(t.spark, f"{state}/table/models").load_round(1, 3)
    return score_records(latest_comments(t.comments).select("uid", "text"), models)


EXPECTED = {
    "comments_stream_ingest": lambda t, state: latest_comments(t.comments, count_as="n_rows").select(COMMENT_COLUMNS),
    "latest_answers_stream": lambda t, state: latest_answers(t.coded_answers, count_as="n_answers").select(
        "uid", normalize_tags("tags"), "coder_id", "coded_at", "n_answers"),
    "tag_summary_stream": lambda t, state: tags.tag_summary(t.comments).drop("rank"),
    "score_stream": _scored,
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_a_second_call_goes_on_after_the_first(spark, odd, name):
    given, folder, state = Tables(spark, odd), fresh_path(spark, "data"), fresh_path(spark, "state")
    given.round_labels.write.parquet(f"{folder}/round_labels.parquet")
    job = getattr(stream_jobs, name)
    for part in range(3):  # the same rows arrive in three calls, some of them twice
        for table in ("comments", "coded_answers"):
            rows = getattr(given, table).filter(F.pmod(F.xxhash64("uid"), F.lit(4)).isin(part, 3))
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        got = _rows(job(spark, folder, state))
        assert got == _rows(EXPECTED[name](Tables(spark, folder), state))
    changes = spark.read.parquet(f"{state}/table/changes")
    assert {r[0] for r in changes.select("batch_id").distinct().collect()} == {0, 1, 2}


def test_reading_costs_as_much_as_the_current_rows_and_a_stopped_compaction_loses_nothing(spark, monkeypatch):
    table = fresh_path(spark, "table")
    write = upsert.batch_writer(table, ["k"])
    expected = {}
    for batch in range(12):
        rows = [(k, batch) for k in range(20) if (k + batch) % 3]
        expected |= dict(rows)
        write(spark.createDataFrame(rows, "k int, v int"), batch)
        write(spark.createDataFrame(rows, "k int, v int"), batch)  # replayed after a restart
        snapshot, changes = upsert._parts(spark, table)
        assert (snapshot.count() if snapshot else 0) + changes.count() <= 3 * 20
        assert dict(upsert.current(spark, table, ["k"]).collect()) == expected

    def stopped(*args, **kwargs):
        raise InterruptedError("stopped before the snapshot counts")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stopped)
        with pytest.raises(InterruptedError):
            upsert.compact(spark, table, ["k"], 11, force=True)
    assert dict(upsert.current(spark, table, ["k"]).collect()) == expected
    assert upsert.compact(spark, table, ["k"], 11, force=True)
    assert dict(upsert.current(spark, table, ["k"]).collect()) == expected
    assert upsert._parts(spark, table)[1].count() == 0
