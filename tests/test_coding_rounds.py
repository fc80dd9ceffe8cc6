"""Rounds coded by humans, saved models on new records, reports on runs and the comparison of sampling methods.

The coders' files are made up from the answer table.
"""

import pytest
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.operators.models import ModelStore, apply_saved_models, score_records
from tagtide.plans import jobs
from tagtide.session import fresh_path
from tagtide.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_saved_models_score_new_records_without_training(spark, sf001, monkeypatch):
    folder = fresh_path(spark, "models")
    jobs.train_tag_models(spark, sf001, folder)
    monkeypatch.setattr("tagtide.operators.models._fit", lambda *_: pytest.fail("trained again"))
    store = ModelStore(spark, folder)
    t = Tables(spark, sf001)
    comments = latest_comments(t.comments).select("uid", "text").limit(200)
    known = {(r["uid"], r["tag"]): r["proba"] for r in score_records(comments, store.load_round(1, 3)).collect()}
    new = comments.withColumn("uid", -F.col("uid")).union(spark.createDataFrame([(1, "neverseen words"), (2, None), (2, "")], comments.schema))
    got = apply_saved_models(new, store, 1, 3)
    rows = got.collect()
    assert got.columns == ["uid", "tag", "text", "proba", "label"] and len(rows) == 203 * len(store.load_round(1, 3).tags)
    empty = {r["tag"]: r["proba"] for r in rows if r["text"] == ""}
    for r in rows:
        assert r["proba"] == (known[-r["uid"], r["tag"]] if r["uid"] <= 0 else empty[r["tag"]]) and r["label"] == int(r["proba"] > 0.9)
    assert jobs.apply_saved_models(spark, sf001, folder).count() == t.coded_wide.count() * len(store.load_round(1, 3).tags)
    with pytest.raises(FileNotFoundError):
        apply_saved_models(new, store, 1, 9)
    with pytest.raises(ValueError, match="text"):
        apply_saved_models(new.drop("text"), store, 1, 3)
