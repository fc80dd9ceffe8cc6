"""Streaming jobs over a data folder: each reads its table as a file stream, runs until the
available files are processed, and returns the current keyed table.

A job keeps its table and its place in the stream under ``state_dir``. A second call with the same folder reads only
the files that came in the meantime; without one, each call starts from the first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators import joins
from tagtide.operators.models import ModelStore, TagModels, TrainParams
from tagtide.operators.models import train_tag_models as fit_tag_models
from tagtide.session import fresh_path
from tagtide.sources.tables import SCHEMAS, Tables, table_path
from tagtide.streaming import jobs as sj
from tagtide.streaming import upsert


def _state(spark: SparkSession, name: str, state_dir: str | None) -> dict[str, str]:
    base = state_dir or fresh_path(spark, name)
    return {"table": f"{base}/table", "checkpoint": f"{base}/checkpoint"}


def _source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str | None]:
    """Where to stream a table from: its own folder of part files, or the one file in the data folder."""
    path = table_path(data_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    alone = all(f.endswith(f"/{name}.parquet") for f in files)
    return {"source": data_dir, "glob": f"{name}.parquet"} if alone else {"source": path, "glob": None}


def comments_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _state(spark, "comments_stream_ingest", state_dir)
    sj.comments_ingest(spark, **state, **_source(spark, data_dir, "comments"))
    return upsert.current(spark, state["table"], ["uid"]).select("uid", "text", "tags", "survey_id", "received_at", "n_rows")


def latest_answers_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _state(spark, "latest_answers_stream", state_dir)
    sj.latest_answers(spark, **state, **_source(spark, data_dir, "coded_answers"))
    return upsert.current(spark, state["table"], ["uid"]).select("uid", "tags", "coder_id", "coded_at", "n_answers")


def tag_summary_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = _state(spark, "tag_summary_stream", state_dir)
    sj.tag_counts(spark, **state, **_source(spark, data_dir, "comments"))
    return sj.tag_summary_view(spark, state["table"])


def _saved_or_trained(t: Tables, folder: str) -> TagModels:
    """The models saved in the folder for the last round of the smallest run; trained first when there are none."""
    run = joins.smallest_run(t.round_labels)
    rnd, store = joins.last_round(t.round_labels, run), ModelStore(t.spark, folder)
    try:
        return store.load_round(run, rnd)
    except FileNotFoundError:
        one = t.round_labels.filter((F.col("run_id") == run) & (F.col("round_id") == rnd))
        fit_tag_models(one, t.comments, store, run, rnd, TrainParams())
        return store.load_round(run, rnd)


def score_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Models of the last round of the smallest run score the comment stream."""
    state = _state(spark, "score_stream", state_dir)
    models = _saved_or_trained(Tables(spark, data_dir), f"{state['table']}/models")
    sj.score_stream(spark, **state, models=models, **_source(spark, data_dir, "comments"))
    return upsert.current(spark, state["table"], ["uid", "tag"]).select("uid", "tag", "proba", "label")
