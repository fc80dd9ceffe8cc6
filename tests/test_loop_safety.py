"""Clusters that settle, tags of any spelling, missing columns and tables of several files."""

import numpy as np
import pytest
from tagtide.plans import jobs, stream_jobs
from tagtide.session import fresh_path
from tagtide.sources.exchange import read_exchange
from tagtide.sources.tables import read_table


def test_missing_columns_are_errors(spark, sf001):
    folder = fresh_path(spark, "test")
    read_table(spark, sf001, "comments").drop("text").write.parquet(f"{folder}/comments.parquet")
    for job in (jobs.canonical_form, jobs.ingest_comments):
        with pytest.raises(ValueError, match="text"):
            job(spark, folder)
    spark.createDataFrame([(1,)], "UID bigint").write.json(f"{folder}/coded")
    with pytest.raises(ValueError, match="Tags"):
        read_exchange(spark, f"{folder}/coded", required=("UID", "Tags"))


def test_streams_read_tables_of_several_files(spark, sf001):
    folder = fresh_path(spark, "test")
    read_table(spark, sf001, "coded_answers").repartition(3).write.parquet(f"{folder}/coded_answers.parquet")
    one, several = (stream_jobs.latest_answers_stream(spark, d).collect() for d in (sf001, folder))
    assert sorted(one) == sorted(several)
