"""Agreement between coders who tagged the same record, as a data-quality check before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_by_key
from tagtide.functions.tags import join_tags, parse_tags


def label_agreement(answers: DataFrame) -> DataFrame:
    """One row per uid answered by at least two coders.

    Each coder's latest answer counts (latest coded_at, ties by greatest tag string). n_tags is
    the number of distinct tags any of them gave, n_agreed the number every one of them gave,
    jaccard = n_agreed / n_tags (1.0 when nobody gave a tag), disputed = the other tags, sorted
    and joined with ', '. Work is grouped by uid and (uid, tag); no coder's or tag's rows meet
    in one task.
    """
    latest = latest_by_key(answers, ["uid", "coder_id"], ["coded_at", "tags"]).select("uid", "coder_id", "tags")
    coders = latest.groupBy("uid").agg(F.count(F.lit(1)).alias("n_coders")).filter(F.col("n_coders") >= 2)
    given = (latest.select("uid", "coder_id", F.explode(parse_tags("tags")).alias("tag"))
             .groupBy("uid", "tag").agg(F.count(F.lit(1)).alias("n_gave")))
    per_tag = coders.join(given, "uid", "left")
    agreed = F.col("n_gave") == F.col("n_coders")
    summary = per_tag.groupBy("uid", "n_coders").agg(
        F.count("tag").cast("bigint").alias("n_tags"),
        F.sum(F.when(agreed, 1).otherwise(0)).cast("bigint").alias("n_agreed"),
        F.array_sort(F.collect_list(F.when(F.col("tag").isNotNull() & ~agreed, F.col("tag")))).alias("_d"))
    return summary.select(
        "uid", F.col("n_coders").cast("bigint").alias("n_coders"), "n_tags", "n_agreed",
        F.when(F.col("n_tags") == 0, F.lit(1.0)).otherwise(F.col("n_agreed") / F.col("n_tags")).alias("jaccard"),
        join_tags(F.col("_d")).alias("disputed"))
