"""One current row per key, chosen by a total order, as a partial (map-side) aggregate.

``max(struct(...))`` compares the struct fields left to right with null lowest, so the latest
version of a key wins and ties are broken by the following fields. It runs as a hash aggregate
with partial aggregation, so a key holding a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str], carry: list[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """Per key the row with the greatest ``order`` tuple (null lowest); ``carry`` columns come along."""
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in (carry or []) if c not in order]
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in fields]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_comments(comments: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per uid: latest received_at, ties by greatest text, then tags, then survey (null lowest)."""
    return latest_by_key(comments, "uid", ["received_at", "text", "tags", "survey_id"], count_as=count_as)


def latest_answers(coded: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per uid of the coders' answers: latest coded_at, ties by greatest tags, then coder (null lowest)."""
    return latest_by_key(coded, "uid", ["coded_at", "tags", "coder_id"], count_as=count_as)


def current_texts_of(comments: DataFrame, keys: DataFrame) -> DataFrame:
    """``uid, text`` of the current comment row of each uid in ``keys``.

    The comments are cut to those uids with a semi join first, so when ``keys`` is a sample or a
    labelled set, only its rows are shuffled for the latest-row aggregate, not the population.
    """
    return latest_comments(comments.join(keys.select("uid"), "uid", "left_semi")).select("uid", "text")
