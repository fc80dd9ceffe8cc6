"""Which words go with which tag, and codes that the words of a record contradict.

Both count records per word and per (tag, word): grouped sums that combine inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers
from tagtide.functions.tags import parse_tags
from tagtide.operators.text import tokens_per_record
from tagtide.session import materialize


def coded_words(comments: DataFrame, coded: DataFrame) -> DataFrame:
    """``uid, words, tags`` of the records that have both a comment and an answer: distinct words, parsed tags."""
    answers = latest_answers(coded).select("uid", parse_tags("tags").alias("tags"))
    wanted = comments.join(answers.select("uid"), "uid", "left_semi")
    return tokens_per_record(wanted).select("uid", F.array_distinct("tokens").alias("words")).join(answers, "uid")


def _counts(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records per tag, per word, and per tag and word."""
    words = records.select("tags", F.explode("words").alias("word"))
    return (records.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag")),
            words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")),
            words.select(F.explode("tags").alias("tag"), "word").groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n_both")))


def tag_keywords(comments: DataFrame, coded: DataFrame, k: int = 20) -> DataFrame:
    """The k words that mark each tag most: ``tag, word, rank, n_tag, n_word, n_both, score``.

    The score is the log-likelihood ratio of the two-by-two table of records with and without tag and word, and only
    words more frequent with the tag than overall count.
    """
    records = materialize(coded_words(comments, coded))
    total = F.lit(records.count())
    per_tag, per_word, pairs = _counts(records)
    n_tag, n_word, n_both = (F.col(c) for c in ("n_tag", "n_word", "n_both"))

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    score = 2 * (cell(n_both, n_tag, n_word) + cell(n_tag - n_both, n_tag, total - n_word)
                 + cell(n_word - n_both, total - n_tag, n_word) + cell(total - n_tag - n_word + n_both, total - n_tag, total - n_word))
    marked = pairs.join(per_tag, "tag").join(per_word, "word").filter(n_both * total > n_tag * n_word).withColumn("score", score)
    best = Window.partitionBy("tag").orderBy(F.desc(F.round("score", 6)), "word")
    return marked.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k).select(
        "tag", "word", "rank", "n_tag", "n_word", "n_both", "score")


def _odds(records: DataFrame, words: DataFrame, tag_list: Column, total: int) -> DataFrame:
    """``uid, tag, y, odds``: the log odds of each tag by the words of a record, without the record's own counts."""
    # dealt by record before the tags are listed: each task then sums its own records, not a part of every one
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (records.select("uid", "tags", F.explode_outer("words").alias("word")).join(words, "word", "left")
             .repartition(parts, "uid").select("uid", "tags", "n_word", "n_by_tag", F.explode(tag_list).alias("t")))
    y = F.array_contains("tags", F.col("t.tag")).cast("int")
    cells = cells.select("uid", F.col("t.tag").alias("tag"), y.alias("y"), (F.col("t.n_tag") - y).alias("with"), "n_word",
                         F.coalesce(F.col("n_by_tag")[F.col("t.tag")], F.lit(0)).alias("n_both"))
    others = F.lit(total - 1) - F.col("with")
    inside, outside = F.col("n_both") - F.col("y"), F.col("n_word") - F.col("n_both") - (1 - F.col("y"))
    speaks = F.log((inside + 1) / (F.col("with") + 2)) - F.log((outside + 1) / (others + 2))
    return cells.groupBy("uid", "tag").agg(F.first("y").alias("y"), (F.first(F.log((F.col("with") + 1) / (others + 1)))
                                                                     + F.coalesce(F.sum(speaks), F.lit(0.0))).alias("odds"))


def audit_codes(comments: DataFrame, coded: DataFrame, least: int = 10) -> DataFrame:
    """Codes that a model of the other records contradicts: ``uid, tag, y, proba, suspect``.

    Every tag that at least ``least`` records carry and as many lack is audited. The model is naive Bayes over the
    words of a record; the record's own counts are taken out first, so its probability never depends on its own codes.
    A code is suspect when its probability lies on the far side of the other codes' mean: above that of the records
    with the tag where it is missing, below that of the records without it where it is given.
    """
    records = materialize(coded_words(comments, coded))
    total = records.count()
    per_tag, per_word, pairs = _counts(records)
    audited = per_tag.filter((F.col("n_tag") >= least) & (total - F.col("n_tag") >= least))
    tag_list = audited.agg(F.collect_list(F.struct("tag", "n_tag"))).scalar()

    # per word the records of each audited tag, as one map: the words of a record are then joined once
    tagged = pairs.join(audited.select("tag"), "tag", "left_semi").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "n_both"))).alias("n_by_tag"))
    words = per_word.join(tagged, "word", "left")
    odds = _odds(records, words, tag_list, total)
    scored = materialize(odds.select("uid", "tag", "y", (1 / (1 + F.exp(-F.col("odds")))).alias("proba")))
    means = scored.groupBy("tag").agg(F.avg(F.when(F.col("y") == 1, F.col("proba"))).alias("mean_with"),
                                      F.avg(F.when(F.col("y") == 0, F.col("proba"))).alias("mean_without"))
    suspect = F.when(F.col("y") == 0, F.col("proba") > F.col("mean_with")).otherwise(F.col("proba") < F.col("mean_without"))
    return scored.join(means, "tag").select("uid", "tag", "y", "proba", suspect.alias("suspect"))
