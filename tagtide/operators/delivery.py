"""What leaves the labelling loop: the final tags of every record, and reports on them.

Coders' answers come first, then the record's own tags, then what the models give it. Estimates correct the models'
scores with the records that coders have checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.functions.tags import has_tag, join_tags, parse_tags


def final_tags(comments: DataFrame, coded: DataFrame, scores: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row per record: ``uid, text, survey_id, received_at, tags`` (an array) and their ``source``.

    The source is the first that applies: 'coder' (coded, with or without tags), 'record' (it came with tags), 'model'
    (scored; the tags above ``threshold``, by name) or 'none'. ``scores`` are those of one round.
    """
    given = latest_answers(coded).select("uid", parse_tags("tags").alias("coder_tags"))
    predicted = scores.groupBy("uid").agg(F.array_sort(F.collect_set(F.when(F.col("proba") > threshold, F.col("tag")))).alias("model_tags"))
    rows = latest_comments(comments).withColumn("own_tags", parse_tags("tags")).join(given, "uid", "left").join(predicted, "uid", "left")
    cases = (("coder", F.col("coder_tags").isNotNull()), ("record", F.size("own_tags") > 0), ("model", F.col("model_tags").isNotNull()))
    source, tags = F.lit("none"), F.array().cast("array<string>")
    for (name, applies), column in reversed(list(zip(cases, ("coder_tags", "own_tags", "model_tags")))):
        source, tags = F.when(applies, name).otherwise(source), F.when(applies, F.col(column)).otherwise(tags)
    return rows.select("uid", "text", "survey_id", "received_at", tags.alias("tags"), source.alias("source"))


def exchange_with_source(final: DataFrame) -> DataFrame:
    """Final tags in exchange form, with their source."""
    return final.select(F.col("text").alias("Text"), F.col("uid").alias("UID"), join_tags(F.col("tags")).alias("Tags"), "source")


def survey_tag_report(final: DataFrame) -> DataFrame:
    """Per survey, month (UTC) and tag: all records, those with the tag, those of them tagged by models, and the share."""
    key = ["survey_id", "month"]
    rows = final.withColumn("month", F.trunc("received_at", "month"))
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records"))
    tagged = rows.select(*key, "source", F.explode("tags").alias("tag")).groupBy(*key, "tag").agg(
        F.count(F.lit(1)).alias("n_tagged"), F.count_if(F.col("source") == "model").alias("n_model"))
    return tagged.join(sizes, key).select(*key, "tag", "n_records", "n_tagged", "n_model", (F.col("n_tagged") / F.col("n_records")).alias("share"))


def estimate_tag_shares(scores: DataFrame, labels: DataFrame, coded: DataFrame, threshold: float = 0.6) -> DataFrame:
    """How common each tag is among the records scored in one round, with the half width of a 95 % interval.

    Labelled records count as they are. Of the rest, those that coders have answered since tell how far the scores are
    off on average, and that correction applies to all of the rest. Without two such records there is no estimate.
    """
    known = labels.select("uid", F.col("tags").alias("_label"), F.lit(True).alias("labelled")).dropDuplicates(["uid"])
    checked = latest_answers(coded).select("uid", F.col("tags").alias("_answer"), F.lit(True).alias("coded"))
    rows = scores.join(known, "uid", "left").join(checked, "uid", "left")
    rest = F.col("labelled").isNull()
    error = F.when(rest & F.col("coded"), has_tag("_answer", F.col("tag")) - F.col("proba"))
    sums = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count(error).alias("n_checked"), F.avg((F.col("proba") > threshold).cast("double")).alias("model_share"),
        F.count_if(rest).alias("m"), F.sum(F.when(~rest, has_tag("_label", F.col("tag"))).otherwise(0)).alias("given"),
        F.avg(F.when(rest, F.col("proba"))).alias("mean_proba"), F.avg(error).alias("mean_error"), F.var_samp(error).alias("v"))
    enough, n, m = F.col("n_checked") >= 2, F.col("n_checked"), F.col("m")
    return sums.select(
        "tag", "n_scored", "n_checked", "model_share",
        F.when(enough, (F.col("given") + m * (F.col("mean_proba") + F.col("mean_error"))) / F.col("n_scored")).alias("share"),
        F.when(enough, 1.96 * (m / F.col("n_scored")) * F.sqrt((1 - n / m) * F.col("v") / n)).alias("margin"))
