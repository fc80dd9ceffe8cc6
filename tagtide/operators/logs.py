"""Run logs: wall time, level counts and the one-row-per-run project summary.

Log lines look like ``2026-03-04 10:15:02,123: INFO:: Round 2: scoring 41 records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
LINE_PATTERN = "^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2},\\d{3}): ([A-Za-z]+)::"


def line_time(line: str = "line"):
    """Timestamp of the first 23 characters, null when they are not a time."""
    return F.try_to_timestamp(F.substring(F.col(line), 1, 23), F.lit(TIME_FORMAT))


def run_duration(log: DataFrame) -> DataFrame:
    """Per run: first and last parsable time, whole seconds between them (-1 when none), lines, errors."""
    parsed = log.select("run_id", line_time().alias("_ts"),
                        F.regexp_extract("line", "^.{23}: (.*?)::", 1).alias("_level"))
    agg = parsed.groupBy("run_id").agg(
        F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum((F.col("_ts").isNotNull() & (F.col("_level") == "ERROR")).cast("long")).cast("bigint").alias("n_errors"))
    micros = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    seconds = F.coalesce(F.floor(micros / F.lit(1000000)), F.lit(-1)).cast("bigint")
    return agg.select("run_id", "first_ts", "last_ts", seconds.alias("seconds"), "n_lines", "n_errors")


def log_level_counts(log: DataFrame) -> DataFrame:
    """Lines per (run, level); lines without the time-and-level prefix count as 'UNPARSED'."""
    level = F.regexp_extract("line", LINE_PATTERN, 2)
    ok = F.col("line").rlike(LINE_PATTERN) & line_time().isNotNull()
    return (log.select("run_id", F.when(ok, level).otherwise(F.lit("UNPARSED")).alias("level"))
            .groupBy("run_id", "level").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def project_summary(labels: DataFrame, scores: DataFrame, log: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """One row per run: rounds, labels in round 1, labelled keys, scored keys, tags, cutoff, seconds."""
    rounds = (labels.select("run_id", "round_id").unionByName(scores.select("run_id", "round_id"))
              .groupBy("run_id").agg(F.countDistinct("round_id").cast("bigint").alias("n_rounds")))
    lab = labels.groupBy("run_id").agg(
        F.sum((F.col("round_id") == 1).cast("long")).alias("_r1"),
        F.countDistinct("uid").cast("bigint").alias("total_labelled"))
    sco = scores.groupBy("run_id").agg(F.countDistinct("uid").cast("bigint").alias("n_scored"),
                                       F.countDistinct("tag").cast("bigint").alias("n_tags"))
    dur = run_duration(log).select("run_id", "seconds")
    out = rounds.join(lab, "run_id", "left").join(sco, "run_id", "left").join(dur, "run_id", "left")
    return out.select(
        "run_id", "n_rounds",
        F.when(F.col("_r1") > 0, F.col("_r1")).cast("bigint").alias("labels_per_round"),
        F.coalesce(F.col("total_labelled"), F.lit(0)).cast("bigint").alias("total_labelled"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce(F.col("n_tags"), F.lit(0)).cast("bigint").alias("n_tags"),
        F.lit(float(cutoff)).alias("cutoff"),
        F.coalesce(F.col("seconds"), F.lit(-1)).cast("bigint").alias("seconds"),
    )


ROUND_EVENT = "^.{23}: [A-Za-z]+:: Round (\\d+): (.*)$"
SKIPPED = "^tag (.+) skipped, (.+)$"


def round_events(log: DataFrame) -> DataFrame:
    """``run_id, line_no, round_id, message`` of parsed lines of the form ``<time>: <LEVEL>:: Round <n>: <message>``.

    A round number too large for an int gives a null round_id rather than failing the job.
    """
    ok = F.col("line").rlike(LINE_PATTERN) & line_time().isNotNull() & F.col("line").rlike(ROUND_EVENT)
    return log.filter(ok).select(
        "run_id", "line_no",
        F.regexp_extract("line", ROUND_EVENT, 1).try_cast("int").alias("round_id"),
        F.regexp_extract("line", ROUND_EVENT, 2).alias("message"))


def skipped_tags(log: DataFrame) -> DataFrame:
    """Tags the training step skipped, one row per (run, round, tag, reason) with how often it was logged."""
    events = round_events(log).filter(F.col("message").rlike(SKIPPED))
    return (events.select("run_id", "round_id",
                          F.regexp_extract("message", SKIPPED, 1).alias("tag"),
                          F.regexp_extract("message", SKIPPED, 2).alias("reason"), "line_no")
            .groupBy("run_id", "round_id", "tag", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.min("line_no").alias("first_line")))


def _last_number(pattern: str) -> Column:
    """The number captured by ``pattern`` on the round's last line (by line number) that matches it."""
    hit = F.col("message").rlike(pattern)
    value = F.regexp_extract("message", pattern, 1).try_cast("bigint")
    return F.max(F.when(hit, F.struct(F.col("line_no"), value.alias("v"))))["v"]


def round_costs(log: DataFrame) -> DataFrame:
    """Per run and round, the work and time its log reports.

    labels_received, sampled and scored are the counts of the round's last line of each kind,
    seconds the last 'finished in' time; tags_trained and tags_skipped count distinct tags; null
    where the round logged no such line.
    """
    events = round_events(log)
    trained = F.regexp_extract("message", "^training tag (.+)$", 1)
    skipped = F.regexp_extract("message", SKIPPED, 1)
    return events.groupBy("run_id", "round_id").agg(
        _last_number("^labels received, (\\d+) rows$").alias("labels_received"),
        _last_number("^sampling finished, (\\d+) records$").alias("sampled"),
        _last_number("^scoring (\\d+) records$").alias("scored"),
        F.count_distinct(F.when(trained != "", trained)).cast("bigint").alias("tags_trained"),
        F.count_distinct(F.when(skipped != "", skipped)).cast("bigint").alias("tags_skipped"),
        _last_number("^finished in (\\d+) seconds$").alias("seconds"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))
