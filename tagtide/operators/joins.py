"""Key joins of the labelling loop: populations, label attachment, accumulation, train/test marks.

All joins are single-key equi-joins, semi or anti joins. Spark chooses broadcast or sort-merge
from runtime sizes (adaptive execution); nothing is broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.functions.ordinal import position_within
from tagtide.functions.tags import has_tag


class LabelError(ValueError):
    """Raised by strict label attachment when answers are missing or ambiguous."""


def largest_survey(comments: DataFrame) -> DataFrame:
    """One row: the survey with most comment rows (ties by smallest id)."""
    return (comments.groupBy("survey_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc("survey_id")).limit(1).select("survey_id"))


def survey_uids(comments: DataFrame, survey: DataFrame) -> DataFrame:
    """Distinct uids with at least one row in the given one-row survey table."""
    return comments.join(F.broadcast(survey), "survey_id", "left_semi").select("uid").distinct()


def labelled_uids(labels: DataFrame, run_id: int, round_id: int) -> DataFrame:
    return labels.filter((F.col("run_id") == F.lit(run_id)) & (F.col("round_id") == F.lit(round_id))).select("uid")


def untagged_population(comments: DataFrame, labels: DataFrame, run_id: int, round_id: int) -> DataFrame:
    """Uids of the largest survey not labelled in (run_id, round_id - 1), with their current text."""
    uids = survey_uids(comments, largest_survey(comments))
    open_uids = uids.join(labelled_uids(labels, run_id, round_id - 1), "uid", "left_anti")
    current = latest_comments(comments).select("uid", "text")
    return current.join(open_uids, "uid", "left_semi")


def smallest_run(labels: DataFrame) -> int:
    """The smallest run id present (a one-value aggregate)."""
    return labels.agg(F.min("run_id")).first()[0]


def last_round(labels: DataFrame, run_id: int) -> int:
    return labels.filter(F.col("run_id") == F.lit(run_id)).agg(F.max("round_id")).first()[0]


def attach_labels(sample: DataFrame, coded: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the tags of sampled keys by the coders' current answer.

    ``sample`` has ``run_id, uid``. Output ``run_id, uid, tags, missing, n_answers``: tags of the
    latest answer ('' for a null answer, null when the key was never coded). In strict mode a
    missing or twice-coded key is an error.
    """
    answers = latest_answers(coded, count_as="n_answers").select("uid", "tags", "n_answers")
    joined = sample.select("run_id", "uid").join(answers, "uid", "left")
    missing = F.col("n_answers").isNull()
    out = joined.select(
        "run_id", "uid",
        F.when(missing, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("tags"), F.lit(""))).alias("tags"),
        missing.alias("missing"),
        F.coalesce(F.col("n_answers"), F.lit(0)).cast("bigint").alias("n_answers"),
    )
    if strict:
        bad = out.agg(F.sum(F.col("missing").cast("int")).alias("m"),
                      F.sum((F.col("n_answers") > 1).cast("int")).alias("d")).first()
        if (bad["m"] or 0) > 0 or (bad["d"] or 0) > 0:
            raise LabelError(f"{bad['m'] or 0} sampled key(s) have no answer, {bad['d'] or 0} were coded twice")
    return out


def accumulate_labels(labels: DataFrame) -> DataFrame:
    """Cumulative labelled set per round: round r = rows of round r-1 plus keys new in round r.

    Round 1 passes through. Copies of a (run, round, uid) row collapse to one.
    """
    base = labels.select("run_id", "round_id", "uid", "tags").distinct()
    rounds = base.select("run_id", "round_id").distinct()
    carried = (base.withColumn("round_id", (F.col("round_id") + 1).cast("int"))
               .join(rounds, ["run_id", "round_id"], "left_semi"))
    new = base.filter(F.col("round_id") > 1).join(carried.select("run_id", "round_id", "uid"),
                                                  ["run_id", "round_id", "uid"], "left_anti")
    first = base.filter(F.col("round_id") == 1)
    return first.unionByName(carried).unionByName(new)


def split_membership(labels: DataFrame, coded: DataFrame) -> DataFrame:
    """Every coded uid marked 'train' or 'test' for each (run, round) of the labelled sets.

    The (run, round) list is a scalar subquery, exploded per coded uid; labelled keys are then
    found with one equi-join.
    """
    rounds = labels.agg(F.array_sort(F.collect_set(F.struct("run_id", "round_id")))).scalar()
    coded_uids = coded.select("uid").distinct()
    grid = coded_uids.select("uid", F.explode(rounds).alias("_r")).select(
        F.col("_r.run_id").alias("run_id"), F.col("_r.round_id").alias("round_id"), "uid")
    train = labels.select("run_id", "round_id", "uid").distinct().withColumn("_train", F.lit(True))
    return (grid.join(train, ["run_id", "round_id", "uid"], "left")
            .select("run_id", "round_id", "uid",
                    F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias("split")))


def truth_vs_score(scores: DataFrame, coded: DataFrame) -> DataFrame:
    """Scores joined with the current coded answer: y = 1 when the answer carries the score's tag."""
    truth = latest_answers(coded).select("uid", F.col("tags").alias("_truth"))
    return (scores.join(truth, "uid", "inner")
            .select("run_id", "round_id", "uid", "tag", "proba", has_tag(F.col("_truth"), F.col("tag")).alias("y")))


def semi_join_keys(rows: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is in ``keys``; each row kept as often as it occurs, never multiplied."""
    return rows.join(keys.select(key), key, "left_semi")


def head_tail_split(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Mark the first n rows by key as 'head', the rest 'tail' (default n: half the rows, rounded down).

    Positions come from an exact distributed count, so no task holds the whole table.
    """
    numbered = position_within(df.select(key), [], [key], out="_pos")
    limit = F.lit(n) if n is not None else df.agg(F.floor(F.count(F.lit(1)) / F.lit(2))).scalar()
    return numbered.select(F.col(key), F.when(F.col("_pos") < limit, F.lit("head")).otherwise(F.lit("tail")).alias("part"))
