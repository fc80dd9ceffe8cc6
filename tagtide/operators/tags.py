"""Tag statistics and tag-shape transforms over record tables.

Tags are kept long, one row per (key, tag); wide 0/1 columns are produced only for an explicit
tag list, so plans never change shape with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.ordinal import position_within
from tagtide.functions.tags import indicators_to_tags, join_tags, parse_tags


def tag_long(records: DataFrame, key: str = "uid", tags: str = "tags") -> DataFrame:
    """One row per distinct (key, tag) over all rows of a key; untagged records give no row."""
    return (records.select(F.col(key), F.explode(parse_tags(tags)).alias("tag"))
            .distinct())


def distinct_tags(records: DataFrame, tags: str = "tags") -> DataFrame:
    """The set of tags used anywhere in the table."""
    return records.select(F.explode(parse_tags(tags)).alias("tag")).distinct()


def tag_indicators(records: DataFrame, tag_list: list[str], key: str = "uid", tags: str = "tags",
                   prefix: str = "Tag_") -> DataFrame:
    """One row per distinct key with a 0/1 column per listed tag (1 when any row of the key has it)."""
    parsed = parse_tags(tags)
    aggs = [F.max(F.array_contains(parsed, F.lit(t)).cast("int")).alias(f"{prefix}{t}") for t in tag_list]
    return records.groupBy(key).agg(*aggs)


def tag_summary(records: DataFrame, key: str = "uid", tags: str = "tags") -> DataFrame:
    """Per tag: distinct keys carrying it, its share of all distinct keys, rank by count then name.

    The total is a single number; ranks come from the exact distributed ordinal over the tag
    counts, so even a free-form tag vocabulary is never sorted in one task.
    """
    counts = tag_long(records, key, tags).groupBy("tag").agg(F.count(F.lit(1)).alias("Pos_Count"))
    total = records.agg(F.countDistinct(key)).scalar()
    ranked = position_within(counts, [], [F.desc("Pos_Count"), F.asc("tag")], out="_pos")
    return ranked.select(
        F.col("tag").alias("Tag_Name"),
        F.col("Pos_Count"),
        (F.col("Pos_Count") / total).alias("Pos_Rate"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def top_tags(labels: DataFrame, k: int, group: list[str], key: str = "uid", tags: str = "tags") -> DataFrame:
    """The k tags with most distinct keys in each group, ties by tag name, with rank 1..k."""
    long = labels.select(*group, F.col(key), F.explode(parse_tags(tags)).alias("tag")).distinct()
    counts = long.groupBy(*group, "tag").agg(F.count(F.lit(1)).alias("n_pos"))
    w = Window.partitionBy(*group).orderBy(F.desc("n_pos"), F.asc("tag"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= F.lit(k)))


def frequent_tags(tag_rows: DataFrame, min_count: int | None = None, key: str = "id", tag: str = "tag",
                  share: float = 0.06) -> DataFrame:
    """Tags whose number of distinct keys is strictly above ``min_count``.

    Default threshold: ``share`` of the distinct keys, rounded down.
    """
    pairs = tag_rows.filter(F.col(tag).isNotNull()).select(key, tag).distinct()
    counts = pairs.groupBy(tag).agg(F.count(F.lit(1)).alias("n"))
    if min_count is not None:
        return counts.filter(F.col("n") > F.lit(min_count)).select(F.col(tag).alias("tag"), "n")
    threshold = tag_rows.agg(F.floor(F.countDistinct(key) * F.lit(share))).scalar()
    return counts.filter(F.col("n") > threshold).select(F.col(tag).alias("tag"), "n")


def collect_tags(tag_rows: DataFrame, key: str = "id", tag: str = "tag") -> DataFrame:
    """One row per key: its distinct non-null tags sorted ascending, joined with ', ', and their number."""
    agg = (tag_rows.filter(F.col(tag).isNotNull())
           .groupBy(key).agg(F.array_sort(F.collect_set(tag)).alias("_tags")))
    return agg.select(F.col(key), join_tags(F.col("_tags")).alias("Tags"), F.size("_tags").cast("int").alias("n_tags"))


def exclude_tags(tag_rows: DataFrame, excluded: list[str], tag: str = "tag") -> DataFrame:
    """Rows whose tag is not exactly a listed value; null tags are kept."""
    return tag_rows.filter(F.col(tag).isNull() | ~F.col(tag).isin(list(excluded)))


def value_counts(df: DataFrame, column: str, n: int) -> DataFrame:
    """The n most frequent values of a column (null is a value), ties by value with null first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_first(column)).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc_nulls_first(column))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def distinct_counts(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column: distinct non-null values, null cells and 1-based position, in one pass."""
    aggs = []
    for c in df.columns:
        distinct = F.approx_count_distinct(c) if approx else F.countDistinct(c)
        aggs.append(distinct.alias(f"d_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"d_{c}").cast("bigint").alias("n_distinct"),
                 F.col(f"n_{c}").cast("bigint").alias("n_null"), F.lit(i + 1).alias("position"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.inline(rows))


def indicators_to_records(sheet: DataFrame, key: str, text: str, tag_columns: list[str]) -> DataFrame:
    """Wide 0/1 coded sheet -> records ``UID, Text, Tags`` with the nonzero column names joined by ', '."""
    return sheet.select(F.col(key).alias("UID"), F.col(text).alias("Text"),
                        indicators_to_tags(tag_columns).alias("Tags"))


def tag_spellings(answers: DataFrame, key: str = "uid", tags: str = "tags") -> DataFrame:
    """``folded, tag, n, chosen`` for every spelling in use: the one that most keys carry stands for all that differ in
    case alone, ties by the smallest."""
    counts = tag_long(answers, key, tags).groupBy("tag").agg(F.count(F.lit(1)).alias("n")).withColumn("folded", F.lower("tag"))
    best = counts.groupBy("folded").agg(F.max("n").alias("n")).join(counts, ["folded", "n"]).groupBy("folded").agg(F.min("tag").alias("chosen"))
    return counts.join(best, "folded").select("folded", "tag", "n", "chosen")


def unify_tag_spelling(answers: DataFrame, spellings: DataFrame, key: str = "uid", tags: str = "tags") -> DataFrame:
    """``key, tags, changed``: every tag in its chosen spelling, repeats dropped, in the order of first occurrence.

    ``answers`` has one row per key; keys without tags keep an empty string.
    """
    used = answers.select(key, F.posexplode(parse_tags(tags)).alias("pos", "tag")).join(spellings.select("tag", "chosen"), "tag")
    again = used.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "chosen"))).alias("_t"), F.max(F.col("tag") != F.col("chosen")).alias("changed"))
    return answers.select(key).join(again, key, "left").select(
        key, F.coalesce(join_tags(F.array_distinct(F.col("_t.chosen"))), F.lit("")).alias("tags"), F.coalesce("changed", F.lit(False)).alias("changed"))
