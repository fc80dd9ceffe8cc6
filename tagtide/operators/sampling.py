"""Seeded sampling: random and cluster-stratified samples, train/test splits, class balancing.

Every draw is a hash order ``md5(seed:...:key)`` (see ``tagtide.functions.hashing``), so samples
are reproducible and independent of partitioning. Top-n draws run as ``TakeOrderedAndProject``
(each task keeps its n best rows); per-group quotas use a literal rank bound, which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.hashing import hex_int, seeded_hash
from tagtide.functions.latest import current_texts_of
from tagtide.functions.ordinal import position_within, smallest
from tagtide.functions.tags import parse_tags
from tagtide.session import materialize


class SampleError(ValueError):
    """Raised when a population cannot supply the requested sample."""


def _require_size(sample: DataFrame, n: int, what: str) -> DataFrame:
    """Materialize a bounded sample and fail when it holds fewer than n rows."""
    kept = materialize(sample)
    got = kept.count()
    if got < n:
        raise SampleError(f"{what}: {got} candidate(s) for a sample of {n}")
    return kept


def sample_keys_by_hash(keys: DataFrame, n: int, seed: int, key: str = "uid") -> DataFrame:
    """The n keys with the smallest seeded hash, ties by key; ``h`` is kept."""
    hashed = keys.select(key).distinct().withColumn("h", seeded_hash(seed, F.col(key)))
    return smallest(hashed, n, ["h", key])


def sample_random(population: DataFrame, n: int, seed: int, strict: bool = True, key: str = "uid") -> DataFrame:
    """Exactly n distinct keys by seeded random order, without replacement.

    Fails in strict mode when the population is smaller than n.
    """
    picked = sample_keys_by_hash(population, n, seed, key)
    return _require_size(picked, n, "random sample") if strict else picked


def untagged_candidates(comments: DataFrame) -> DataFrame:
    """Uids whose tags are empty or null in every row."""
    return (comments.groupBy("uid").agg(F.max(F.size(parse_tags("tags"))).alias("_n"))
            .filter(F.col("_n") == 0).select("uid"))


def export_sample(comments: DataFrame, n: int = 100, seed: int = 7) -> DataFrame:
    """n untagged records in exchange form (``Text, UID, Tags=''``) for human coders."""
    picked = sample_random(untagged_candidates(comments), n, seed)
    texts = current_texts_of(comments, picked)
    return (texts.join(picked.select("uid"), "uid", "inner")
            .select(F.col("text").alias("Text"), F.col("uid").alias("UID"), F.lit("").alias("Tags")))


def band_clusters(scores: DataFrame, tag: str, cuts: list[float]) -> DataFrame:
    """Cluster id from one tag's score: 0 below cuts[0], 1 below cuts[1], ... ."""
    p = F.col("proba")
    expr = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(p < F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return scores.filter(F.col("tag") == F.lit(tag)).select("uid", expr.cast("int").alias("cluster")).distinct()


def sample_by_cluster(population: DataFrame, n: int, seed: int, strict: bool = False) -> DataFrame:
    """Stratified sample of ``population`` (``uid, cluster``).

    Quota q = n // clusters present; the q smallest hashes of each cluster (all when fewer), then
    the rest filled from the remaining population by smallest hash. Strict mode fails when a
    cluster holds fewer than q. The cluster sizes (one row per cluster) are the only rows that
    reach the driver.
    """
    pop = population.withColumn("h", seeded_hash(seed, F.col("uid")))
    sizes = pop.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n")).collect()
    if not sizes:
        return pop.select("uid", "cluster").limit(0)
    q = n // len(sizes)
    if strict:
        short = [r["cluster"] for r in sizes if r["_n"] < q]
        if short:
            raise SampleError(f"cluster(s) {short} hold fewer rows than the quota {q}")
    quota = materialize(smallest(pop.select("uid", "cluster", "h"), q, ["h", "uid"], ["cluster"]))
    need = n - quota.count()
    rest = smallest(pop.join(quota.select("uid"), "uid", "left_anti").select("uid", "cluster", "h"), need, ["h", "uid"])
    return quota.unionByName(rest).select("uid", "cluster")


def train_test_split(rows: DataFrame, tags: list[str], seed: int, attempts: int = 50,
                     test_share: float = 0.1, batches: tuple[int, ...] = (1, 10)) -> tuple[DataFrame, DataFrame]:
    """Per tag, a hash split into about ``test_share`` test rows, retried until both sides hold both classes.

    ``rows``: one row per uid with its ``tags`` string. For attempt a the test side is the t keys
    with smallest ``md5(seed:tag:a:uid)``, t = half-even round(test_share * rows). The first
    accepted attempt wins. Returns (split rows ``tag, uid, attempt, split``, per-tag outcome
    ``tag, attempt, n, n_pos``) with attempt null for a skipped tag.

    Attempts are tried in growing batches (attempt 0, then up to ``batches[1]``, then the rest),
    only for tags still without an accepted split, so the usual case expands the rows once.
    Positions inside each (tag, attempt) come from the distributed ordinal, so no task sorts a
    whole group.
    """
    spark = rows.sparkSession
    n_rows = rows.count()
    t = int(round(test_share * n_rows))
    tag_arr = F.array(*[F.lit(x) for x in tags])
    base = (rows.select("uid", parse_tags("tags").alias("_p"))
            .select("uid", F.explode(tag_arr).alias("tag"), "_p")
            .select("tag", "uid", F.array_contains("_p", F.col("tag")).cast("int").alias("y")))
    bounds = sorted({b for b in batches if 0 < b < attempts} | {attempts})
    accepted: dict[str, int] = {}
    parts = []
    lo = 0
    for hi in bounds:
        remaining = [x for x in tags if x not in accepted]
        if not remaining:
            break
        tried = (base.filter(F.col("tag").isin(remaining))
                 .select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi - 1))).alias("attempt"))
                 .withColumn("h", seeded_hash(seed, F.col("tag"), F.col("attempt"), F.col("uid"))))
        numbered = position_within(tried, ["tag", "attempt"], ["h", "uid"], out="_pos")
        numbered = numbered.withColumn("split", F.when(F.col("_pos") < F.lit(t), F.lit("test")).otherwise(F.lit("train")))
        counts = numbered.groupBy("tag", "attempt").agg(
            *[F.sum(((F.col("split") == s) & (F.col("y") == c)).cast("int")).alias(f"{s}{c}")
              for s in ("test", "train") for c in (0, 1)])
        ok = (F.col("test0") > 0) & (F.col("test1") > 0) & (F.col("train0") > 0) & (F.col("train1") > 0)
        found = counts.filter(ok).groupBy("tag").agg(F.min("attempt").alias("attempt")).collect()
        for r in found:
            accepted[r["tag"]] = r["attempt"]
            parts.append(numbered.filter((F.col("tag") == r["tag"]) & (F.col("attempt") == r["attempt"])))
        lo = hi
    empty = spark.createDataFrame([], "tag string, uid bigint, attempt int, split string")
    split = reduce(lambda a, b: a.unionByName(b),
                   [p.select("tag", "uid", F.col("attempt").cast("int"), "split") for p in parts], empty)
    outcome = spark.createDataFrame([(x, accepted.get(x)) for x in tags], "tag string, attempt int")
    per_tag = (base.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_pos"))
               .join(outcome, "tag", "right"))
    return split, per_tag


def split_balance(split: DataFrame, rows: DataFrame, per_tag: DataFrame) -> DataFrame:
    """Class counts of each accepted split side; a skipped tag gives one 'skipped' row over all rows."""
    parsed = rows.select("uid", parse_tags("tags").alias("_p"))
    sides = (split.join(parsed, "uid", "inner")
             .withColumn("y", F.array_contains("_p", F.col("tag")).cast("int"))
             .groupBy("tag", "split").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_pos"),
                                          F.min("attempt").alias("attempt")))
    sides = sides.select("tag", "split", F.col("n").cast("bigint"), F.col("n_pos").cast("bigint"),
                         (F.col("n") - F.col("n_pos")).cast("bigint").alias("n_neg"), F.col("attempt").cast("int"))
    skipped = per_tag.filter(F.col("attempt").isNull()).select(
        "tag", F.lit("skipped").alias("split"), F.col("n").cast("bigint"), F.col("n_pos").cast("bigint"),
        (F.col("n") - F.col("n_pos")).cast("bigint").alias("n_neg"), F.lit(None).cast("int").alias("attempt"))
    return sides.unionByName(skipped)


def class_rows(labels: DataFrame, group: list[str], tags: list[str] | None = None) -> DataFrame:
    """One row per (group, tag, uid): y = 1 when the uid carries the tag.

    Tags are the given list, or else every tag used in the group: a short list, collected per
    group and exploded against its rows.
    """
    parsed = labels.select(*group, "uid", parse_tags("tags").alias("_p")).dropDuplicates([*group, "uid"])
    if tags is not None:
        tagged = parsed.select(*group, "uid", "_p", F.explode(F.array(*[F.lit(t) for t in tags])).alias("tag"))
    else:
        tag_lists = (parsed.select(*group, F.explode("_p").alias("tag")).distinct()
                     .groupBy(*group).agg(F.collect_list("tag").alias("_tags")))
        tagged = (parsed.join(tag_lists, group, "inner")
                  .select(*group, "uid", "_p", F.explode("_tags").alias("tag")))
    return tagged.select(*group, "tag", "uid", F.array_contains("_p", F.col("tag")).cast("int").alias("y"))


def class_weights(labels: DataFrame, group: list[str] = ("run_id", "round_id")) -> DataFrame:
    """Row weight N / (2 N_y) per (group, tag, uid): both classes carry half the total weight."""
    group = list(group)
    rows = class_rows(labels, group)
    sizes = rows.groupBy(*group, "tag").agg(F.count(F.lit(1)).alias("_N"), F.sum("y").alias("_P"))
    return (rows.join(sizes, [*group, "tag"], "inner")
            .select(*group, "tag", "uid", "y",
                    (F.col("_N").cast("double")
                     / (F.lit(2.0) * F.when(F.col("y") == 1, F.col("_P")).otherwise(F.col("_N") - F.col("_P"))))
                    .alias("weight")))


def balanced_draws(labels: DataFrame, m: int, seed: int, tags: list[str] | None = None,
                   group: list[str] = ("run_id", "round_id")) -> DataFrame:
    """m seeded draws with replacement from each non-empty class of each tag.

    Draw j of class c picks the uid at index ``int(md5(seed:tag:c:j)[:8], 16) mod n_c`` in uid
    order. Only the m chosen indexes are joined back, by (group, tag, y, index).
    """
    group = list(group)
    rows = class_rows(labels, group, tags)
    numbered = position_within(rows, [*group, "tag", "y"], ["uid"], out="_idx")
    sizes = rows.groupBy(*group, "tag", "y").agg(F.count(F.lit(1)).alias("_n"))
    draws = (sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("j"))
             .withColumn("_idx", F.pmod(hex_int(seeded_hash(seed, F.col("tag"), F.col("y"), F.col("j"))), F.col("_n"))))
    return (draws.join(numbered, [*group, "tag", "y", "_idx"], "inner")
            .select(*group, "tag", F.col("y").cast("int"), F.col("j").cast("int"), "uid"))
