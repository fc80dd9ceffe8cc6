"""Classification metrics of tag scores against the coders' answers, for all runs, rounds and tags at once.

Everything is computed in long form, grouped by (run_id, round_id, tag, split), so one plan covers
every round and tag and no metric needs the population in one task:

* confusion counts, precision/recall/F1, balanced accuracy and class reports are sums;
* exact ROC AUC first reduces rows to distinct scores, then cuts each group into score buckets at
  approximate quantiles, so the running count of negatives is a window over a bucket, never over
  a whole group;
* binned ROC AUC reduces each group to at most ``bins`` rows before any window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers
from tagtide.functions.tags import has_tag

GROUP = ["run_id", "round_id", "tag", "split"]
DEFAULT_CUTOFF = 0.6
CLIP = 1e-7


def _safe_div(num: Column, den: Column, zero: Column | None = None) -> Column:
    """num / den as double, ``zero`` (default 0.0) when den is 0."""
    fallback = F.lit(0.0) if zero is None else zero
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))


def evaluation_rows(scores: DataFrame, labels: DataFrame, coded: DataFrame) -> DataFrame:
    """Scores with truth and split: ``run_id, round_id, uid, tag, proba, y, split``.

    Truth is each uid's latest answer; uids without one are dropped. ``split`` is 'train' for
    uids in the labelled set of the same run and round, else 'test'.
    """
    truth = latest_answers(coded).select("uid", F.col("tags").alias("_truth"))
    train = labels.select("run_id", "round_id", "uid").distinct().withColumn("_train", F.lit(True))
    joined = scores.join(truth, "uid", "inner").join(train, ["run_id", "round_id", "uid"], "left")
    return joined.select(
        "run_id", "round_id", "uid", "tag", "proba",
        has_tag(F.col("_truth"), F.col("tag")).alias("y"),
        F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def score_labels(scores: DataFrame, threshold: float = DEFAULT_CUTOFF) -> DataFrame:
    """0/1 label per score with a strict threshold (proba > threshold)."""
    return scores.select("run_id", "round_id", "uid", "tag",
                         (F.col("proba") > F.lit(threshold)).cast("int").alias("label"))


def eval_predictions(scores: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """0/1 evaluation prediction per score with an inclusive cutoff (proba >= cutoff)."""
    return scores.select("run_id", "round_id", "uid", "tag",
                         (F.col("proba") >= F.lit(cutoff)).cast("int").alias("pred"))


def _confusion_aggs(pred: Column, suffix: str = "") -> list[Column]:
    y = F.col("y") == 1
    return [
        F.sum((y & pred).cast("long")).alias(f"tp{suffix}"),
        F.sum((~y & pred).cast("long")).alias(f"fp{suffix}"),
        F.sum((y & ~pred).cast("long")).alias(f"fn{suffix}"),
        F.sum((~y & ~pred).cast("long")).alias(f"tn{suffix}"),
    ]


def confusion_counts(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF, group: list[str] = GROUP) -> DataFrame:
    """tp, fp, fn, tn per group with pred = proba >= cutoff."""
    return rows.groupBy(*group).agg(*_confusion_aggs(F.col("proba") >= F.lit(cutoff)))


def with_prf(conf: DataFrame) -> DataFrame:
    """Add precision, recall and F1 (0 when a denominator is 0)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return conf.withColumns({
        "precision": _safe_div(tp, tp + fp),
        "recall": _safe_div(tp, tp + fn),
        "f1": _safe_div(2 * tp, 2 * tp + fp + fn),
    })


def pred_auc_expr() -> Column:
    """AUC of 0/1 predictions = (TPR + TNR) / 2; null when a class is absent."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return F.when(((tp + fn) == 0) | ((tn + fp) == 0), F.lit(None).cast("double")).otherwise(
        (tp.cast("double") / (tp + fn) + tn.cast("double") / (tn + fp)) / F.lit(2.0))


def precision_recall_f1(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    return with_prf(confusion_counts(rows, cutoff)).select(*GROUP, "precision", "recall", "f1")


def pred_auc(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    return confusion_counts(rows, cutoff).select(*GROUP, pred_auc_expr().alias("pred_auc"))


def _score_counts(rows: DataFrame, group: list[str], score: Column) -> DataFrame:
    return rows.groupBy(*group, score.alias("_s")).agg(
        F.sum(F.col("y").cast("long")).alias("_pos"), F.sum((1 - F.col("y")).cast("long")).alias("_neg"))


def _auc_from_ordered(counts: DataFrame, group: list[str], bucket: str | None) -> DataFrame:
    """Sum of pos * (negatives below + half the tied negatives) over score-ordered rows."""
    if bucket is None:
        below = Window.partitionBy(*group).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumn("_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    else:
        totals = counts.groupBy(*group, bucket).agg(F.sum("_neg").alias("_bneg"))
        earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.withColumn("_off", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0))).drop("_bneg")
        inside = Window.partitionBy(*group, bucket).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        ranked = (counts.join(offsets, [*group, bucket], "inner")
                  .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))))
    contrib = F.col("_pos").cast("double") * (F.col("_below").cast("double") + F.col("_neg").cast("double") / 2.0)
    out = ranked.groupBy(*group).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                                      F.sum(contrib).alias("_u"))
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.select(*group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def roc_auc(rows: DataFrame, group: list[str] = GROUP, buckets: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact tie-corrected ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Rows are reduced to distinct scores; each group's distinct scores are split into ranges of about equal size, as
    many as the session has shuffle partitions unless ``buckets`` is given, so that even one group spreads over the
    cluster. The ranges only balance the work: the result is exact whatever they are.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _score_counts(rows, group, F.col("proba"))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*group).agg(F.percentile_approx("_s", qs, accuracy).alias("_bounds"))
    bucketed = (counts.join(bounds, group, "inner")
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b <= F.col("_s"))))
                .drop("_bounds"))
    return _auc_from_ordered(bucketed, group, "_bucket")


def roc_auc_binned(rows: DataFrame, group: list[str] = GROUP, bins: int = 100000) -> DataFrame:
    """ROC AUC over ``bins`` equal-width score bins in [0, 1]: scores in one bin count as tied.

    Each group shrinks to at most ``bins`` + 1 rows before the window, whatever its size. The
    error is at most half the share of positive-negative pairs that fall into one bin.
    """
    binned = F.floor(F.col("proba") * F.lit(bins)).cast("long")
    counts = _score_counts(rows, group, binned)
    return _auc_from_ordered(counts, group, None)


def classification_report(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Five rows per group: classes '0' and '1', 'accuracy', 'macro avg' and 'weighted avg'."""
    conf = confusion_counts(rows, cutoff)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1, f1_1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn), _safe_div(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp), _safe_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _safe_div(a * s0 + b * s1, n)

    rows_arr = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return conf.select(*GROUP, F.inline(rows_arr))


def cutoff_sweep(rows: DataFrame, cutoffs: list[float] = (0.5, 0.6, 0.8)) -> DataFrame:
    """Confusion counts and precision/recall/F1 for several cutoffs in one aggregation pass."""
    aggs = []
    for i, c in enumerate(cutoffs):
        aggs.extend(_confusion_aggs(F.col("proba") >= F.lit(c), f"_{i}"))
    wide = rows.groupBy(*GROUP).agg(*aggs)
    per_cutoff = F.array(*[
        F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"),
                 F.col(f"fn_{i}").alias("fn"), F.col(f"tn_{i}").alias("tn"))
        for i, c in enumerate(cutoffs)
    ])
    long = wide.select(*GROUP, F.inline(per_cutoff))
    return with_prf(long)


def holdout_eval(rows: DataFrame) -> DataFrame:
    """Log-loss, accuracy at 0.5 and exact ROC AUC of the test rows per (run, round, tag)."""
    group = ["run_id", "round_id", "tag"]
    test = rows.filter(F.col("split") == "test")
    p = F.least(F.greatest(F.col("proba"), F.lit(CLIP)), F.lit(1.0 - CLIP))
    y = F.col("y").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    hit = ((F.col("proba") >= F.lit(0.5)).cast("int") == F.col("y")).cast("double")
    base = test.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"),
                                    F.avg(hit).alias("accuracy"))
    auc = roc_auc(test, group).select(*group, "auc")
    return base.join(auc, group, "left").select(*group, F.col("n").cast("bigint"), "log_loss", "accuracy", "auc")


METRICS = ["pos_rate", "roc_auc", "precision", "recall", "f1", "pred_auc"]


def split_metrics(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """All metrics per (run, round, tag, split), long form."""
    conf = with_prf(confusion_counts(rows, cutoff))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    conf = conf.select(*GROUP, _safe_div(F.col("tp") + F.col("fn"), n).alias("pos_rate"), "precision", "recall", "f1",
                       pred_auc_expr().alias("pred_auc"))
    auc = roc_auc(rows).select(*GROUP, F.col("auc").alias("roc_auc"))
    return conf.join(auc, GROUP, "left")


def round_metrics(rows: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """One row per (run, round, tag) with train_* and test_* metrics; an empty split gives nulls."""
    long = split_metrics(rows, cutoff)
    group = ["run_id", "round_id", "tag"]
    aggs = [F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}") for s in ("train", "test") for m in METRICS]
    return long.groupBy(*group).agg(*aggs)


def metrics_trend(metrics: DataFrame, labels: DataFrame, coded: DataFrame) -> DataFrame:
    """Test AUC and F1 per (run, round, tag) with their change from the previous round of the run."""
    truth_uids = coded.select("uid").distinct()
    n_train = (labels.select("run_id", "round_id", "uid").distinct().join(truth_uids, "uid", "left_semi")
               .groupBy("run_id", "round_id").agg(F.count(F.lit(1)).alias("n_train")))
    w = Window.partitionBy("run_id", "tag").orderBy("round_id")
    m = metrics.select("run_id", "round_id", "tag", "test_roc_auc", "test_f1")
    out = m.withColumns({
        "d_auc": F.col("test_roc_auc") - F.lag("test_roc_auc").over(w),
        "d_f1": F.col("test_f1") - F.lag("test_f1").over(w),
    })
    return (out.join(n_train, ["run_id", "round_id"], "left")
            .select("run_id", "round_id", "tag", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
                    "test_roc_auc", "test_f1", "d_auc", "d_f1"))


def scored_positives(scores: DataFrame, threshold: float = DEFAULT_CUTOFF) -> DataFrame:
    """Rows, positives (proba > threshold) and their share per (run, round, tag)."""
    agg = scores.groupBy("run_id", "round_id", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("proba") > F.lit(threshold)).cast("long")).alias("n_pos"))
    return agg.select("run_id", "round_id", "tag", F.col("n").cast("bigint"), F.col("n_pos").cast("bigint"),
                      (F.col("n_pos") / F.col("n")).alias("pos_share"))
