"""Table-level jobs: each reads the workload's tables from a data folder and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and the defaults of the
labelling loop (cutoff 0.6, seed 7, the smallest run, ...). Jobs that keep outputs write them
under the shared work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_answers, latest_comments
from tagtide.operators import embeddings as emb
from tagtide.operators import agreement, delivery, joins, keywords, logs, metrics, records, sampling, scores, tags, text, themes
from tagtide.operators.models import ModelStore, TrainParams, score_records as score_with_models
from tagtide.operators.models import apply_saved_models as score_new_records
from tagtide.operators.models import tag_evidence as sentences_for_tags
from tagtide.operators.models import train_tag_models as fit_tag_models
from tagtide.plans import corpus
from tagtide.session import fresh_path, materialize
from tagtide.sources.exchange import canonical_form as to_exchange
from tagtide.sources.exchange import write_exchange, write_formats
from tagtide.sources.tables import CODED_WIDE_TAGS, Tables, read_required

CUTOFF = 0.6
SEED = 7
SCORE_TAGS = ["taste", "price", "pet"]
# Fixed centres in (pet, price, taste) score space for cluster assignment.
CENTRES = [[0.1, 0.1, 0.1], [0.5, 0.5, 0.5], [0.9, 0.1, 0.5], [0.1, 0.9, 0.9]]
CENTRE_TAGS = ["pet", "price", "taste"]


def _eval_rows(t: Tables) -> DataFrame:
    return metrics.evaluation_rows(t.round_scores, t.round_labels, t.coded_answers)


# ---------------------------------------------------------------- records


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keyed record table; conflicting keys are written to a quarantine table beside it."""
    recs, quarantine = records.ingest_comments(read_required(spark, data_dir, "comments", ["uid", "text"]))
    out = fresh_path(spark, "ingest_comments")
    recs.write.parquet(f"{out}/records")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


def canonical_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments in exchange form, also written as JSON Lines."""
    df = to_exchange(read_required(spark, data_dir, "comments", ["uid", "text"]))
    return write_formats(df, fresh_path(spark, "canonical_form"), ("json",))


def export_sample_for_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 untagged records drawn with seed 7, written in exchange form for coders."""
    df = sampling.export_sample(Tables(spark, data_dir).comments, n=100, seed=SEED)
    out = fresh_path(spark, "export_sample_for_coding")
    write_exchange(df, out, "json")
    return spark.read.schema(df.schema).json(out)


def coded_sheet_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.indicators_to_records(Tables(spark, data_dir).coded_wide, "comment_key", "text", CODED_WIDE_TAGS)


def answers_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.answers_to_records(Tables(spark, data_dir).comments, 100,
                                      order=["uid", "received_at", "text", "tags", "survey_id"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duplicate_keys(Tables(spark, data_dir).comments)


def records_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return records.records_with_tags(t.questions, t.question_tags)


def head_tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.head_tail_split(Tables(spark, data_dir).questions, "id")


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return joins.semi_join_keys(t.question_tags, t.questions.filter(F.col("score") >= 10))


# ---------------------------------------------------------------- tags


def tag_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_long(Tables(spark, data_dir).comments)


def tag_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_indicators(Tables(spark, data_dir).comments, SCORE_TAGS)


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.distinct_tags(Tables(spark, data_dir).comments)


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_summary(Tables(spark, data_dir).comments)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_tags(Tables(spark, data_dir).round_labels, 3, ["run_id", "round_id"]).select(
        "run_id", "round_id", "tag", F.col("n_pos").cast("bigint"), "rank")


def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.frequent_tags(Tables(spark, data_dir).question_tags)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.value_counts(Tables(spark, data_dir).headlines, "category", 10)


def collect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.collect_tags(Tables(spark, data_dir).question_tags)


def exclude_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.exclude_tags(Tables(spark, data_dir).question_tags, ["general", "c#"])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.distinct_counts(Tables(spark, data_dir).headlines)


# ---------------------------------------------------------------- joins of the loop


def untagged_population(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = t.round_labels
    return joins.untagged_population(t.comments, labels, joins.smallest_run(labels), 2)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sample = t.round_labels.filter(F.col("round_id") == 1).select("run_id", "uid").distinct()
    return joins.attach_labels(sample, t.coded_answers)


def accumulate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.accumulate_labels(Tables(spark, data_dir).round_labels)


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return joins.split_membership(t.round_labels, t.coded_answers)


def truth_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return joins.truth_vs_score(t.round_scores, t.coded_answers)


# ---------------------------------------------------------------- scores and metrics


def score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_labels(Tables(spark, data_dir).round_scores, CUTOFF)


def eval_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.eval_predictions(Tables(spark, data_dir).round_scores, CUTOFF)


def scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.scores_wide(Tables(spark, data_dir).round_scores, SCORE_TAGS, CUTOFF)


def scores_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = scores.scores_wide(Tables(spark, data_dir).round_scores, SCORE_TAGS, CUTOFF)
    return scores.scores_unpivot(wide.select("run_id", "round_id", "uid", *[f"proba_{t}" for t in SCORE_TAGS]))


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last round of the smallest run, each record with its scores; written partitioned by
    run and round, and as exchange JSON."""
    t = Tables(spark, data_dir)
    sc = t.round_scores
    run = sc.agg(F.min("run_id")).first()[0]
    rnd = sc.filter(F.col("run_id") == run).agg(F.max("round_id")).first()[0]
    wide = scores.scores_wide(sc.filter((F.col("run_id") == run) & (F.col("round_id") == rnd)), SCORE_TAGS, CUTOFF)
    df = scores.scored_export(t.comments, wide, SCORE_TAGS)
    return write_formats(df, fresh_path(spark, "scored_export"), ("json",), {"run_id": run, "round_id": rnd})


def predicted_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return scores.predicted_positives(t.round_scores, t.comments, 10, CUTOFF)


def scored_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_positives(Tables(spark, data_dir).round_scores, CUTOFF)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_eval_rows(Tables(spark, data_dir)), CUTOFF)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_f1(_eval_rows(Tables(spark, data_dir)), CUTOFF)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_eval_rows(Tables(spark, data_dir)))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(_eval_rows(Tables(spark, data_dir)))


def pred_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pred_auc(_eval_rows(Tables(spark, data_dir)), CUTOFF)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_eval_rows(Tables(spark, data_dir)), CUTOFF)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cutoff_sweep(_eval_rows(Tables(spark, data_dir)), [0.5, 0.6, 0.8])


def holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.holdout_eval(_eval_rows(Tables(spark, data_dir)))


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per run, round and tag, written as a Parquet table and as CSV with a header."""
    df = metrics.round_metrics(_eval_rows(Tables(spark, data_dir)), CUTOFF)
    return write_formats(df, fresh_path(spark, "round_metrics"), ("csv",))


def metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    m = metrics.round_metrics(_eval_rows(t), CUTOFF)
    return metrics.metrics_trend(m, t.round_labels, t.coded_answers)


# ---------------------------------------------------------------- clusters


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = scores.score_points(Tables(spark, data_dir).round_scores, CENTRE_TAGS)
    return scores.assign_clusters(pts, CENTRES)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    assigned = scores.assign_clusters(scores.score_points(t.round_scores, CENTRE_TAGS), CENTRES)
    return scores.cluster_sizes(assigned, t.round_labels)


def cluster_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, round and score cluster: cluster size, unlabelled records and the next round's sample."""
    t = Tables(spark, data_dir)
    assigned = scores.assign_clusters(scores.score_points(t.round_scores, CENTRE_TAGS), CENTRES)
    return scores.cluster_balance(assigned, t.round_labels)


def cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = tags + 1, seed 0) on the score vectors of the smallest run's first round; the
    model is saved and registered."""
    sc = Tables(spark, data_dir).round_scores
    run = sc.agg(F.min("run_id")).first()[0]
    one = sc.filter((F.col("run_id") == run) & (F.col("round_id") == 1))
    tag_list = sorted(r["tag"] for r in one.select("tag").distinct().collect())
    pts = scores.score_points(one, tag_list, key=["uid"])
    centres, assigned = scores.fit_score_clusters(pts, len(tag_list) + 1, seed=0)
    store = ModelStore(spark, fresh_path(spark, "models"))
    path = store.path_for(run, 1, "kmeans")
    scores.save_centres(spark, centres, path)
    store.register([{"run_id": run, "round_id": 1, "kind": "kmeans", "path": path, "status": "saved"}])
    return assigned


# ---------------------------------------------------------------- sampling


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = t.round_labels
    pop = joins.untagged_population(t.comments, labels, joins.smallest_run(labels), 2)
    picked = sampling.sample_random(pop.select("uid"), 20, SEED)
    return (pop.join(picked.select("uid"), "uid", "inner")
            .select("uid", "text", F.lit("").alias("Tags")))


def sample_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sc = t.round_scores
    run = sc.agg(F.min("run_id")).first()[0]
    prev = sc.filter((F.col("run_id") == run) & (F.col("round_id") == 1))
    clusters = sampling.band_clusters(prev, "taste", [0.2, 0.9])
    scored = prev.select("uid").distinct()
    pop = (scored.join(joins.labelled_uids(t.round_labels, run, 1), "uid", "left_anti")
           .join(clusters, "uid", "inner"))
    return sampling.sample_by_cluster(pop, 20, SEED).withColumn("Tags", F.lit(""))


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    qt = Tables(spark, data_dir).question_tags
    picked = sampling.sample_keys_by_hash(qt, 200, SEED, key="id")
    return qt.join(picked.select("id"), "id", "left_semi")


def _last_round_rows(t: Tables) -> DataFrame:
    labels = t.round_labels
    run = joins.smallest_run(labels)
    rnd = joins.last_round(labels, run)
    return (labels.filter((F.col("run_id") == run) & (F.col("round_id") == rnd))
            .select("uid", "tags").dropDuplicates(["uid"]))


def _top3(rows: DataFrame) -> list[str]:
    ranked = tags.top_tags(rows.withColumn("_g", F.lit(0)), 3, ["_g"]).orderBy("rank").collect()
    return [r["tag"] for r in ranked]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hold-out split per tag; tags with no accepted attempt are written to a skipped table."""
    rows = _last_round_rows(Tables(spark, data_dir))
    split, per_tag = sampling.train_test_split(rows, _top3(rows), SEED)
    per_tag.filter(F.col("attempt").isNull()).write.parquet(fresh_path(spark, "skipped_tags"))
    return split


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _last_round_rows(Tables(spark, data_dir))
    split, per_tag = sampling.train_test_split(rows, _top3(rows), SEED)
    return sampling.split_balance(split, rows, per_tag)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_weights(Tables(spark, data_dir).round_labels)


def balanced_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.balanced_draws(Tables(spark, data_dir).round_labels, 50, SEED, tags=SCORE_TAGS)


# ---------------------------------------------------------------- text


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokens_per_record(Tables(spark, data_dir).comments)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokenize_text(Tables(spark, data_dir).comments)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts(_tokens(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.vocabulary(_tokens(spark, data_dir))


def text_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    tok = _tokens(spark, data_dir)
    return text.text_sequences(tok, text.vocabulary(tok))


def slice_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.slice_tokens(_tokens(spark, data_dir), 2, 6)


def random_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.random_slices(_tokens(spark, data_dir), SEED)


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    tok = _tokens(spark, data_dir)
    return text.padded_batches(text.text_sequences(tok, text.vocabulary(tok)), 100, SEED)


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentences(Tables(spark, data_dir).comments)


def connector_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.connector_units(Tables(spark, data_dir).comments)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_distinct_words(Tables(spark, data_dir).comments)


def vocab_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    words = text.token_rows(text.tokens_per_record(t.comments)).select("word").distinct()
    return emb.vocab_vectors(words, t.word_vectors)


def mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return emb.mean_vectors(text.tokens_per_record(t.comments), t.word_vectors, ["uid"])


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return emb.mean_vectors(emb.sentence_tokens(text.sentences(t.comments)), t.word_vectors, ["uid", "pos"])


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return emb.train_word_vectors(_tokens(spark, data_dir), min_count=5, seed=SEED)


# ---------------------------------------------------------------- logs


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_duration(Tables(spark, data_dir).run_log)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_level_counts(Tables(spark, data_dir).run_log)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return logs.project_summary(t.round_labels, t.round_scores, t.run_log, CUTOFF)


def skipped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags the training step skipped per run and round, with the logged reason."""
    return logs.skipped_tags(Tables(spark, data_dir).run_log)


def round_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and round: labels received, records sampled and scored, tags trained and skipped, seconds."""
    return logs.round_costs(Tables(spark, data_dir).run_log)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record coded by two or more coders: how far their tag sets agree."""
    return agreement.label_agreement(Tables(spark, data_dir).coded_answers)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, round and tag: score distribution and its change since the previous round."""
    return scores.score_drift(Tables(spark, data_dir).round_scores, CUTOFF)


# ---------------------------------------------------------------- delivery


def _last_scores(t: Tables) -> DataFrame:
    """Scores of the last round of the smallest scored run."""
    run = joins.smallest_run(t.round_scores)
    return t.round_scores.filter((F.col("run_id") == run) & (F.col("round_id") == joins.last_round(t.round_scores, run)))


def final_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its coders', own or predicted tags, written in exchange form."""
    t = Tables(spark, data_dir)
    final = delivery.exchange_with_source(delivery.final_tags(t.comments, t.coded_answers, _last_scores(t), CUTOFF))
    return write_formats(final, fresh_path(spark, "final_tags"))


def survey_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each tag per survey and month."""
    t = Tables(spark, data_dir)
    return delivery.survey_tag_report(delivery.final_tags(t.comments, t.coded_answers, _last_scores(t), CUTOFF))


def estimate_tag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each tag is among the comments scored last, corrected by those that coders have checked."""
    t = Tables(spark, data_dir)
    scored = _last_scores(t)
    labels = t.round_labels.join(scored.select("run_id", "round_id").distinct(), ["run_id", "round_id"], "left_semi")
    return delivery.estimate_tag_shares(scored, labels, t.coded_answers, CUTOFF)


def unify_tag_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling for each tag of the coders' answers; the list of spellings is written beside it."""
    answers = materialize(latest_answers(Tables(spark, data_dir).coded_answers).select("uid", "tags"))
    spellings = write_formats(tags.tag_spellings(answers), fresh_path(spark, "tag_spellings"), ("csv",))
    return tags.unify_tag_spelling(answers, spellings)


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that mark each tag of the coders' answers most."""
    t = Tables(spark, data_dir)
    return keywords.tag_keywords(t.comments, t.coded_answers)


def audit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that a model of the other records contradicts; their comments are written out for a second coding."""
    t = Tables(spark, data_dir)
    audited = write_formats(keywords.audit_codes(t.comments, t.coded_answers), out := fresh_path(spark, "audit_codes"), ())
    again = latest_comments(t.comments).select("uid", "text").join(audited.filter("suspect").select("uid"), "uid", "left_semi")
    answers = latest_answers(t.coded_answers).select("uid", "tags")
    write_exchange(to_exchange(again.join(answers, "uid")), f"{out}/second_coding")
    return audited


# ---------------------------------------------------------------- models


def _last_labelled_round(t: Tables) -> tuple[int, int]:
    run = joins.smallest_run(t.round_labels)
    return run, joins.last_round(t.round_labels, run)


def train_tag_models(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Classifiers for the last round of the smallest run, saved with vocabulary and skipped tags in ``models_dir``
    or a new folder."""
    t = Tables(spark, data_dir)
    run, rnd = _last_labelled_round(t)
    store = ModelStore(spark, models_dir or fresh_path(spark, "models"))
    one = t.round_labels.filter((F.col("run_id") == run) & (F.col("round_id") == rnd))
    return fit_tag_models(one, t.comments, store, run, rnd, TrainParams())


def score_records(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Score every current record with the last round's models; they are trained first unless ``models_dir`` has them.

    The scored table is written partitioned by run and round.
    """
    t = Tables(spark, data_dir)
    run, rnd = _last_labelled_round(t)
    if models_dir is None:
        train_tag_models(spark, data_dir, models_dir := fresh_path(spark, "models"))
    recs = latest_comments(t.comments).select("uid", "text")
    scored = score_with_models(recs, ModelStore(spark, models_dir).load_round(run, rnd), CUTOFF)
    return write_formats(scored, fresh_path(spark, "scored"), (), {"run_id": run, "round_id": rnd})


def apply_saved_models(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Score the texts of the coded sheet with models that an earlier call saved in ``models_dir``, without training;
    written as CSV and as JSON."""
    t = Tables(spark, data_dir)
    sheet = read_required(spark, data_dir, "coded_wide", ["comment_key", "text"]).select(F.col("comment_key").alias("uid"), "text")
    scored = score_new_records(sheet, ModelStore(spark, models_dir), *_last_labelled_round(t))
    return write_formats(scored, fresh_path(spark, "apply_saved_models"), ("csv", "json"))


def tag_evidence(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """For each tag that the last round's models give a comment, the sentence that speaks most for it. The models are
    trained first unless ``models_dir`` has them."""
    t = Tables(spark, data_dir)
    if models_dir is None:
        train_tag_models(spark, data_dir, models_dir := fresh_path(spark, "models"))
    models = ModelStore(spark, models_dir).load_round(*_last_labelled_round(t))
    return sentences_for_tags(latest_comments(t.comments).select("uid", "text"), models, CUTOFF)


def benchmark_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag models tried on questions and on news headlines: trained on one half of each corpus, measured on the other."""
    t, folder = Tables(spark, data_dir), fresh_path(spark, "benchmark_corpora")
    corpora = {"questions": records.question_records(t.questions, t.question_tags), "headlines": records.headline_records(t.headlines, 0)}
    found = [corpus.benchmark_corpus(rows, f"{folder}/{name}").select(F.lit(name).alias("corpus"), "*") for name, rows in corpora.items()]
    return found[0].union(found[1])


def draft_code_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten themes of the comments without tags; their words and typical comments are written for the coders."""
    comments, out = Tables(spark, data_dir).comments, fresh_path(spark, "draft_code_frame")
    found, words = themes.draft_code_frame(comments)
    write_exchange(words, f"{out}/words", "csv")
    found = write_formats(found, out, ())
    typical = themes.typical_records(found).join(latest_comments(comments).select("uid", "text"), "uid")
    write_exchange(typical.select("theme", "rank", "uid", "weight", "text"), f"{out}/typical", "csv")
    return found
