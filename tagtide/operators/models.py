"""Text classifiers for tags: fit on a round's labelled set, save, reload and score every record.

A round has one vocabulary and one class-weighted logistic regression for all of its tags. Every tag has a
block of weights of its own, so the tags don't influence each other, but each step of the optimizer is one pass
over the data, however many tags there are. The weights (tags x vocabulary) are held by the driver. Scoring sums the
weights of a record's words.

Every saved artefact is listed in a registry table (run, round, kind, tag, path), so loading never scans
folders. Each call saves to new folders: saved models never change.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.latest import current_texts_of
from tagtide.functions.tags import has_tag
from tagtide.functions.text import split_sentences, tokenize
from tagtide.operators.metrics import roc_auc
from tagtide.operators.sampling import train_test_split
from tagtide.operators.tags import top_tags
from tagtide.operators.text import vocabulary
from tagtide.session import fresh_path, materialize
from tagtide.sources.exchange import require_columns

REGISTRY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("round_id", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_pos", T.LongType()),
    T.StructField("n_neg", T.LongType()),
    T.StructField("holdout_auc", T.DoubleType()),
    T.StructField("saved_at", T.TimestampType()),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("n_pos", T.LongType()),
    T.StructField("n_neg", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("holdout_auc", T.DoubleType()),
])

FEATURES_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("features", VectorUDT()),
])


@dataclass
class TrainParams:
    max_tags: int = 3
    seed: int = 7
    attempts: int = 50
    test_share: float = 0.1
    max_iter: int = 50
    reg_param: float = 0.01
    rows_per_partition: int = 50_000


@dataclass
class TagModels:
    """The models of a round: the regression's weights stand in one block for each tag, in the order of `tags`.

    A block has the weights of `words`, and then the constant of the tag.
    """

    words: list[str]
    tags: list[str]
    regression: LogisticRegressionModel | None


class ModelStore:
    """Model artefacts under one root folder, listed in the registry table ``<root>/registry``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def registry_path(self) -> str:
        return f"{self.root}/registry"

    def path_for(self, run_id: int, round_id: int, kind: str) -> str:
        """A new folder for an artefact of a round."""
        return f"{self.root}/run_id={run_id}/round_id={round_id}/{kind}/{uuid.uuid4().hex}"

    def register(self, rows: list[dict]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        full = [{**{f.name: None for f in REGISTRY_SCHEMA}, **r, "saved_at": now} for r in rows]
        self.spark.createDataFrame(full, REGISTRY_SCHEMA).write.mode("append").parquet(self.registry_path)

    def registry(self) -> DataFrame:
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)

    def latest_path(self, run_id: int, round_id: int, kind: str) -> str | None:
        """Where the round's last artefact of a kind lies, if it has one."""
        found = self.registry().filter((F.col("run_id") == run_id) & (F.col("round_id") == round_id) & (F.col("kind") == kind))
        return found.agg(F.max_by("path", "saved_at")).first()[0]

    def load_round(self, run_id: int, round_id: int) -> TagModels:
        """The round's vocabulary and trained tag models, as they were saved. A round without any is an error."""
        try:
            path = self.latest_path(run_id, round_id, "tag_models")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            path = None
        if path is None:
            raise FileNotFoundError(f"no models registered for run {run_id}, round {round_id}")
        words = words_of(self.spark.read.parquet(f"{path}/vocabulary"))
        tags = [r["tag"] for r in self.spark.read.parquet(f"{path}/tags").orderBy("block").collect()]
        return TagModels(words, tags, LogisticRegressionModel.load(f"{path}/regression") if tags else None)


def labelled_texts(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per labelled uid: ``uid, tags, tokens`` (text from the uid's current comment row).

    Comments are cut to the labelled uids (a semi join) before the latest row per uid is chosen,
    so the per-uid aggregate shuffles the labelled records' rows only, not the whole population.
    """
    rows = labels.select("uid", "tags").dropDuplicates(["uid"])
    texts = current_texts_of(comments, rows)
    return rows.join(texts, "uid", "left").select("uid", "tags", tokenize("text").alias("tokens"))


def words_of(vocab: DataFrame) -> list[str]:
    """The words of a vocabulary in their order: fewer than 100,000, a bound of its construction."""
    return [r["word"] for r in vocab.orderBy("idx").select("word").collect()]


def vectorizer_from(words: list[str]) -> CountVectorizerModel:
    """Word-count vectorizer with one feature for each word; the last feature is the empty word.

    No text has the empty word. It is added to every row, so that each tag has a constant of its own.
    """
    return CountVectorizerModel.from_vocabulary([*words, ""], inputCol="tokens", outputCol="features")


def _with_features(rows: DataFrame, words: list[str], tags: list[str]) -> DataFrame:
    """``tag, y, features`` for each entry of `codes` in rows of ``tokens, codes`` (an array of tag and y).

    The features are the word counts, in the block of the tag. The words of a record are counted once for all of its
    tags. The vectors are put together from plain columns and written down once for all steps that read them, so that
    the driver never lists the features (tags x words) one by one.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "features")
    size = len(words) + 1
    counted = vectorizer_from(words).setInputCol("_words").setOutputCol("_counts").transform(
        rows.select("codes", F.concat("tokens", F.array(F.lit(""))).alias("_words")))
    blocks = F.array(*map(F.lit, tags))
    coded = counted.select(F.unwrap_udt("_counts").alias("c"), F.inline("codes")).withColumn("first", (F.array_position(blocks, F.col("tag")).cast("int") - 1) * size)
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(len(tags) * size).alias("size"),
                      F.transform("c.indices", lambda i: i + F.col("first")).alias("indices"), F.col("c.values").alias("values"))
    coded.select("tag", "y", vector.alias("features")).write.parquet(path)
    return spark.read.schema(FEATURES_SCHEMA).parquet(path)


def _fit(rows: DataFrame, words: list[str], tags: list[str], params: TrainParams) -> LogisticRegressionModel:
    """Fit all tags on rows of ``tokens, codes``; both classes of a tag weigh the same."""
    examples = _with_features(rows, words, tags)
    sizes = {r["tag"]: (r["n"], r["p"]) for r in examples.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p")).collect()}
    weight = F.create_map(*[F.lit(x) for tag, (n, p) in sizes.items() for x in (tag, n / (2.0 * p))])[F.col("tag")]
    weight_0 = F.create_map(*[F.lit(x) for tag, (n, p) in sizes.items() for x in (tag, n / (2.0 * (n - p)))])[F.col("tag")]
    # Each optimizer step is one pass over the training rows; partitions sized to the labelled set keep a small set
    # from paying for dozens of nearly empty tasks per step.
    parts = max(1, math.ceil(sum(n for n, _ in sizes.values()) / params.rows_per_partition))
    regression = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", maxIter=params.max_iter,
                                    regParam=params.reg_param, family="binomial")
    return regression.fit(examples.withColumn("w", F.when(F.col("y") == 1.0, weight).otherwise(weight_0)).coalesce(parts))


def fit_and_save(texts: DataFrame, examples: DataFrame, tags: list[str], path: str, params: TrainParams) -> TagModels:
    """Fit the tags on ``examples`` (``tokens, codes``: an array of tag and y) over the words of ``texts``, and save
    everything under ``path``."""
    spark = texts.sparkSession
    vocabulary(texts.select("uid", "tokens")).write.parquet(f"{path}/vocabulary")
    spark.createDataFrame(list(enumerate(tags)), "block int, tag string").write.parquet(f"{path}/tags")
    words = words_of(spark.read.parquet(f"{path}/vocabulary"))
    if not tags:
        return TagModels(words, tags, None)
    regression = _fit(examples, words, tags, params)
    regression.save(f"{path}/regression")
    return TagModels(words, tags, regression)


def train_tag_models(labels: DataFrame, comments: DataFrame, store: ModelStore, run_id: int, round_id: int,
                     params: TrainParams = TrainParams()) -> DataFrame:
    """Fit, evaluate and save the models of the most frequent tags of a round's labelled set.

    Returns ``tag, n_pos, n_neg, status, holdout_auc`` ('skipped' when no hold-out split with both
    classes on both sides was found).
    """
    spark = labels.sparkSession
    rows = materialize(labelled_texts(labels, comments))
    chosen = (top_tags(rows.withColumn("_g", F.lit(0)), params.max_tags, ["_g"])
              .orderBy("rank").select("tag", "n_pos").collect())
    n_total = rows.count()
    split, accepted = None, {}
    if chosen:
        split, per_tag = train_test_split(rows.select("uid", "tags"), [r["tag"] for r in chosen], params.seed, params.attempts, params.test_share)
        accepted = {r["tag"]: r["attempt"] for r in per_tag.collect()}
    trained = sorted(tag for tag, attempt in accepted.items() if attempt is not None)

    path = store.path_for(run_id, round_id, "tag_models")
    examples, auc = None, {}
    if trained:
        # one row per record and tag: tags that differ only in case, or hold dots, make no good column names
        snapshot = split.select("uid", "tag", "split").join(rows, "uid").select(
            "uid", "tag", "split", "tags", "tokens", has_tag(F.col("tags"), F.col("tag")).cast("double").alias("y"))
        snapshot.write.parquet(f"{path}/training_snapshot")
        examples = spark.read.parquet(f"{path}/training_snapshot").withColumn("codes", F.array(F.struct("tag", "y")))
    models = fit_and_save(rows, examples and examples.filter(F.col("split") == "train"), trained, path, params)
    if trained:
        test = examples.filter(F.col("split") == "test")
        scored = _score(test.select(F.struct("uid", "tag").alias("uid"), F.lit(0).alias("_text"), "tokens"), models)
        test = scored.filter(F.col("uid.tag") == F.col("tag")).select("uid", "proba").join(
            test.select(F.struct("uid", "tag").alias("uid"), "tag", F.col("y").cast("int").alias("y")), "uid").select("tag", "proba", "y")
        auc = {r["tag"]: r["auc"] for r in roc_auc(test, ["tag"]).collect()}

    results = [(r["tag"], int(r["n_pos"]), int(n_total - r["n_pos"]), "trained" if r["tag"] in trained else "skipped",
                auc.get(r["tag"])) for r in chosen]
    summary = spark.createDataFrame(results, RESULT_SCHEMA)
    skipped = summary.filter(F.col("status") == "skipped").select("tag", "n_pos", "n_neg")
    skipped.write.parquet(f"{path}/skipped_tags")
    saved = {"run_id": run_id, "round_id": round_id, "status": "saved"}
    store.register([{**saved, "kind": kind, "path": f"{path}/{kind}"} for kind in ("vocabulary", "skipped_tags", *(["training_snapshot"] if trained else []))]
                   + [{"run_id": run_id, "round_id": round_id, "kind": "tag_model", "tag": tag, "n_pos": n_pos, "n_neg": n_neg, "status": status,
                       "holdout_auc": own, "path": f"{path}/regression" if status == "trained" else None} for tag, n_pos, n_neg, status, own in results]
                   + [{**saved, "kind": "tag_models", "path": path}])
    return summary


def _word_weights(spark: SparkSession, models: TagModels) -> DataFrame:
    """``word, w0, w1, ...``: what each word adds to the log odds of each tag. The empty word holds the constants."""
    weights = models.regression.coefficients.toArray().reshape(len(models.tags), -1)
    words = pa.array([*models.words, ""], pa.string())
    return spark.createDataFrame(pa.table({"word": words, **{f"w{i}": pa.array(own) for i, own in enumerate(weights)}}))


def _score(records: DataFrame, models: TagModels) -> DataFrame:
    """``uid, tag, proba`` for rows of ``uid, _text, tokens``; equal uid and _text mean equal rows.

    Words are looked up where their record lies, once for all tags, and only the sums of a record are shuffled. Equal
    rows are summed together and given back as many times as they came.
    """
    words = records.select("uid", "_text", F.explode(F.concat("tokens", F.array(F.lit("")))).alias("word"))
    sums = words.join(F.broadcast(_word_weights(records.sparkSession, models)), "word").groupBy("uid", "_text").agg(
        F.count_if(F.col("word") == "").cast("int").alias("n"), *[F.sum(f"w{i}").alias(f"w{i}") for i in range(len(models.tags))])
    odds = F.array(*[F.struct(F.lit(tag).alias("tag"), (F.col(f"w{i}") / F.col("n") + models.regression.intercept).alias("odds"))
                     for i, tag in enumerate(models.tags)])
    return sums.select("uid", F.inline(F.flatten(F.array_repeat(odds, F.col("n"))))).select(
        "uid", "tag", (1 / (1 + F.exp(-F.col("odds")))).alias("proba"))


def score_records(records: DataFrame, models: TagModels, threshold: float = 0.6) -> DataFrame:
    """``uid, tag, proba, label`` for every record and trained tag.

    ``records`` has ``uid`` and ``text``; null or blank text scores like an empty text, and words outside the
    models' vocabulary count for nothing.
    """
    if not models.tags:
        return records.sparkSession.createDataFrame([], "uid bigint, tag string, proba double, label int")
    scored = _score(records.select("uid", F.xxhash64("text").alias("_text"), tokenize("text").alias("tokens")), models)
    return scored.withColumn("label", (F.col("proba") > F.lit(threshold)).cast("int"))


def apply_saved_models(records: DataFrame, store: ModelStore, run_id: int, round_id: int, threshold: float = 0.9,
                       key_col: str = "uid", text_col: str = "text") -> DataFrame:
    """Score new records with the models that a round saved: ``uid, tag, text, proba, label`` per record and model.

    Nothing is learned or counted from the records. No row is dropped: null texts score like empty ones. It is an
    error when the records lack their key or text column, or when the round has no trained model.
    """
    require_columns(records, [key_col, text_col])
    models = store.load_round(run_id, round_id)
    if not models.tags:
        raise FileNotFoundError(f"no tag was trained in run {run_id}, round {round_id}")
    scored = score_records(records.select(F.struct(F.col(key_col).alias("uid"), F.col(text_col).alias("text")).alias("uid"), F.col(text_col).alias("text")),
                           models, threshold)
    return scored.select("uid.uid", "tag", "uid.text", "proba", "label")


def tag_evidence(records: DataFrame, models: TagModels, threshold: float = 0.6) -> DataFrame:
    """The sentence that speaks most for each tag a record gets: ``uid, tag, proba, n_sentences, pos, sentence, sentence_proba``.

    Sentences are scored like texts of their own; of equal ones the first counts. Records without sentences give no rows.
    """
    whole = materialize(score_records(records, models, threshold).filter("label = 1").select("uid", "tag", "proba"))
    tagged = records.join(whole.select("uid").distinct(), "uid", "left_semi")
    parts = tagged.select("uid", F.posexplode(split_sentences("text")).alias("pos", "sentence"))
    scored = score_records(parts.select(F.struct("uid", "pos", "sentence").alias("uid"), F.col("sentence").alias("text")), models)
    best = scored.select("uid.*", "tag", F.col("proba").alias("own")).groupBy("uid", "tag").agg(
        F.count(F.lit(1)).cast("int").alias("n_sentences"), F.max(F.struct("own", -F.col("pos"), "pos", "sentence")).alias("best"))
    return whole.join(best, ["uid", "tag"]).select("uid", "tag", "proba", "n_sentences", "best.pos", "best.sentence",
                                                   F.col("best.own").alias("sentence_proba"))
