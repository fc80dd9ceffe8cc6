"""Themes of records that nobody has tagged, as a first draft of a list of tags."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.models import vectorizer_from, words_of
from tagtide.operators.sampling import untagged_candidates
from tagtide.operators.text import tokens_per_record, vocabulary
from tagtide.session import materialize

#: Records that each step of the training reads, on average; all of a smaller table.
STEP_ROWS = 50_000


def find_themes(tokens: DataFrame, k: int = 10, steps: int = 40, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Describe records (``uid, tokens``) as mixtures of k themes, each a weighting of words (latent Dirichlet allocation).

    Returns ``uid, theme, weight`` (the theme with the greatest share, ties the smallest) and ``theme, rank, word, share``
    with the words that mark each theme: common in it and rarer in the others. Equal words in any order give equal rows.
    Records without words are left out.
    """
    tokens = materialize(tokens.filter(F.size("tokens") > 0).select("uid", F.array_sort("tokens").alias("tokens")))
    n, words = tokens.count(), vocabulary(tokens)
    empty = tokens.sparkSession.createDataFrame([], "theme int, rank int, word string, share double")
    if not n:
        return tokens.select("uid", F.lit(0).alias("theme"), F.lit(0.0).alias("weight")), empty
    vectorizer = vectorizer_from(words_of(words))
    counted = vectorizer.transform(tokens)
    vectors = counted.select(vectorizer.getOutputCol()).persist()  # each step reads them, and would count all words anew
    model = LDA(k=k, maxIter=steps, seed=seed, optimizer="online", subsamplingRate=min(1.0, STEP_ROWS / n), learningOffset=10.0,
                featuresCol=vectorizer.getOutputCol()).fit(vectors)
    vectors.unpersist()
    shares = vector_to_array("topicDistribution")
    themes = model.transform(counted).select("uid", shares.alias("s")).select(
        "uid", (F.array_position("s", F.array_max("s")) - 1).cast("int").alias("theme"), F.array_max("s").alias("weight"))
    return themes, _marking_words(model, vectorizer.vocabulary, empty)


def _marking_words(model: LDAModel, words: list[str], empty: DataFrame, n: int = 15) -> DataFrame:
    """The n words of each theme that gain most by it; themes and words are both bounded, so the driver ranks them."""
    weights = model.topicsMatrix().toArray()
    weights = weights / weights.sum(axis=0)
    gain = weights / weights.mean(axis=1, keepdims=True)
    rows = []
    for theme, score in enumerate((weights * gain).T):
        rows += [(theme, rank, words[i], float(weights[i, theme])) for rank, i in enumerate(score.argsort()[::-1][:n].tolist(), 1)]
    return empty.sparkSession.createDataFrame(rows, empty.schema)


def draft_code_frame(comments: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Themes of the records that carry no tag in any row; see ``find_themes``."""
    open_records = tokens_per_record(comments.join(untagged_candidates(comments), "uid", "left_semi"))
    return find_themes(open_records, k)


def typical_records(themes: DataFrame, n: int = 10) -> DataFrame:
    """The n records of each theme that belong to it most, ties by uid."""
    best = Window.partitionBy("theme").orderBy(F.desc("weight"), "uid")
    return themes.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
