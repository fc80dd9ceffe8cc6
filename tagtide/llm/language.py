"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the hashed letter triples and pairs around each of their letters. A softmax over
these frequencies picks the family; linear support vector machines, one for each pair of its languages,
then tell the close relatives apart by majority vote.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources.tables import table_path

#: Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "celtic": "br cy ga gd gv",
    "baltic": "lt lv",
    "finnic": "et fi",
    "indic": "bn gu hi mr ne pa sa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
DIMENSIONS = 1 << 13
#: Labelled rows that the classifiers learn from; more are sampled down to about this number.
MAX_TRAINING_ROWS = 10_000
#: Number of hash values by which rows are sampled.
HASH_VALUES = 1 << 40
#: The sample is small and read many times, so it lies in partitions of this number of rows.
ROWS_PER_PARTITION = 5_000
#: Weight of the squared norm against the mean loss, in the softmax and in the vector machines.
REGULARIZATION = 0.001


def family_of(lang: str) -> str:
    return _FAMILY_OF.get(lang.lower().replace("_", "-").split("-")[0], lang)


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def features(text: str | None) -> np.ndarray:
    """Hashed features of each letter of a text: the triple around it, then the pair it begins."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = np.zeros(len(codes) + 2, np.uint32)
    letters[1:-1] = _letters()[codes]
    at = np.flatnonzero(letters)
    own, after = letters[at] * np.uint32(0x9E3779B1), letters[at + 1] * np.uint32(0x85EBCA77)
    pairs = own ^ after
    triples = (pairs + letters[at - 1]) * np.uint32(0xC2B2AE3D) ^ np.uint32(0x27D4EB2F)
    return np.concatenate([triples, pairs * np.uint32(0x165667B1)]) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)


@F.udf(VectorUDT())
def _frequencies(text: str) -> SparseVector:
    slots, counts = np.unique(features(text), return_counts=True)
    return SparseVector(DIMENSIONS, slots, counts / max(1, counts.sum()))


@F.udf(T.StructType().add("slots", T.ArrayType(T.IntegerType())).add("shares", T.ArrayType(T.DoubleType())))
def _as_arrays(x: SparseVector) -> tuple[list[int], list[float]]:
    return x.indices.tolist(), x.values.tolist()


def separate(rows: pd.DataFrame, passes: int = 50, tolerance: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear support vector machine between rows of side 1 and of side -1.

    Dual coordinate descent on the hinge loss: each step solves for the multiplier of one row. Features
    are scaled to unit deviation while it learns; the weights returned are for the features as given.
    """
    slots, shares, side = list(rows["slots"]), list(rows["shares"]), rows["side"].to_numpy(np.float64)
    n, flat, values = len(rows), np.concatenate(slots), np.concatenate(shares)
    mean = np.bincount(flat, values, DIMENSIONS) / n
    deviation = np.sqrt(np.maximum(np.bincount(flat, values ** 2, DIMENSIONS) / n - mean ** 2, 0))
    scale = np.divide(1, deviation, out=np.zeros(DIMENSIONS), where=deviation > 1e-12)
    shares = [x * scale[at] for at, x in zip(slots, shares)]
    norms = np.array([x @ x + 1 for x in shares])
    most, multipliers, weights, bias = 1 / (REGULARIZATION * n), np.zeros(n), np.zeros(DIMENSIONS), 0.0
    order = np.random.default_rng(0)
    for _ in range(passes):
        worst = 0.0
        for i in order.permutation(n):
            at, x, y = slots[i], shares[i], side[i]
            slope = y * (weights[at] @ x + bias) - 1
            new = min(max(multipliers[i] - slope / norms[i], 0.0), most)
            step = (new - multipliers[i]) * y
            if step:
                worst = max(worst, abs(slope))
                multipliers[i] = new
                weights[at] += step * x
                bias += step
        if worst < tolerance:
            break
    return weights * scale, bias


def _separate_pair(rows: pd.DataFrame) -> pd.DataFrame:
    weights, bias = separate(rows)
    return pd.DataFrame({"pair": rows["pair"].iloc[:1], "weights": [weights], "bias": [bias]})


@dataclass
class LanguageModel:
    """Weights of all classifiers side by side, one column each."""

    families: list[str] = field(default_factory=list)
    languages: dict[str, list[str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((DIMENSIONS, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; `und` and 0 for a text without letters."""
        found = features(text)
        if not len(found) or not self.families:
            return UNKNOWN, 0.0
        scores = np.zeros(len(self.bias))
        for lo in range(0, len(found), 1 << 18):
            scores += self.weights[found[lo:lo + (1 << 18)]].sum(axis=0, dtype=np.float64)
        scores = scores / len(found) + self.bias
        chance = np.exp(scores[:len(self.families)] - scores[:len(self.families)].max())
        best = int(chance.argmax())
        chance = float(chance[best] / chance.sum())
        close = self.languages[self.families[best]]
        votes = {lang: [0, 0.0] for lang in close}
        for one, other in combinations(close, 2):
            margin = float(scores[self.pairs[one, other]])
            winner, loser = (one, other) if margin > 0 else (other, one)
            votes[winner][0] += 1
            votes[winner][1] += abs(margin)
            votes[loser][1] -= abs(margin)
        lang = max(close, key=lambda name: votes[name])
        sure = [abs(float(scores[i])) for pair, i in self.pairs.items() if lang in pair]
        return lang, chance * float(1 / (1 + np.exp(-2 * min(min(sure, default=20.0), 20.0))))


def rows_to_learn(counts: dict[str, int], most: int) -> dict[str, float]:
    """How many rows of each language to learn from: all of the rare ones, and equally many of the others."""
    out, left = {}, float(most)
    for i, (lang, n) in enumerate(sorted(counts.items(), key=lambda c: c[1])):
        out[lang] = min(n, left / (len(counts) - i))
        left -= out[lang]
    return out


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from the whole texts of about `max_rows` labelled rows, chosen by a hash of their text.

    The languages share them evenly, and what a rare one leaves goes to the others.
    A text that repeats is learned from once for each of its languages, so that the bound holds whatever
    repeats. Each vector machine is learned in a task of its own, from the sampled rows of its two languages.
    Rows without a language or without letters teach nothing. With no such rows the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    shares = rows.sparkSession.createDataFrame(
        [(lang, int(n / counts[lang] * HASH_VALUES)) for lang, n in rows_to_learn(counts, max_rows).items()], "lang string, bound bigint")
    sample = (rows.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(HASH_VALUES)) < F.col("bound"))
              .select("text", "lang").dropDuplicates(["text", "lang"]).withColumn("x", _frequencies("text")).drop("text")
              .repartition(-(-max_rows // ROWS_PER_PARTITION)).cache())
    langs = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    languages: dict[str, list[str]] = {}
    for lang in langs:
        languages.setdefault(family_of(lang), []).append(lang)
    model = LanguageModel(sorted(languages), languages)
    if not langs:
        return model

    def labels(names: list[str], values: list[int]) -> Column:
        return F.create_map(*[F.lit(v) for pair in zip(names, values) for v in pair])[F.col("lang")].cast("double")

    columns, bias = [np.zeros(DIMENSIONS)], [0.0]
    if len(model.families) > 1:
        fit = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", maxIter=40, regParam=REGULARIZATION).fit(
            sample.withColumn("y", labels(langs, [model.families.index(family_of(name)) for name in langs])))
        columns, bias = list(fit.coefficientMatrix.toArray()), list(fit.interceptVector.toArray())
    pairs = [pair for close in languages.values() for pair in combinations(close, 2)]
    if pairs:
        sides = sample.sparkSession.createDataFrame(
            [(i, lang, side) for i, pair in enumerate(pairs) for lang, side in zip(pair, (1, -1))], "pair int, lang string, side int")
        rows = (sample.join(F.broadcast(sides), "lang")  # one row for each pair and side of it
                .select("pair", "side", _as_arrays("x").alias("x")).select("pair", "side", "x.*"))
        fits = rows.groupBy("pair").applyInPandas(_separate_pair, "pair int, weights array<double>, bias double").collect()
        for fit in sorted(fits, key=lambda f: f["pair"]):
            model.pairs[pairs[fit["pair"]]] = len(columns)
            columns.append(np.array(fit["weights"]))
            bias.append(fit["bias"])
    sample.unpersist()
    model.weights, model.bias = np.stack(columns, axis=1).astype(np.float32), np.array(bias)
    return model


def identify_language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Struct column (lang, score) for a text column: the language of each whole text."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), shared.value.predict(t.as_py()))) for t in texts], kind)

    return predict(text)


def languages_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify_language(spark, model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
