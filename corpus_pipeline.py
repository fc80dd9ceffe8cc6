"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, as they were written, and all but the last
return the same columns. `run` applies the stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.decontamination import find_benchmark, is_contaminated
from tagtide.llm.language import UNKNOWN, identify_language, train_language_model
from tagtide.llm.packing import pack_table
from tagtide.llm.secrets import mask_secrets
from tagtide.llm.simhash import drop_near_duplicates
from tagtide.session import fresh_path
from tagtide.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of no known language: null texts and texts without a letter.

    When no document names its language, none can be learned, and only the letters decide.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(identify_language(spark, model, "text")["lang"] != UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in the benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    match = "_".join(["match", *docs.columns])  # a name that no column has
    return find_benchmark(docs, benchmark, out=match).filter(~is_contaminated(match)).drop(match)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; n_chars follows the text."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack_table(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written and read again for the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_path(spark, f"pipeline/{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
