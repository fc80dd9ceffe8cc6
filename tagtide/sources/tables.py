"""Explicit schemas of the workload's tables and a reader for a folder of Parquet tables.

Schemas are declared, never inferred, so plans keep their shape whatever the data holds. Reading
Parquet with a declared schema keeps column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENTS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("survey_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CODED_ANSWERS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("coder_id", T.LongType()),
    T.StructField("coded_at", T.TimestampType()),
])

ROUND_LABELS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("round_id", T.IntegerType()),
    T.StructField("uid", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

ROUND_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("round_id", T.IntegerType()),
    T.StructField("uid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("proba", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
])

QUESTION_TAGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

HEADLINES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("date", T.DateType()),
])

# Tag columns of the wide coded sheet, in sheet order.
CODED_WIDE_TAGS = ["access_control", "malware", "phishing", "data_loss", "policy", "other"]

CODED_WIDE = T.StructType(
    [T.StructField("comment_key", T.LongType()), T.StructField("text", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in CODED_WIDE_TAGS]
)

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "comments": COMMENTS,
    "coded_answers": CODED_ANSWERS,
    "round_labels": ROUND_LABELS,
    "round_scores": ROUND_SCORES,
    "run_log": RUN_LOG,
    "questions": QUESTIONS,
    "question_tags": QUESTION_TAGS,
    "headlines": HEADLINES,
    "coded_wide": CODED_WIDE,
    "word_vectors": WORD_VECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_required(spark: SparkSession, data_dir: str, name: str, required: list[str]) -> DataFrame:
    """``read_table`` for jobs that need some columns: it is an error when the files themselves lack one."""
    present = spark.read.parquet(table_path(data_dir, name)).columns
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{name} lacks the column(s) {', '.join(missing)}")
    return read_table(spark, data_dir, name)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).comments``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
