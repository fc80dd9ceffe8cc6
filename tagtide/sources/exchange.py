"""Readers and writers for the exchange form of records: ``Text, UID, Tags``.

Records travel between the tagging jobs and human coders as JSON (one object per line, or one
JSON array per file), CSV or plain text with one comment per line. Inside the engine they are
Parquet. Every reader declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.ordinal import position_within
from tagtide.functions.tags import strip_ws

EXCHANGE_SCHEMA = T.StructType([
    T.StructField("Text", T.StringType()),
    T.StructField("UID", T.LongType()),
    T.StructField("Tags", T.StringType()),
])


class RecordSchemaError(ValueError):
    """Raised when a record table lacks a required column."""


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise RecordSchemaError(f"record table lacks required column(s): {', '.join(missing)}")


def canonical_form(df: DataFrame, uid: str = "uid", text: str = "text", tags: str = "tags") -> DataFrame:
    """Project records to ``Text, UID, Tags``; a missing tags column becomes '' and null tags ''.

    A missing key or text column is an error.
    """
    require_columns(df, [uid, text])
    tag_col = F.coalesce(F.col(tags), F.lit("")) if tags in df.columns else F.lit("")
    return df.select(F.col(text).cast("string").alias("Text"), F.col(uid).cast("bigint").alias("UID"),
                     tag_col.cast("string").alias("Tags"))


def write_exchange(df: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Write records in exchange form as JSON Lines (null fields kept) or CSV with a header.

    CSV keeps leading and trailing blanks of every field (Spark's writer trims them by default). With ``mode``
    "ignore" files that are there already stay as they are.
    """
    writer = df.write.mode(mode)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        (writer.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown exchange format {fmt!r}")


def write_formats(df: DataFrame, folder: str, formats: tuple[str, ...] = ("json",), partition_by: dict[str, object] | None = None) -> DataFrame:
    """Compute a result once: write it as the Parquet table ``<folder>/table``, then each format from there.

    ``partition_by`` holds constant columns that name the table's partition. Returns the written rows.
    """
    constants = partition_by or {}
    df.withColumns({k: F.lit(v) for k, v in constants.items()}).write.partitionBy(*constants).parquet(f"{folder}/table")
    written = df.sparkSession.read.parquet(f"{folder}/table").select(*df.columns)
    for fmt in formats:
        write_exchange(written, f"{folder}/{fmt}", fmt)
    return written


def read_exchange(spark: SparkSession, path: str, multiline: bool = False,
                  schema: T.StructType = EXCHANGE_SCHEMA, required: tuple[str, ...] = ()) -> DataFrame:
    """Read exchange records from JSON Lines, or from JSON array files with ``multiline=True``.

    A JSON array file is read by one task, so land it as Parquet once before heavy work. It is an error
    when the records lack a field of ``required``; looking for it reads the files once more.
    """
    if required:
        present = spark.read.option("multiLine", multiline).json(path).columns
        if missing := [c for c in required if c not in present]:
            raise ValueError(f"{path} lacks the field(s) {', '.join(missing)}")
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None,
                     encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV sheet with a header, a declared encoding and quoted multi-line fields.

    Quotes inside fields are escaped by doubling them. Only ``columns`` are kept when given.
    """
    df = (spark.read.schema(schema).option("header", True).option("encoding", encoding)
          .option("multiLine", True).option("quote", '"').option("escape", '"').csv(path))
    return df.select(*columns) if columns else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as lines, with the file path, split start and read position of each line.

    Together the three fix each line's place in its file: splits of a file are ordered by their
    start offset, and lines of one split by the order they were read.
    """
    return (spark.read.text(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_block", F.col("_metadata.file_block_start"))
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))


def text_lines_to_records(spark: SparkSession, path: str) -> DataFrame:
    """One record per line of a text file: UID = 0-based line number, Text = the stripped line, Tags ''.

    Line order is (file path, block start, position inside the block); positions are turned into
    global line numbers with an exact distributed count, not a one-task window.
    """
    lines = read_text_lines(spark, path)
    numbered = position_within(lines, [], ["_file", "_block", "_mid"], out="UID")
    return numbered.select(F.col("UID"), strip_ws(F.col("value")).alias("Text"), F.lit("").alias("Tags"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Run log files -> ``file, line_no, line`` (line numbers from 1 within each file, in file order)."""
    lines = read_text_lines(spark, path)
    numbered = position_within(lines, ["_file"], ["_block", "_mid"], out="_pos")
    return numbered.select(F.col("_file").alias("file"), (F.col("_pos") + 1).cast("int").alias("line_no"),
                           F.col("value").alias("line"))
