"""Best-fit packing of tokenized documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, never over documents: best-fit decreasing places
all pieces of one length at once, and each placement is a run of ranks. Pieces then find their slot by
their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.llm.encoder import encoder, small_batches
from tagtide.llm.token_files import id_type
from tagtide.session import fresh_path
from tagtide.sources.tables import table_path


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: pieces}.

    Returns runs (length, first_rank, end_rank, first_sequence, per_sequence, offset): the pieces of that
    length with ranks in [first_rank, end_rank) go, `per_sequence` to each, to consecutive sequences
    from first_sequence on, one behind the other from `offset` on.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> [(first sequence, sequences)]
    free: list[int] = []  # the keys of room, ascending
    opened = 0

    def put(left: int, first: int, n: int) -> None:
        if n and left:
            if left not in room:
                room[left] = []
                free.insert(bisect_left(free, left), left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at == len(free):
                n = -(-todo // (capacity // length))
                put(capacity, opened, n)
                opened += n
                continue
            left = free[at]
            first, n = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            each = min(left // length, todo)
            filled = min(n, todo // each)
            runs.append((length, rank, rank + filled * each, first, each, capacity - left))
            put(left - each * length, first, filled)
            put(left, first + filled, n - filled)
            rank, todo = rank + filled * each, todo - filled * each
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every whole text, with `end_id` after it, into sequences of at most `capacity` tokens.

    Only documents longer than a sequence are cut, into pieces of `capacity` tokens and a rest. Returns
    one row per piece: doc_id, piece, start (the document's ids before it), length, ids (flat unsigned
    little-endian integers, two bytes each where the vocabulary allows, else four), ids_crc32 (of the ids
    as 32-bit integers), sequence_id and offset. Null texts are empty ones, of the end id alone; null and
    repeated ids are kept as they are, and other columns are ignored.
    """
    spark = docs.sparkSession
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, "
              "part int, rank_in_part bigint")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        dtype, seen = id_type(tokens.vocab_size), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            all_ids, all_texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in small_batches(all_texts):
                ids, sizes = tokens.encode(all_texts[some], end_id)
                rows, first = [], 0
                for doc_id, size in zip(all_ids[some], sizes.tolist()):
                    for piece, start in enumerate(range(0, size, capacity)):
                        own = ids[first + start:first + min(size, start + capacity)]
                        rows.append((doc_id, piece, start, len(own), own.astype(dtype).tobytes(),
                                     zlib.crc32(own.astype("<u4").tobytes()), part, int(seen[len(own)])))
                        seen[len(own)] += 1
                    first += size
                for lo in range(0, len(rows), 5000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[lo:lo + 5000]), (
                            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()))],
                        names=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "rank_in_part"])

    # written once, so that ranks stay as they are when a task is repeated
    folder = fresh_path(spark, "pieces")
    (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(cut, schema).write.parquet(folder))
    pieces = spark.read.schema(schema).parquet(folder)

    in_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = in_part.withColumn("rank_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_slots(counts, capacity),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, first_offset bigint")

    ranked = (pieces.join(in_part.drop("n"), ["length", "part"])
              .withColumn("rank", F.col("rank_before") + F.col("rank_in_part")))
    # the plan's size is bounded by the sequence length, not by the documents
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("end_rank"))).drop(runs["length"])
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of `documents` lies in training sequences of 2048 tokens."""
    return pack_table(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_dir).drop("ids")


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`pack_documents` with the lower-case vocabulary of the tokenizer folder (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path)
