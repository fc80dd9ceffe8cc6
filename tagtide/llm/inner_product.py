"""Exact search for the largest inner products.

Vectors are taken by descending length, so that a task stops as soon as no length left can matter. They are
rotated onto the singular vectors of a sample, which moves most of their length into the first components:
the inner product over these plus the product of the remaining lengths (Cauchy-Schwarz) bounds the whole,
and only pairs whose bound reaches the query's best scores so far are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.session import materialize
from tagtide.sources.tables import table_path

#: Queries that tasks hold at a time; more are answered in several passes over all vectors.
QUERY_BLOCK = 4096
#: Numbers in the sample that the rotation is fitted to. Any rotation gives the same, exact result.
SAMPLE_VALUES = 500_000
#: Longest vectors that every query is first held against, for a lower bound of its best scores.
FIRST_LOOK = 1024


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class TopK:
    """The k best (score, id) of each query so far: high scores first, ties by smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.rotation, self.head = rotation, max(1, rotation.shape[1] // 4)
        turned = queries @ rotation
        self.first, self.rest = turned[:, :self.head], np.linalg.norm(turned[:, self.head:], axis=1)
        self.lengths = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(ids), -np.inf)  # a score that k vectors are known to reach
        self.found = tuple(np.zeros(0, t) for t in (np.int64, np.float64, np.int64))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Hold vectors against all queries; False when shorter vectors can no longer matter to any."""
        slack = 1e-9 * (1 + self.lengths * np.linalg.norm(vectors, axis=1).max())
        longest = np.linalg.norm(vectors, axis=1).max()
        open_ = np.flatnonzero(self.lengths * longest + slack >= self.least)
        if not len(open_):
            return False
        turned = vectors @ self.rotation
        bound = self.first[open_] @ turned[:, :self.head].T
        bound += np.outer(self.rest[open_], np.linalg.norm(turned[:, self.head:], axis=1))
        query, vector = np.nonzero(bound + slack[open_, None] >= self.least[open_, None])
        query = open_[query]
        other = self.ids[query] != ids[vector]
        query, vector = query[other], vector[other]
        scores = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", self.queries[query[lo:lo + 65536]], vectors[vector[lo:lo + 65536]])
            for lo in range(0, len(query), 65536)])
        query, scores, ids = (np.concatenate(x) for x in zip(self.found, (query, scores, ids[vector])))
        order = np.lexsort((ids, -scores, query))
        query, scores, ids = query[order], scores[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.found = query[kept], scores[kept], ids[kept]
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], scores[last])
        return True


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each row for which `is_query` holds, the k other rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id and score (double); ties go to the smaller id, and all other rows
    are returned when they are fewer than k. Rows without an id, and vectors that are null or hold null or
    non-finite components, take no part. Shorter vectors count as padded with zeros. Scores of whole numbers
    are exact up to 2^53. Queries are answered in blocks, each held against every vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.filter("id is not null and v is not null and forall(v, x -> coalesce(abs(x) < double('infinity'), false))")
    size = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v"))))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    rows = materialize(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    schema = "query_id bigint, vec_id bigint, score double"
    answers = spark.createDataFrame([], schema)
    if n_queries:
        share = min(1.0, SAMPLE_VALUES / size / n)
        sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("v").toArrow()
        sample = _matrix(sample.column(0).combine_chunks(), size)
        rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]  # right singular vectors of the sample
        longest = rows.orderBy(F.desc("length")).limit(FIRST_LOOK).select("id", "v").toArrow().combine_chunks()
        longest = longest.column(0).to_numpy(), _matrix(longest.column(1).combine_chunks(), size)
        blocks = -(-n_queries // query_block)
        queries = rows.filter("is_query").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        for block in range(blocks):
            asked = queries.filter(F.col("block") == block).select("id", "v").toArrow().combine_chunks()
            if not len(asked):
                continue
            best = TopK(asked.column(0).to_numpy(), _matrix(asked.column(1).combine_chunks(), size), rotation, k)
            best.add(*longest)
            best.found = tuple(x[:0] for x in best.found)  # tasks find them again; their scores stay as bounds
            answers = answers.union(rows.select("id", "v").mapInArrow(_searcher(spark.sparkContext.broadcast(best), size), schema))
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        best = TopK(start.ids, start.queries, start.rotation, start.k)
        best.least = start.least.copy()
        going = True
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
            for lo in range(0, len(ids), 1024):
                going = going and best.add(ids[lo:lo + 1024], vectors[lo:lo + 1024])
        query, scores, ids = best.found
        yield pa.RecordBatch.from_arrays([pa.array(best.ids[query]), pa.array(ids), pa.array(scores)],
                                         names=["query_id", "vec_id", "score"])

    return search


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of `embeddings` with the largest inner product with every fiftieth one.

    Components are taken in steps of 1/256, so that scores are whole numbers.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double"))).alias("v"))
    found = top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5, vector_col="v")
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
