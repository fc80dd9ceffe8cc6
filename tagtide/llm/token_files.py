"""Tokenized documents as flat binary files that training jobs can memory-map.

A folder holds, for each shard, `<shard>.ids` (token ids, flat little-endian unsigned integers),
`<shard>.offsets` (64-bit start of each document in it, and the end) and `<shard>.docs` (64-bit
document ids). `index.json` lists the shards in document order with the documents and tokens before
each, so that a shard's offsets plus its base are positions in the whole corpus.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.encoder import encoder, small_batches
from tagtide.llm.shared_files import make_folder, mapped_array, open_for_reading, open_for_writing
from tagtide.session import fresh_path
from tagtide.sources.tables import table_path


def id_type(vocab_size: int) -> str:
    """The narrowest unsigned type that holds every id."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` to each, and write them to `folder` by ascending id.

    A null text is an empty one, of the end id alone. Rows that share an id follow each other, by text.
    Rows without an id cannot be addressed in the files and are left out. Other columns are ignored.
    A repeated task writes new files; the index names only those of the tasks that finished.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        dtype, name = id_type(tokens.vocab_size), uuid.uuid4().hex
        ids_file, doc_ids, lengths = None, [], []
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if texts and ids_file is None:
                ids_file = open_for_writing(f"{folder}/{name}.ids")
            for part in small_batches(texts):
                ids, sizes = tokens.encode(texts[part], end_id)
                ids_file.write(ids.astype(dtype).tobytes())
                lengths.append(sizes)
            doc_ids.append(batch.column(0).to_numpy(zero_copy_only=False))
        if ids_file is None:
            return
        ids_file.close()
        keys, offsets = np.concatenate(doc_ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        for kind, values in (("offsets", offsets), ("docs", keys)):
            with open_for_writing(f"{folder}/{name}.{kind}") as f:
                f.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"name": [name], "dtype": [dtype], "first_id": [int(keys[0])],
                                          "n_docs": [len(keys)], "n_tokens": [int(offsets[-1])]})

    shards = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
              .filter("id is not null")
              .repartitionByRange("id")
              .sortWithinPartitions("id", "text")
              .mapInArrow(write, "name string, dtype string, first_id bigint, n_docs bigint, n_tokens bigint")
              .collect())
    index, docs_before, tokens_before = [], 0, 0
    for shard in sorted(shards, key=lambda s: s["first_id"]):
        index.append(shard.asDict() | {"docs_before": docs_before, "tokens_before": tokens_before})
        docs_before += shard["n_docs"]
        tokens_before += shard["n_tokens"]
    with open_for_writing(f"{folder}/index.json") as f:
        f.write(json.dumps(index).encode())


def _read(spark: SparkSession, folder: str, column: str, kind: str, value: Callable[[np.ndarray], object]) -> DataFrame:
    """One row per document with `value` of its ids; every shard is read by a task of its own."""
    with open_for_reading(f"{folder}/index.json") as f:
        index = json.loads(f.read())
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {column} {kind}"
    if not index:
        return spark.createDataFrame([], schema)
    arrow_type = {"bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}[kind]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (json.loads(s) for batch in batches for s in batch.column(0).to_pylist()):
            ids = mapped_array(f"{folder}/{shard['name']}.ids", shard["dtype"])
            offsets = mapped_array(f"{folder}/{shard['name']}.offsets", "<i8")
            keys = mapped_array(f"{folder}/{shard['name']}.docs", "<i8")
            for lo in range(0, len(keys), 1000):
                ends = offsets[lo:lo + 1001]
                values = [value(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[lo:lo + 1000]), pa.array(ends[:-1] + shard["tokens_before"]), pa.array(np.diff(ends)),
                     pa.array(values, arrow_type)], names=["doc_id", "start", "n_tokens", column])

    shards = spark.createDataFrame([(json.dumps(s),) for s in index], "shard string")
    return shards.repartition(len(index)).mapInArrow(read, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder: doc_id, start (tokens before it in the corpus), n_tokens and its ids."""
    return _read(spark, folder, "ids", "array<bigint>", lambda ids: ids.astype(np.int64))


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As `read_token_files`, with the CRC-32 of the ids as little-endian 32-bit integers in place of the ids."""
    return _read(spark, folder, "ids_crc32", "bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def tokenize_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of `documents` and return what they hold, one row per document."""
    folder = fresh_path(spark, "token_files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder, path)
    return read_checksums(spark, folder)
