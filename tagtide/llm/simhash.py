"""Near-duplicate documents by SimHash fingerprints, found with Golay codes.

Two fingerprints link when at most four of their 64 bits differ. The bits form three segments. Four
differences leave two segments with at most one each, or one segment equal and another with at most two.
The binary Golay code has a codeword within three bits of every 23-bit word, so a segment is named by its
nearest codeword, and one that differs in a bit by one of a handful of nearby ones. Fingerprints that share
such names are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.components import connected_components
from tagtide.session import materialize
from tagtide.sources.tables import table_path

SHINGLE = 4
MAX_BITS = 4
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text, as an unsigned integer; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[min(shingle, len(found)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Column with the fingerprint of each whole text as a signed 64-bit integer."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - 11, 0)
    return rest


@cache
def _patterns(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the bits to flip in a word to reach the codewords nearest to it or to any word within `radius`.

    The patterns of remainder s are the rows from the s-th to the (s + 1)-th bound.
    """
    flips = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    leader = np.zeros(2048, np.int64)
    leader[_syndrome(flips)] = flips  # each remainder belongs to one pattern of at most three bits
    near = flips[[int(f).bit_count() <= radius for f in flips]]
    rows = [np.unique(leader[s ^ _syndrome(near)] ^ near) for s in range(2048)]
    return np.concatenate(rows), np.cumsum([0, *map(len, rows)])


def _codewords(words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, index of a codeword near it) for each word; radius 0 gives the nearest one alone."""
    patterns, bounds = _patterns(radius)
    rest = _syndrome(words)
    n = bounds[rest + 1] - bounds[rest]
    row = np.repeat(np.arange(len(words)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, (words[row] ^ patterns[bounds[rest[row]] + within]) >> 11


def _blocks(part: np.ndarray) -> list[np.ndarray]:
    """The three blocks of a segment; two differing bits leave at least one of them equal."""
    return [part & 127, part >> 7 & 127, part >> 14]


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): fingerprints within four bits share a key.

    Either two segments differ by at most one bit each and the third by at most two, or one segment is equal
    and another differs by at most two.
    """
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    nearest, every, out = [_codewords(p, 0)[1] for p in parts], np.arange(len(prints)), []
    for i in range(3):
        j, k = (i + 1) % 3, (i + 2) % 3
        row, code = _codewords(parts[j], 1)
        other_row, other_code = _codewords(parts[i], 1)
        for b, block in enumerate(_blocks(parts[k])):
            kind = i * 3 + b << 40
            out.append((row, kind | nearest[i][row] << 20 | code << 8 | block[row]))
            out.append((other_row, kind | other_code << 20 | nearest[j][other_row] << 8 | block[other_row]))
        for n, other in enumerate((j, k)):
            for b, block in enumerate(_blocks(parts[other])):
                out.append((every, 9 + i * 6 + n * 3 + b << 40 | parts[i] << 8 | block))
    row, key = (np.concatenate(x) for x in zip(*out))
    return row, key


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for lo in range(0, len(prints), 2000):
            some = prints[lo:lo + 2000]
            row, key = bucket_keys(some)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(some[row])], names=["key", "print"])


def shared_buckets(prints: DataFrame) -> DataFrame:
    """(key, print, pivot) of each bucket that several distinct fingerprints share; pivot is the smallest of them."""
    # few bytes become many keys: without a fixed number, adaptive execution would make them in a few tasks
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = prints.select("print").repartition(parts, "print").mapInArrow(_keys, "key bigint, print bigint")
    shared = keys.groupBy("key").agg(F.min("print").alias("pivot"), F.max("print").alias("last")).filter("pivot <> last").drop("last")
    # for the same reason the planner takes the keys for a small table, and would copy all of them to every task
    return keys.join(shared.hint("merge"), "key").distinct()


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Components (id, component) of distinct fingerprints in column `print` that link at `max_bits` bits or fewer.

    `max_bits` is four at most: the keys promise no more. In each bucket of a shared key all members are
    first held against its smallest fingerprint. That joins dense groups, and only members of different
    components are then compared with each other, so that a large group never yields all of its pairs.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"at most {MAX_BITS} bits can be searched for")
    buckets = materialize(shared_buckets(prints))

    def near(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    stars = connected_components(buckets.filter(near("print", "pivot")).select(F.col("print").alias("a"), F.col("pivot").alias("b")))
    stars = materialize(stars)
    placed = (buckets.drop("pivot").join(stars.hint("merge"), buckets["print"] == stars["id"], "left")
              .select("key", "print", F.coalesce("component", "print").alias("component")))
    one = placed.select("key", F.col("print").alias("p"), F.col("component").alias("a"))
    other = placed.select("key", F.col("print").alias("q"), F.col("component").alias("b"))
    across = one.join(other.hint("merge"), "key").filter((F.col("a") < F.col("b")) & near("p", "q")).select("a", "b").distinct()
    return connected_components(stars.select(F.col("id").alias("a"), F.col("component").alias("b")).union(across))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, copy, print, component_id) for every row; copy is a hash that tells texts of one id apart."""
    prints = materialize(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("copy"), fingerprints(text_col, shingle).alias("print")))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = materialize(link_fingerprints(distinct, max_bits))
    # these tables grow with the documents: the driver gets no copy of them to hand to the tasks
    named = distinct.join(linked.hint("merge"), distinct["print"] == linked["id"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    groups = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(groups.hint("merge"), "component").select("print", "component", "component_id").hint("merge"), "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: component_id is the smallest id in its group.

    Texts without words, null ones included, have fingerprint zero and link like any other. Repeated ids
    are kept. A row without an id belongs to its group but cannot name it; the component_id of a group
    without any id is null. Other columns are ignored.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; all columns stay.

    Rows that share an id but not their text are documents of their own. Rows without an id stay, since nothing
    tells which document they repeat.
    """
    rows = _grouped(docs.filter(F.col(id_col).isNotNull()), shingle, max_bits, id_col, text_col)
    first = materialize(rows.groupBy("component", "doc_id", "copy").agg(F.count(F.lit(1)).alias("n"))
                        .groupBy("component").agg(F.min(F.struct("doc_id", "copy", "n")).alias("first")).select("first.*"))

    def rows_of(named: DataFrame) -> DataFrame:
        return docs.join(named, (docs[id_col] == named["doc_id"]) & (F.xxhash64(docs[text_col]) == named["copy"]), "left_semi")

    repeated = rows_of(first.filter("n > 1")).dropDuplicates([id_col, text_col])  # only they need a search for equal rows
    return rows_of(first.filter("n = 1")).union(repeated).union(docs.filter(F.col(id_col).isNull()))


def near_duplicates_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
