"""Removing benchmark passages from a training corpus with suffix arrays.

Each task sorts the word suffixes of its share of the corpus and binary-searches every suffix of the
benchmark in them. A benchmark window is `window` words in a row (a shorter item is one window); the
words of a document that lie in any occurrence of a window are hit. Windows that follow each other on
both sides are one longer verbatim match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.tables import table_path

#: Maps every byte of a UTF-8 text to its lower case when it belongs to a word (0-9, A-Z, a-z and all
#: characters beyond ASCII), and to a blank otherwise.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Benchmark text, in bytes, that tasks search for at a time; larger benchmarks take several passes.
BLOCK_BYTES = 32_000_000
#: Document text, in bytes, whose suffixes are sorted together.
SHARD_BYTES = 8_000_000


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8: digits, letters and every character beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class BenchmarkBlock:
    """Word suffixes of some benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window, self.names = window, [name for name, _ in items]
        self.ids: dict[bytes, int] = {}
        suffixes: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            found = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            for i in range(max(1, len(found) - window + 1) if found else 0):
                suffixes.setdefault(tuple(found[i:i + window]), set()).add(item)
        self.suffixes, self.items = list(suffixes), [sorted(s) for s in suffixes.values()]
        self.sizes = np.array([len(s) for s in self.suffixes], np.int64)
        self.shortest = int(self.sizes.min()) if len(self.sizes) else 0

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """For each text: its number of words, the hit words as a mask, and the items with windows in it."""
        ids, bounds = [], [0]
        get = self.ids.get
        for text in texts:
            found = words(text)
            ids.append(np.fromiter((get(w, 0) for w in found), np.uint32, len(found)))
            bounds.append(bounds[-1] + len(found) + 1)  # one unknown word stands between texts
            ids.append(np.zeros(1, np.uint32))
        corpus = np.concatenate([*ids, np.zeros(self.window, np.uint32)])
        hit, at, item = self._matches(corpus)
        owners = np.searchsorted(bounds, at, side="right") - 1
        named: dict[int, set[int]] = {}
        for doc, suffix in set(zip(owners.tolist(), item.tolist())):
            named.setdefault(doc, set()).update(self.items[suffix])
        for i in range(len(texts)):
            yield (bounds[i + 1] - bounds[i] - 1, hit[bounds[i]:bounds[i + 1] - 1],
                   sorted({self.names[x] for x in named.get(i, ())}))

    def _matches(self, corpus: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mask of hit words, and every occurrence as (place in the corpus, benchmark suffix)."""
        none = np.zeros(0, np.int64)
        if not self.suffixes:
            return np.zeros(len(corpus), bool), none, none
        # a match can only begin where enough words in a row occur in the benchmark at all
        unknown = np.flatnonzero(corpus == 0)
        starts = np.arange(len(corpus) - self.window)
        next_unknown = unknown[np.searchsorted(unknown, starts)]
        starts = starts[next_unknown - starts >= self.shortest]
        # big-endian ids compare as bytes, so a suffix is a string of 4 bytes a word, cut at the longest window
        suffix = np.dtype(f"S{4 * self.window}")
        depth = np.lib.stride_tricks.sliding_window_view(corpus, self.window)[starts]
        keys = depth.astype(">u4").view(suffix).ravel()
        order = np.argsort(keys)
        array, keys = starts[order], keys[order]
        low, high = np.zeros((2, len(self.suffixes), self.window), ">u4")
        high[:] = 0xFFFFFFFF
        for i, s in enumerate(self.suffixes):
            low[i, :len(s)] = high[i, :len(s)] = s
        first = np.searchsorted(keys, low.view(suffix).ravel(), side="left")
        last = np.searchsorted(keys, high.view(suffix).ravel(), side="right")
        found = last - first
        item = np.repeat(np.arange(len(found)), found)
        at = array[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)]
        steps = np.zeros(len(corpus) + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + self.sizes[item], -1)
        return np.cumsum(steps)[:-1] > 0, at, item


def _shards(texts: list[str | None]) -> Iterator[list[str | None]]:
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text or "") > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += len(text or "")
    if shard:
        yield shard


def _spans(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


MATCH_TYPE = "struct<n_words:bigint,matches:array<struct<start:int,end:int>>,items:array<string>>"


def _search(block: Broadcast) -> Callable[[Column], Column]:
    """Function from a text column to a column of MATCH_TYPE that searches for one benchmark block."""
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(MATCH_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([{"n_words": n, "matches": _spans(hit), "items": names}
                         for shard in _shards(texts.to_pylist()) for n, hit, names in block.value.search(shard)], kind)

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", out: str = "benchmark_match",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add struct column `out`: n_words, matches (spans of hit words, end exclusive) and items (their ids).

    All rows and columns of `docs` stay; a column named `out` is replaced. Null and wordless texts have no
    words and no match; benchmark items without an id or words match nothing. The benchmark is read in
    blocks of about `block_bytes`, each searched for in the whole corpus, so that its size is not bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(-(-size // block_bytes)) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = items.filter(F.col("block") == block).select("item", "text").distinct().collect()
        shared = spark.sparkContext.broadcast(BenchmarkBlock([tuple(r) for r in rows], window))
        found.append(_search(shared)(F.col(text_col)))
    if len(found) == 1:
        return docs.withColumn(out, found[0])
    names = [f"{out}_{i}" for i in range(blocks)]
    every = docs.withColumns(dict(zip(names, found)))
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["matches"] for n in names])))
    merged = F.aggregate(spans, F.expr("cast(array() as array<struct<start:int,end:int>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(s))))
    return every.withColumn(out, F.struct(
        F.col(names[0])["n_words"].alias("n_words"), merged.alias("matches"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("items"))).drop(*names)


def hit_words(match: str) -> Column:
    """How many words of a document lie in benchmark windows."""
    return F.aggregate(F.col(match)["matches"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(match: str, least_share: int = 20) -> Column:
    """Whether at least one word in `least_share` of a document is hit."""
    return (hit_words(match) > 0) & (least_share * hit_words(match) >= F.col(match)["n_words"])


def benchmark_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of `documents` stands in `benchmark`, and whether it has to go."""
    found = find_benchmark(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"),
                           spark.read.parquet(table_path(data_dir, "benchmark")), out="match")
    return found.select("doc_id", F.col("match.n_words").alias("n_words"), hit_words("match").alias("n_hit"),
                        F.size("match.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
                        is_contaminated("match").alias("contaminated"))
