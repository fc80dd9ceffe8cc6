"""Near-duplicate passages across documents, found with compact windows.

A passage is at least 50 words; two are near-duplicates when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. For each of several hash functions, the Cartesian tree over a text's shingle
hashes has a node for every shingle that is the minimum of some passage, and the node's range holds all
passages that share this minimum. Texts meet on equal minima; those that meet under enough hash functions are
compared. Minima that stand in three or more texts, such as those of frequent lines, may each lead to another
text than the passage around them; there, texts also meet on whole stretches of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.session import fresh_path, materialize
from tagtide.sources.tables import table_path

SHINGLE = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASHES = 5
#: Hash functions under which two texts must have an equal minimum before they are compared.
AGREEING = 2
#: Functions whose minima must stand in three or more texts before the words around them are searched too.
ELSEWHERE = 3
#: Common runs of words that are sure to be met on there: a whole passage, and the half that one edited word leaves.
RUNS = (PASSAGE_WORDS, PASSAGE_WORDS // 2)
#: Of so many stretches that follow each other in a run, at least one is a key. A text that holds a stretch of a whole
#: passage has five words less than the passage in common with it at most, which is still near enough.
CHOICE = 6
#: Number of hash values that sift the texts to compare.
SIEVE = 1 << 20

_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = 0x9E3779B97F4A7C15


@cache
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, equal for upper-case and lower-case ASCII letters."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(n, base, np.uint64)) for base in (_ODD, pow(_ODD, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _bytes_and_edges(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text, and where its words start and end; words are separated by ASCII white space."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANKS[raw]
    return raw, np.flatnonzero(blank[1:] != blank[:-1])


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array([len(_bytes_and_edges(t.as_py())[1]) // 2 for t in texts], pa.int32())


def shingle_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each run of five words; case does not count."""
    raw, edges = _bytes_and_edges(text)
    first, end = edges[::2], edges[1::2]
    if len(first) < SHINGLE:
        return np.zeros(0, np.uint64)
    size = 1 << int(len(raw)).bit_length()
    powers, inverse = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[raw] * powers[:len(raw)], dtype=np.uint64)])
    found = _mixed((sums[end] - sums[first]) * inverse[first])
    out = np.zeros(len(found) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(_ODD) + found[k:k + len(out)]
    return _mixed(out)


def compact_windows(hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian tree whose range is at least `least` long: (place of the minimum, first, last).

    Every stretch of `least` or more places between first and last that holds the minimum's place has it as its
    minimum. Of equal minima that follow each other the leftmost stands for all.
    """
    if len(hashes) < least:
        return (np.zeros(0, np.int64),) * 3
    low, width = hashes, 1
    while width < least:  # minima of ever longer stretches
        step = min(width, least - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    at = np.unique(starts + np.lib.stride_tricks.sliding_window_view(hashes, least)[starts].argmin(axis=1))
    # both neighbours that bound a node's range are its ancestors, so they are among the nodes found
    values, places = hashes[at].tolist(), at.tolist()
    first, last, stack = [0] * len(at), [len(hashes) - 1] * len(at), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            last[stack.pop()] = places[i] - 1
        first[i] = places[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return at, np.array(first), np.array(last)


def _seeded(hashes: np.ndarray, function: int) -> np.ndarray:
    return _mixed(hashes + np.uint64(function * _ODD & (1 << 64) - 1))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text_id, function, first, last) of every compact window; equal keys are equal minima."""
    for batch in batches:
        ids, found, size = [], [], 0
        for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes = shingle_hashes(text.as_py())
            if len(hashes) < PASSAGE_WORDS - SHINGLE + 1:
                continue
            ids.append(text_id)
            found.append(hashes)
            size += len(hashes)
            if size > 50_000:
                yield from _windows_of(ids, found)
                ids, found, size = [], [], 0
        if found:
            yield from _windows_of(ids, found)


def _windows_of(ids: list[int], found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The compact windows of several texts, each long enough for a passage, by their shingle hashes.

    The texts are searched as one, with a zero after each: it is the least value there is, so no window reaches across.
    """
    ends = np.cumsum([len(hashes) + 1 for hashes in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined = np.concatenate([part for hashes in found for part in (hashes, np.zeros(1, np.uint64))])
    for function in range(HASHES):
        own = _seeded(joined, function)
        own[ends] = 0
        at, first, last = compact_windows(own, PASSAGE_WORDS - SHINGLE + 1)
        text = np.searchsorted(ends, at)
        inside = at != ends[text]
        at, first, last, text = at[inside], first[inside], last[inside], text[inside]
        yield pa.RecordBatch.from_arrays([
            pa.array(own[at].view(np.int64)), pa.array(np.array(ids)[text]), pa.array(np.full(len(at), function, np.int8)),
            pa.array((first - starts[text]).astype(np.int32)), pa.array((last - starts[text]).astype(np.int32))],
            names=["key", "text_id", "function", "first", "last"])


def stretch_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of `size` shingles."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << len(hashes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64)])
    return _mixed((sums[size:] - sums[:-size]) * inverse[:len(sums) - size] + np.uint64(size))


def _ranges(windows: pa.Array) -> pa.Array:
    """The ranges of shingles in passages where compact windows of `ELSEWHERE` functions overlap."""
    least, out = PASSAGE_WORDS - SHINGLE + 1, []
    every = {name: windows.flatten().field(name).to_numpy() for name in ("function", "first", "last")}
    ends = np.cumsum(windows.value_lengths().to_numpy()).tolist()
    for lo, hi in zip([0, *ends], ends):
        function, first, last = (x[lo:hi] for x in every.values())
        size = int(last.max()) + 2
        steps = np.zeros((HASHES, size), np.int32)
        np.add.at(steps, (function, first), 1)
        np.add.at(steps, (function, last - least + 2), -1)
        enough = (np.cumsum(steps, axis=1) > 0).sum(axis=0) >= ELSEWHERE
        edges = np.flatnonzero(np.diff(np.concatenate([[False], enough, [False]]).astype(np.int8))).reshape(-1, 2)
        out.append([{"first": a, "end": b + least - 1} for a, b in edges.tolist()])
    return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))


def _last_places(hashes: np.ndarray) -> np.ndarray:
    """For each place, the last one before it with the same shingle, or -1."""
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    before = np.full(len(hashes), -1)
    before[order[again + 1]] = order[again]
    return before


def stretch_keys(hashes: np.ndarray) -> np.ndarray:
    """Hashes of chosen stretches: texts with a common run of words as long as one of `RUNS` share one.

    Passages with repeated shingles have fewer different ones, so that a few words less can make them too
    different: each of them is a key as a whole.
    """
    least = PASSAGE_WORDS - SHINGLE + 1
    last = np.lib.stride_tricks.sliding_window_view(_last_places(hashes), least).max(axis=1)
    keys = [stretch_hashes(hashes, least)[last >= np.arange(len(last))]]
    for words in RUNS:
        found = stretch_hashes(hashes, words - SHINGLE + 2 - CHOICE)
        if len(found) >= CHOICE:
            keys.append(np.lib.stride_tricks.sliding_window_view(found, CHOICE).min(axis=1))
    return np.unique(np.concatenate(keys))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text_id) of the chosen stretches inside the given ranges of shingles."""
    for batch in batches:
        keys, ids = [], []
        for text_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            hashes = shingle_hashes(text.as_py())
            keys.append(np.unique(np.concatenate([stretch_keys(hashes[r["first"]:r["end"]]) for r in ranges])))
            ids.append(np.full(len(keys[-1]), text_id))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], names=["key", "text_id"])


def _covering(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, how many of the given ranges hold it."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n]


class _Stretches:
    """The stretches of a text, given by its shingle hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.values, self.places = np.unique(hashes, return_inverse=True)
        self.before = _last_places(self.places)
        self.repeats = len(self.values) < len(hashes)
        self.order, self.counts = np.argsort(self.places, kind="stable"), np.bincount(self.places, minlength=len(self.values))
        self.firsts = np.cumsum(self.counts) - self.counts

    def __len__(self) -> int:
        return len(self.places)

    def places_of(self, values: np.ndarray) -> np.ndarray:
        """All places where the shingles with these numbers stand."""
        n = self.counts[values]
        before = np.cumsum(n) - n
        return self.order[np.repeat(self.firsts[values] - before, n) + np.arange(n.sum())]

    def adds_to(self, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of this size to which each of the places adds a shingle, as first and end."""
        # they begin after the last place with the same shingle
        first = np.maximum(self.before[places], places - size) + 1
        return first, np.maximum(first, np.minimum(places, len(self) - size) + 1)

    def different(self, low: int, high: int, size: int) -> np.ndarray:
        """How many different shingles the stretches of this size have that begin from `low` to before `high`."""
        if not self.repeats:
            return np.full(high - low, size)
        first, end = (np.minimum(np.maximum(x, low), high) - low for x in self.adds_to(np.arange(low, min(high + size - 1, len(self))), size))
        return _covering(first, end, high - low)


@lru_cache(maxsize=2)
def _stretches_in(text: str) -> _Stretches:
    """Of the text that others are held against; those come one after the other."""
    return _Stretches(shingle_hashes(text))


class _Places:
    """Where the stretches of one text, given as shingle hashes, stand in another one."""

    def __init__(self, one: np.ndarray, other: _Stretches) -> None:
        self.other, self.two = other, other.places
        self.one = np.minimum(np.searchsorted(other.values, one), len(other.values) - 1)
        self.shared = other.values[self.one] == one
        self.before, self.most = _last_places(one), 0
        self.repeats = other.repeats or bool((self.before >= 0).any())

    def closest(self, start: int, stop: int) -> tuple[int, int, int, int]:
        """The stretch of the other text, as long as this one, whose set of shingles is most similar.

        Returns its start and end, and how many shingles both have in common and in all. `most` is what any stretch has
        in common.
        """
        size, new = min(stop - start, len(self.two)), self.before[start:stop] < start
        different, own = int(np.count_nonzero(new)), self.one[start:stop][new & self.shared[start:stop]]
        first, end = self.other.adds_to(self.other.places_of(own), size)
        first, end = first[first < end], end[first < end]
        if not len(first):
            self.most = 0
            return 0, size, 0, different + int(self.other.different(0, 1, size)[0])
        low, high = int(first.min()), int(end.max())  # elsewhere nothing is in common
        common = _covering(first - low, end - low, high - low)
        self.most = int(common.max())
        union = different + self.other.different(low, high, size) - common
        best = int((common / union).argmax())
        return low + best, low + best + size, int(common[best]), int(union[best])

    def passage(self, start: int, stop: int, other_start: int, other_stop: int) -> tuple[int, int, int, int]:
        """Both stretches without places at their ends that the other one does not have."""
        one, two = np.where(self.shared[start:stop], self.one[start:stop], -1), self.two[other_start:other_stop]
        inside, other_inside = np.flatnonzero(np.isin(one, two)), np.flatnonzero(np.isin(two, one))
        return (start + int(inside[0]), start + int(inside[-1]) + 1,
                other_start + int(other_inside[0]), other_start + int(other_inside[-1]) + 1)


def shared_passages(text: str, other: str) -> list[dict[str, float]]:
    """Near-duplicate passages of two texts, as word ranges in both.

    Where enough shingles of `text` stand anywhere in `other`, the longest passage from the first place on that
    begins one is taken, and the search goes on for others that lie in it by half at most.
    """
    least, found = PASSAGE_WORDS - SHINGLE + 1, []
    one, there = shingle_hashes(text), _stretches_in(other)
    if min(len(one), len(there)) < least:
        return found
    places = _Places(one, there)
    sums = np.concatenate([[0], np.cumsum(places.shared)])
    # a similarity of s leaves at least 2s / (1 + s) of each of two sets of equal size in common
    dense = sums[least:] - sums[:-least] >= 2 * SIMILARITY / (1 + SIMILARITY) * least - 1
    if not dense.any():
        return found
    edges = np.flatnonzero(np.diff(np.concatenate([[False], dense, [False]]).astype(np.int8))).reshape(-1, 2)
    for start, end in edges.tolist():
        end += least - 1
        longest = end - start  # longer ones cannot be passages
        while end - start >= least:
            good, bad, is_whole = end - start, end - start + 1, False
            if good <= longest:
                best = places.closest(start, end)
                is_whole = best[2] >= SIMILARITY * best[3]
                if not places.repeats:  # shorter stretches have no more in common
                    longest = int(places.most * (1 + SIMILARITY) / (2 * SIMILARITY) + 1)
            if not is_whole:  # not all that is left: the longest part from here on
                best, bad = places.closest(start, start + least), good
                good = least
                if best[2] < SIMILARITY * best[3]:
                    # one place further, at most one more shingle is common; where some repeat, each text may also have one less
                    most = 1 + (3 if places.repeats else 1) * SIMILARITY
                    start += max(1, int(np.ceil((SIMILARITY * best[3] - best[2]) / most - 1e-9)))
                    continue
            doubling = True
            while bad - good > 1:
                size = min(2 * good, bad - 1) if doubling else (good + bad) // 2
                longer = places.closest(start, start + size)
                if longer[2] >= SIMILARITY * longer[3]:
                    best, good = longer, size
                else:
                    bad, doubling = size, False
            first, stop, other_first, other_stop = places.passage(start, start + good, *best[:2])
            own, others = np.unique(one[first:stop]), there.values[np.unique(there.places[other_first:other_stop])]
            common = len(np.intersect1d(own, others, assume_unique=True))
            every = len(own) + len(others) - common
            found.append({"start": first, "end": stop + SHINGLE - 1, "other_start": other_first,
                          "other_end": other_stop + SHINGLE - 1, "similarity": common / every})
            start = max(start + 1, stop - least // 2)  # a passage of which half is new counts as another one
    return found


PASSAGE_TYPE = "array<struct<start:int,end:int,other_start:int,other_end:int,similarity:double>>"


def _compare(texts: pa.Array, others: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "end", "other_start", "other_end")), ("similarity", pa.float64())]))
    return pa.array([shared_passages(a.as_py(), b.as_py()) for a, b in zip(texts, others)], kind)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of documents that other documents repeat, exactly or nearly.

    Returns doc_id, start and end (words, end exclusive), other_id, other_start, other_end and similarity. Equal
    texts form a class: the document with the smallest id stands for it, every other member has one row that
    names it, and only representatives are compared. Documents that share a passage are each linked to the
    first of them rather than to one another. Texts of fewer than 50 words, null ones included, have no
    passages. Rows without an id are left out, and of the texts of a repeated id one is compared.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null and text is not null")
    digests = materialize(texts.select("doc_id", F.md5("text").alias("digest"), F.arrow_udf(_word_counts, "int")("text").alias("n"))
                          .filter(F.col("n") >= PASSAGE_WORDS).distinct())
    classes = digests.groupBy("digest").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id"))
    copies = (digests.join(classes.filter("other_id <> last_id"), "digest").filter("doc_id <> other_id")
              .select("doc_id", F.lit(0).alias("start"), F.col("n").alias("end"), "other_id",
                      F.lit(0).alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity")))

    folder, schema = fresh_path(docs.sparkSession, "windows"), "key bigint, text_id bigint, function byte, first int, last int"
    texts.mapInArrow(_windows, schema).write.parquet(folder)
    windows = docs.sparkSession.read.schema(schema).parquet(folder)
    copied = copies.select(F.col("doc_id").alias("text_id"))

    def first_texts(keys: DataFrame) -> DataFrame:
        """The first text of each key that several texts have, and whether it may have more than two."""
        return (keys.groupBy("key").agg(F.min("text_id").alias("other_id"), F.max("text_id").alias("last_id"), F.count(F.lit(1)).alias("n"))
                .filter("other_id <> last_id").select("key", "other_id", (F.col("n") > 2).alias("frequent")))

    # only texts that are named are shuffled: ids are sifted by a hash with a bounded number of values
    def sieve(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SIEVE)).cast("int").alias("sieve")

    def sifted(named: DataFrame) -> DataFrame:
        return (texts.join(F.broadcast(named.distinct()), sieve("doc_id") == named["sieve"], "left_semi")
                .groupBy("doc_id").agg(F.min("text").alias("text")))

    folder = fresh_path(docs.sparkSession, "met")
    windows.join(first_texts(windows), "key").join(copied, "text_id", "left_anti").drop("key").write.parquet(folder)
    met = docs.sparkSession.read.parquet(folder)
    pairs = (met.filter("text_id <> other_id").groupBy("text_id", "other_id")
             .agg(F.bit_or(F.expr("shiftleft(1, function)")).alias("functions"))
             .filter(F.bit_count("functions") >= AGREEING).drop("functions"))
    ranges = F.arrow_udf(_ranges, "array<struct<first:int,end:int>>")
    frequent = materialize(met.filter("frequent").groupBy("text_id").agg(F.collect_list(F.struct("function", "first", "last")).alias("windows"))
                           .select("text_id", ranges("windows").alias("ranges")).filter(F.size("ranges") > 0))
    folder, schema = fresh_path(docs.sparkSession, "stretches"), "key bigint, text_id bigint"
    (sifted(frequent.select(sieve("text_id"))).join(frequent, F.col("doc_id") == F.col("text_id")).select("text_id", "text", "ranges")
     .mapInArrow(_stretches, schema).write.parquet(folder))
    stretches = docs.sparkSession.read.schema(schema).parquet(folder)
    pairs = materialize(pairs.union(stretches.join(first_texts(stretches), "key").filter("text_id <> other_id").select("text_id", "other_id")).distinct())

    texts = sifted(pairs.select(sieve("text_id")).union(pairs.select(sieve("other_id"))))
    compare = F.arrow_udf(_compare, PASSAGE_TYPE)
    compared = (pairs.join(texts.withColumnRenamed("doc_id", "text_id"), "text_id")
                .join(texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id"))
    passages = compared.select(F.col("text_id").alias("doc_id"), "other_id", F.explode(compare("text", "other_text")).alias("p"))
    return copies.union(passages.select("doc_id", "p.start", "p.end", "other_id", "p.other_start", "p.other_end", "p.similarity"))


def repeated_passages_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of `documents` that stand in more than one of them."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
