"""Phrases whose words stand together more often than their parts would have it, for each language.

Phrases are counted level by level: those of n words only where both phrases of n - 1 words inside them can be
frequent. Each task counts its share in counting quotient filters: a phrase is packed into one number of 42 bits
a word, an invertible permutation spreads these numbers evenly, and of a permuted number the filter stores the
remainder alone, since its place tells the quotient. Filters are sorted, so those of all tasks merge range by
range, and their numbers lead back to the words: no count is approximate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.session import fresh_path
from tagtide.sources.tables import table_path

#: Bits of a word's number. Two halves of a phrase's number fit 64 bits each for up to three words.
WORD_BITS = 42
LONGEST = 3
#: The first numbers are for words whose hashes collide with that of a frequent word; the others are from hashes.
RESERVED = 1 << 20
HASHED = (1 << WORD_BITS) - RESERVED
#: Stands for the end of a piece and for words that are too rare.
NO_WORD = (1 << 64) - 1

#: Bits of the map that tells which phrases can be frequent. It has one size for all corpora: where it is full,
#: more phrases are counted than need be, and the result stays the same.
MAP_BITS = 1 << 26
#: Phrases that a task sorts at a time, and about how many one range of the merged filters holds at most.
SORTED_AT_ONCE = 1 << 22
RANGE_SIZE = 1 << 21
#: Text, in bytes, that a task splits at a time, and different words that it remembers.
TEXT_AT_ONCE = 4_000_000
MAX_WORDS = 1_000_000

#: Lower-cases A-Z, and turns the marks between pieces into full stops.
_BYTES = bytes(46 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of the texts, a full stop between pieces. Columns: lang, text."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] > TEXT_AT_ONCE:
                yield lang, b".".join(waiting.pop(lang)).translate(_BYTES).replace(b".", b" . ").split()
                del sizes[lang]
        for lang, texts in waiting.items():
            yield lang, b".".join(texts).translate(_BYTES).replace(b".", b" . ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over a table of lang and text."""
    def rows(counts: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(b".", None)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "word": pa.array(found.keys(), pa.binary()),
                                              "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}
        for lang, tokens in _tokens(batches):
            counts.setdefault(lang, Counter()).update(tokens)
            if sum(map(len, counts.values())) > MAX_WORDS:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    return texts.mapInArrow(count, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _number(hashed: int) -> Column:
    """A word's number from its hash and that of its language."""
    return F.shiftrightunsigned(F.xxhash64("lang", "word"), 1) % F.lit(hashed) + F.lit(RESERVED)


class WordNumbers(dict):
    """Numbers of the words of one language; NO_WORD for words that can't be frequent."""

    def __init__(self, lang: str, told_apart: dict[tuple[str, bytes], int], frequent: np.ndarray, hashed: int) -> None:
        self.lang, self.told_apart, self.frequent, self.hashed = lang, told_apart, frequent, hashed
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self[b"."] = NO_WORD

    def __missing__(self, word: bytes) -> int:
        number = self.told_apart.get((self.lang, word))
        if number is None:
            number = (xxhash.xxh64_intdigest(word, self.seed) >> 1) % self.hashed + RESERVED
        slot = number % MAP_BITS
        self[word] = number = number if self.frequent[slot >> 3] >> (slot & 7) & 1 else NO_WORD
        return number


def _half_bits(n_words: int) -> int:
    return WORD_BITS * n_words // 2


def _mixed(half: np.ndarray, turn: int, bits: int) -> np.ndarray:
    mixed = (half + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - bits)


def permuted(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of the permuted number of each phrase, from the numbers of its first, second, ... words."""
    bits = _half_bits(len(words))
    if len(words) == 2:
        left, right = words
    else:
        left = words[0] << np.uint64(21) | words[1] >> np.uint64(21)
        right = (words[1] & np.uint64((1 << 21) - 1)) << np.uint64(42) | words[2]
    for turn in range(4):
        left, right = right, left ^ _mixed(right, turn, bits)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, n_words: int) -> list[np.ndarray]:
    """The numbers of the words of phrases from the halves of their permuted numbers."""
    bits = _half_bits(n_words)
    for turn in reversed(range(4)):
        left, right = right ^ _mixed(left, turn, bits), left
    if n_words == 2:
        return [left, right]
    low = np.uint64((1 << 21) - 1)
    return [left >> np.uint64(21), (left & low) << np.uint64(21) | right >> np.uint64(42), right & np.uint64((1 << 42) - 1)]


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ right) % np.uint64(MAP_BITS)


def _summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different numbers in order, each with how often it occurs."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
    sums = np.diff(np.append(first, len(left))) if counts is None else np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], sums


def _packed(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _unpacked(data: bytes, bits: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return wide.view("<u8").ravel()


def filter_of(left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int, right_bits: int) -> dict[str, bytes | int]:
    """A counting quotient filter over sorted numbers of `bits` bits in the left and `right_bits` in the right half.

    There is about one quotient for each number. `occupied` has a bit for every quotient that occurs, `run_ends`
    one for the last remainder of each. Counts from 255 on stand apart.
    """
    quotient_bits = min(bits, max(3, int(log2(len(left)))))
    rest = bits - quotient_bits
    quotients = (left >> np.uint64(rest)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    large = counts >= 255
    return {"n": len(left), "quotient_bits": quotient_bits, "occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            "remainders": _packed(left & np.uint64((1 << rest) - 1), rest) + _packed(right, right_bits),
            "counts": np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype("<i8").tobytes()}


def numbers_of(block: dict[str, bytes | int], bits: int, right_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What `filter_of` stored: both halves of each number, in order, and its count."""
    n, rest = block["n"], bits - block["quotient_bits"]
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(block["occupied"], np.uint8)))
    ends = np.unpackbits(np.frombuffer(block["run_ends"], np.uint8), count=n)
    run = np.cumsum(ends) - ends
    split = n * -(-rest // 8)
    left = quotients[run].astype(np.uint64) << np.uint64(rest) | _unpacked(block["remainders"][:split], rest, n)
    counts = np.frombuffer(block["counts"], np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(block["counts"], "<i8", offset=n)
    return left, _unpacked(block["remainders"][split:], right_bits, n), counts


FILTER_TYPE = "part int, n int, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


def count_phrases(texts: DataFrame, n_words: int, shared: Broadcast, part_bits: int, least: int, hashed: int = HASHED) -> DataFrame:
    """(w1, w2, ..., n, slot) of all phrases of `n_words` that occur `least` times: the numbers of their words.

    `shared` holds the words told apart by hand and, for words and then for longer and longer phrases, the map of
    those that can be frequent.
    """
    bits = _half_bits(n_words)
    rest = bits - part_bits  # bits of the left half that are left inside a range

    def blocks(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        left, right, counts = _summed(*(np.concatenate(x) for x in zip(*found)))
        bounds = np.searchsorted(left, np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(rest))
        rows = [{"part": part, **filter_of(left[a:b] & np.uint64((1 << rest) - 1), right[a:b], counts[a:b], rest, bits)}
                for part, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(left)])) if a < b]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, pa.int32() if kind == "int" else pa.binary())
                                                          for name, kind in (c.split() for c in FILTER_TYPE.split(", "))]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told_apart, maps = shared.value
        numbers: dict[str, WordNumbers] = {}
        found, size = [], 0
        for lang, tokens in _tokens(batches):
            if lang not in numbers or len(numbers[lang]) > MAX_WORDS:
                numbers[lang] = WordNumbers(lang, told_apart, maps[0], hashed)
            words = np.fromiter(map(numbers[lang].__getitem__, tokens), np.uint64, len(tokens))
            starts = np.flatnonzero(words != np.uint64(NO_WORD))
            for length in range(2, n_words + 1):  # a phrase goes on where the one from the next word on is open too
                starts = starts[:-1][np.diff(starts) == 1]
                if length == n_words:
                    break
                left, right = permuted([words[starts + i] for i in range(length)])
                slots = _slots(left, right)
                starts = starts[maps[length - 1][slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1]
            if len(starts):
                found.append(permuted([words[starts + i] for i in range(n_words)]))
                size += len(starts)
            if size > SORTED_AT_ONCE:
                yield from blocks(found)
                found, size = [], 0
        if found:
            yield from blocks(found)

    names = [f"w{i + 1}" for i in range(n_words)]

    def merge(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        left, right, counts = _summed(*(np.concatenate(x) for x in zip(*(numbers_of(r, rest, bits) for r in rows))))
        often = counts >= least
        left, right = left[often] | np.uint64(rows[0]["part"] << rest), right[often]
        return pa.table({**{name: w.astype(np.int64) for name, w in zip(names, restored(left, right, n_words))},
                         "n": counts[often], "slot": _slots(left, right).astype(np.int64)})

    return texts.mapInArrow(count, FILTER_TYPE).groupBy("part").applyInArrow(
        merge, ", ".join(f"{name} bigint" for name in [*names, "n", "slot"]))


def _map_of(slots: DataFrame) -> np.ndarray:
    """Bit map with the bits of column `slot` set; its size is the same for every table."""
    found = np.zeros(MAP_BITS // 8, np.uint8)
    pages = slots.groupBy(F.expr("slot div 32768").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    for page, bits in pages.toLocalIterator():
        found[page * 4096:(page + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return found


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed_at: int = 50, lang_col: str = "lang",
                      text_col: str = "text", hashed: int = HASHED) -> DataFrame:
    """The `top` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    a is how often the phrase occurs within pieces of text (at least `least` times), l and r how often its two parts
    do at the cut with the lowest score, n the number of words, score = 1,000,000 a^2 / (l r), rounded down. A phrase
    within a longer one goes when the longer has `absorbed_at` % of its occurrences. Texts without a language are
    `und`, null texts are empty; languages without such phrases give no rows. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    count_words(texts).withColumn("id", _number(hashed)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total = words.agg(F.sum("n")).first()[0] or 0

    # words that share their hash with a frequent one get numbers of their own; few do
    shared_ids = words.groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("most")).filter((F.col("words") > 1) & (F.col("most") >= least))
    clashing = words.join(shared_ids, "id", "left_semi").select("lang", "word", "n").collect()
    if len(clashing) > RESERVED:
        raise ValueError(f"{len(clashing)} words share their hashes")
    told_apart = {(r["lang"], bytes(r["word"])): i for i, r in enumerate(clashing)}
    renumbered = spark.createDataFrame([(lang, word, i) for (lang, word), i in told_apart.items()], "lang string, word binary, own bigint")
    frequent = words.filter(F.col("n") >= least).join(renumbered, ["lang", "word"], "left").select(
        "lang", "word", "n", F.coalesce("own", "id").alias("id"))

    part_bits = max(0, ceil(log2(max(total, 1) / RANGE_SIZE)))
    maps, phrases = [_map_of(frequent.select((F.col("id") % MAP_BITS).alias("slot")))], {}
    for n_words in range(2, LONGEST + 1):
        shared = spark.sparkContext.broadcast((told_apart, maps))
        count_phrases(texts, n_words, shared, part_bits, least, hashed).write.parquet(f"{folder}/phrases{n_words}")
        phrases[n_words] = spark.read.parquet(f"{folder}/phrases{n_words}")
        if n_words < LONGEST:
            maps = [*maps, _map_of(phrases[n_words])]
    return _ranked(words, frequent, phrases[2].drop("slot"), phrases[3].drop("slot"), top, absorbed_at)


def _ranked(words: DataFrame, frequent: DataFrame, pairs: DataFrame, triples: DataFrame, top: int, absorbed_at: int) -> DataFrame:
    """Score the phrases by their cuts, drop those that stand in longer ones and keep the best of each language."""
    def with_word(phrases: DataFrame, place: int) -> DataFrame:
        one = frequent.select(F.col("id").alias(f"w{place}"), F.col("word").alias(f"word{place}"), F.col("n").alias(f"n{place}"),
                              F.col("lang").alias(f"lang{place}"))
        return phrases.join(one, f"w{place}")

    def cut(left: str, right: str, k: int) -> Column:
        # exact for counts below 10^15
        a, l, r = (f"cast({c} as decimal(15,0))" for c in ("a", left, right))
        score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({a} * {a})) div ({l} * {r})")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    inside = triples.select(F.inline(F.array(F.struct("w1", "w2", "n"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))))
    inside = inside.groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    free = pairs.join(inside, ["w1", "w2"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed_at * F.col("n"), F.lit(True)))
    two = reduce(with_word, (1, 2), free.withColumnRenamed("n", "a")).select(
        F.col("lang1").alias("lang"), F.array("word1", "word2").alias("words"), "a", cut("n1", "n2", 1).alias("cut"))

    first = pairs.select("w1", "w2", F.col("n").alias("n12"))
    last = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23"))
    three = triples.withColumnRenamed("n", "a").join(first, ["w1", "w2"]).join(last, ["w2", "w3"])
    three = reduce(with_word, (1, 2, 3), three).select(
        F.col("lang1").alias("lang"), F.array("word1", "word2", "word3").alias("words"), "a",
        F.least(cut("n1", "n23", 1), cut("n12", "n3", 2)).alias("cut"))

    phrase = F.array_join(F.transform("words", lambda w: w.cast("string")), " ")
    every = two.union(three).select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (every.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in `documents` that stand out most."""
    return find_collocations(spark.read.parquet(table_path(data_dir, "documents")))
