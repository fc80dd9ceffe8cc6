"""Text preparation for the tag classifiers: tokens, vocabulary, index sequences, slices, batches.

All steps are array expressions on one row per record, or explode + aggregate on data that is
already hash-partitioned by uid, so regrouping a record's tokens needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.hashing import hex_int, seeded_hash
from tagtide.functions.latest import latest_comments
from tagtide.functions.ordinal import position_within
from tagtide.functions.text import split_connectors, split_sentences, tokenize

VOCAB_LIMIT = 100000  # word indexes stay below this bound


def current_texts(comments: DataFrame) -> DataFrame:
    """One row per uid: the text of its latest row (ties by greatest text, null lowest) and its survey."""
    return latest_comments(comments).select("uid", "text", "survey_id")


def tokens_per_record(comments: DataFrame) -> DataFrame:
    """``uid, tokens`` for every distinct uid; null text gives []."""
    return current_texts(comments).select("uid", tokenize("text").alias("tokens"))


def tokenize_text(comments: DataFrame) -> DataFrame:
    """Per uid: token count, first token (null when none) and the tokens."""
    t = tokens_per_record(comments)
    return t.select("uid", F.size("tokens").cast("int").alias("n_tokens"), F.get("tokens", 0).alias("first_token"),
                    "tokens")


def token_rows(tokens: DataFrame) -> DataFrame:
    """One row per token occurrence: ``uid, pos, word``."""
    return tokens.select("uid", F.posexplode("tokens").alias("pos", "word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences and distinct records per word.

    A record's tokens and its distinct tokens are rows of one kind, so that partial aggregates keep one entry per
    word, however many records a task reads.
    """
    occurs = F.transform("tokens", lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("n_docs")))
    is_in = F.transform(F.array_distinct("tokens"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("n_docs")))
    rows = tokens.select(F.inline(F.concat(occurs, is_in)))
    return rows.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"), F.sum("n_docs").cast("bigint").alias("n_docs"))


def vocabulary(tokens: DataFrame, limit: int = VOCAB_LIMIT) -> DataFrame:
    """Word index: 1 = most frequent, ties by first appearance in (uid, position) order; idx < limit.

    Ranks come from the distributed ordinal over the word counts, so no task sorts all words.
    """
    counts = token_rows(tokens).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("uid", "pos")).alias("_first"))
    ranked = position_within(counts, [], [F.desc("n"), F.asc("_first")], out="_pos")
    return (ranked.select("word", F.col("n").cast("bigint"), (F.col("_pos") + 1).cast("int").alias("idx"))
            .filter(F.col("idx") < F.lit(limit)))


def text_sequences(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per uid the vocabulary indexes of its known tokens in token order ([] when none).

    The vocabulary holds fewer than 100,000 words, a proven bound, so it is broadcast.
    """
    hits = token_rows(tokens).join(F.broadcast(vocab.select("word", "idx")), "word", "inner")
    seqs = hits.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("pos", "idx"))).alias("_s"))
    seqs = seqs.select("uid", F.transform("_s", lambda x: x["idx"]).alias("seq"))
    empty = F.array().cast("array<int>")
    return (tokens.select("uid").join(seqs, "uid", "left")
            .select("uid", F.coalesce(F.col("seq"), empty).alias("seq"))
            .withColumn("n", F.size("seq").cast("int")))


def slice_tokens(tokens: DataFrame, start: int, end: int) -> DataFrame:
    """Tokens at positions [start, end) that exist."""
    piece = F.slice("tokens", start + 1, end - start)
    return tokens.select("uid", piece.alias("piece")).withColumn("n", F.size("piece").cast("int"))


def random_slices(tokens: DataFrame, seed: int) -> DataFrame:
    """One seeded contiguous slice [start, end) per record; the last token is never included.

    With L tokens: L <= 1 keeps all; else pa = x mod L, pb = y mod (L-1), pb += 1 when pb >= pa,
    where x, y are the first 8 hex digits of ``md5(seed:uid:a)`` and ``md5(seed:uid:b)``.
    """
    L = F.size("tokens")
    x = hex_int(seeded_hash(seed, F.col("uid"), "a"))
    y = hex_int(seeded_hash(seed, F.col("uid"), "b"))
    pa = F.pmod(x, L)
    pb0 = F.pmod(y, L - 1)
    pb = F.when(pb0 >= pa, pb0 + 1).otherwise(pb0)
    short = L <= 1
    start = F.when(short, F.lit(0)).otherwise(F.least(pa, pb)).cast("int")
    end = F.when(short, L).otherwise(F.greatest(pa, pb)).cast("int")
    out = tokens.select("uid", "tokens", start.alias("start"), end.alias("end"))
    return out.select("uid", "start", "end",
                      F.when(L <= 1, F.col("tokens"))
                      .otherwise(F.slice("tokens", F.col("start") + 1, F.col("end") - F.col("start"))).alias("slice"))


def padded_batches(seqs: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """Batches of ``batch_size`` records in seeded hash order, each padded with zeros to its longest sequence."""
    ordered = seqs.withColumn("_h", seeded_hash(seed, F.col("uid")))
    numbered = position_within(ordered, [], ["_h", "uid"], out="_pos")
    batched = numbered.withColumn("batch", F.floor(F.col("_pos") / F.lit(batch_size)).cast("bigint"))
    longest = batched.groupBy("batch").agg(F.max("n").alias("_L"))
    return (batched.join(longest, "batch", "inner")
            .select("uid", "batch",
                    F.concat("seq", F.array_repeat(F.lit(0), (F.col("_L") - F.col("n")).cast("int"))).alias("padded")))


def sentences(comments: DataFrame) -> DataFrame:
    """One row per sentence of each record's current text: ``uid, pos, sentence``."""
    return current_texts(comments).select("uid", F.posexplode(split_sentences("text")).alias("pos", "sentence"))


def connector_units(comments: DataFrame) -> DataFrame:
    """Clause units of each record's current text, cut at punctuation and conjunctions: ``uid, pos, unit``."""
    return current_texts(comments).select("uid", F.posexplode(split_connectors("text")).alias("pos", "unit"))


def approx_distinct_words(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per survey: exact distinct records and HyperLogLog++ distinct tokens (relative std. error ``rsd``)."""
    texts = current_texts(comments)
    docs = texts.groupBy("survey_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    words = (texts.select("survey_id", F.explode_outer(tokenize("text")).alias("word"))
             .groupBy("survey_id").agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words")))
    return docs.join(words, "survey_id", "left").select(
        "survey_id", "n_docs", F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words"))
