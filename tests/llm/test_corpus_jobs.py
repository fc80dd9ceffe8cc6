"""Corpus operators against brute force, exact round trips and held-out texts, on small rows made here.

All texts, keys and pages are invented for these tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tagtide.llm import (decontamination, inner_product, language, packing, passages, secrets, simhash,
                         token_files, web_archives)
from tagtide.session import fresh_path

ODD_TEXTS = [None, "", " ", "\n \nfoo", "a  b", "x|y | z", "<|endoftext|> a<|endoftext|>", "Don't  I'm\x1cy", "中文 字符　é ́x",
             "a\t\tb \n c ", "same text", "same text", "word " * 3000]


def invented_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, start=0):
    """Documents with a column whose name clashes with results."""
    return spark.createDataFrame([(start + i, t, -1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")


def test_token_files_give_back_the_ids_of_whole_texts(spark):
    folder, path = fresh_path(spark, "test"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, ODD_TEXTS), folder, path)
    tokenizer = Tokenizer.from_file(path)
    want, before = [], 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, before, len(ids), ids))
        before += len(ids)
    got = [tuple(r) for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect()]
    assert got == want
    sums = [r["ids_crc32"] for r in token_files.read_checksums(spark, folder).orderBy("doc_id").collect()]
    assert sums == [zlib.crc32(np.array(w[3], "<u4").tobytes()) for w in want]


def test_packing_places_every_piece_once_and_without_gaps(spark):
    path, capacity = tokenizer_path("word_bpe_49k.json"), 64
    rng = random.Random(3)
    texts = ODD_TEXTS + [invented_text(rng, rng.randint(0, 60)) for _ in range(200)]
    rows = packing.pack_documents(documents(spark, texts), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces = {(r["doc_id"], r["start"]): np.frombuffer(r["ids"], "<u2").tolist() for r in rows}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for s in range(0, len(ids), capacity) for x in pieces.pop((i, s))] == ids
    assert not pieces
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= capacity
    assert len(ends) <= math.ceil(sum(ends.values()) / capacity) + 1


def test_benchmark_windows_match_brute_force_in_any_number_of_blocks(spark):
    rng = random.Random(1)
    items = [invented_text(rng, n) for n in (40, 13, 3, 0)] + [None]
    own = [invented_text(rng, 100) for _ in range(6)]
    texts = [own[0] + " " + items[0], items[0][:100].upper() + own[1], own[2] + " " + items[2] + ", " + items[2], items[1], *own[3:], None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    windows = {}
    for i, item in enumerate(items):
        w = decontamination.words(item)
        for at in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[at:at + 13]), set()).add(str(i))
    for block_bytes in (10**6, 100):
        found = decontamination.find_benchmark(documents(spark, texts), benchmark, out="found", block_bytes=block_bytes)
        assert found.columns == ["doc_id", "text", "start", "found"]
        for r in found.collect():
            w, hit, names = decontamination.words(r["text"]), set(), set()
            for window, of in windows.items():
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        names |= of
            assert r["found"]["n_words"] == len(w)
            assert {i for s in r["found"]["matches"] for i in range(s["start"], s["end"])} == hit
            assert r["found"]["items"] == sorted(names)


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = invented_text(rng, 300).split()
    near = [" ".join(w if rng.random() > 0.01 else "edited" for w in base) for _ in range(60)]
    texts = near + [invented_text(rng, 50) for _ in range(40)] + ODD_TEXTS
    got = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    docs = documents(spark, texts)
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**63, 2000).astype(np.uint64) * np.uint64(2)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, i % 5, replace=False)) for i in range(2000)], np.uint64)
    keys = []
    for prints in (one, one ^ flips):
        row, key = simhash.bucket_keys(prints)
        keys.append([set() for _ in prints])
        for r, k in zip(row.tolist(), key.tolist()):
            keys[-1][r].add(k)
    assert all(a & b for a, b in zip(*keys))


def test_fingerprint_keys_are_not_copied_to_every_task(spark):
    small = fresh_path(spark, "test")  # a few bytes, of which each becomes many keys
    spark.range(50).select(F.xxhash64("id").alias("print")).write.parquet(small)
    plan = simhash.shared_buckets(spark.read.parquet(small))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Broadcast" not in plan


def test_fingerprint_groups_are_joined_without_copies_for_every_task(spark):
    rng = random.Random(12)
    texts = [invented_text(rng, 30) for _ in range(20)]
    groups = simhash.near_duplicate_groups(documents(spark, texts + texts))
    assert groups.count() == len(groups.collect()) == 40
    plan = groups._jdf.queryExecution().executedPlan().toString()  # as it ran
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_passages_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    passage = invented_text(rng, 60)
    edited = passage.split()
    edited[30] = "edited"
    own = [invented_text(rng, 120) for _ in range(6)]
    texts = [own[0] + " " + passage, passage + " " + own[1], own[2] + " " + " ".join(edited) + " " + own[2][:50], own[3], own[4], own[4],
             own[5] + " " + " ".join(passage.split()[:30]), None, ""]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in rows} == {(1, 0), (2, 0), (5, 4)}
    exact = next(r for r in rows if r["doc_id"] == 1)
    assert (exact["start"], exact["end"], exact["other_start"], exact["other_end"]) == (0, 60, 120, 180)


@pytest.mark.parametrize("edited", [False, True])
def test_passages_of_frequent_lines_are_found(spark, edited):
    rng = random.Random(10)
    lines = [invented_text(rng, 26) for _ in range(2)]
    own = [invented_text(rng, 60) for _ in range(6)]
    again = " ".join(lines).split()
    if edited:
        again[25] = "edited"
    # the first texts hold all shingles of the passage but those across its middle, and not the passage
    earlier = [" ".join(line.split()[i:i + 20]) for line in lines for i in (0, 6)]
    texts = [f"{a} {own[0]} {b}" for a, b in zip(earlier, own[1:])] + [f"{own[4]} {' '.join(lines)}", f"{' '.join(again)} {own[5]}"]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert (5, 4) in {(r["doc_id"], r["other_id"]) for r in rows}


def test_passages_that_adjoin_in_one_text_only_are_all_reported():
    rng = random.Random(9)
    parts, between = [invented_text(rng, 70) for _ in range(4)], [invented_text(rng, 40) for _ in range(4)]
    found = passages.shared_passages(" ".join(parts), " ".join(x for pair in zip(parts[::-1], between) for x in pair))
    assert [(p["start"], p["end"], p["other_start"], p["similarity"]) for p in found] == [
        (70 * i, 70 * i + 70, 110 * (3 - i), 1.0) for i in range(4)]


def test_long_texts_with_many_passages_are_compared_in_time_with_their_length():
    rng, took = random.Random(11), []
    for n in (300, 1200):
        lines, between = [invented_text(rng, 60) for _ in range(n)], [invented_text(rng, 30) for _ in range(n)]
        start = time.process_time()
        found = passages.shared_passages(" ".join(lines), " ".join(x for pair in zip(lines, between) for x in pair))
        took.append(time.process_time() - start)
        assert [(p["start"], p["end"], p["other_start"]) for p in found] == [(60 * i, 60 * i + 60, 90 * i) for i in range(n)]
    assert took[1] < 8 * took[0] + 1


def test_compact_windows_are_the_wide_nodes_of_the_tree():
    hashes = np.random.default_rng(0).permutation(400).astype(np.uint64)
    want = set()
    for at, value in enumerate(hashes):
        smaller = np.flatnonzero(hashes < value)
        first, last = max([-1, *smaller[smaller < at]]) + 1, min([400, *smaller[smaller > at]]) - 1
        if last - first + 1 >= 20:
            want.add((at, first, last))
    assert set(zip(*(x.tolist() for x in passages.compact_windows(hashes, 20)))) == want


def test_windows_of_texts_searched_together_are_those_of_each_text():
    rng = random.Random(13)
    texts = [invented_text(rng, n) for n in (50, 30, 400, 50, 51)] + [None, "word " * 90, invented_text(rng, 60_000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    want = Counter()
    for i, text in enumerate(texts):
        for function in range(passages.HASHES):
            own = passages._seeded(passages.shingle_hashes(text), function)
            want.update((int(own[at].view(np.int64)), i, function, first, last) for at, first, last in zip(
                *(x.tolist() for x in passages.compact_windows(own, 46))))
    found = list(passages._windows([batch]))
    assert Counter(tuple(row.values()) for part in found for row in part.to_pylist()) == want
    assert len(found) < passages.HASHES * len(texts)  # one search for many texts


def test_words_of_passages_are_counted_as_their_shingles_are():
    texts = [*ODD_TEXTS, "a\x1cb c\x0bd\x0ce\rf"]
    assert passages._word_counts(pa.array(texts)).to_pylist() == [len(re.findall(r"[^\t-\r ]+", t or "")) for t in texts]


def test_archives_hold_each_payload_once(spark):
    pages = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, None, None), (4, "u\nv", ""), (5, "http://a/5", "é" * 9000),
             (None, None, "<p>one</p>"), (2, "http://a/2", "<p>one</p>")]
    folder = fresh_path(spark, "test")
    web_archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = Counter(tuple(r) for r in web_archives.read_archives(spark, folder).collect())
    original = {"<p>one</p>": 1, "": 3}
    want = Counter()
    for page, _, html in pages:
        payload = (html or "").encode()
        first = original.get(html or "", page)
        revisit = page is not None and page != first
        want[page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response",
             first if revisit else None] += 1
    assert got == want


def test_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.integers(-40, 40, (300, 12)) * rng.integers(1, 5, (300, 1))).astype(float)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = inner_product.top_inner_products(table, table["vec_id"] % 10 == 0, 4, query_block=7).collect()
    want = set()
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        want |= {(q, rank + 1, int(i), float(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert inner_product.top_inner_products(table.limit(0), table["vec_id"] % 10 == 0, 4).count() == 0


@pytest.mark.parametrize("text, kinds", [
    (None, []), ("", []), ("token: short", []), ("my Password = 'hunter2hunter2'", ["assign"]),
    ("AKIA" + "Q7" * 8 + " and " + "0f1e" * 6, ["access", "hex"]), ("commit 123e4567-e89b-12d3-a456-426614174000", []),
    ("see internationalization-and-localization-guide-2024", []), ("key q7Zp-3kXw9Lr2Vt8Yb5Nc1Md6", ["entropy"]),
    ("secret: token:abcdefgh", []), ("é token=abcdef", ["assign"])])
def test_secrets(text, kinds):
    assert [s[0] for s in secrets.secret_spans(text)] == kinds


@pytest.mark.parametrize("alphabet", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789",
                                      "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
def test_random_keys_of_every_alphabet_are_found(alphabet):
    rng = random.Random(11)
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(1000)]  # made up for this test
    assert sum(bool(secrets.secret_spans(f"key {key} end")) for key in keys) >= 980


def test_a_key_beside_a_known_shape_is_found():
    access, key = "AKIA" + "Q7" * 8, "q7Zp3kXw9Lr2Vt8Yb5Nc1Md6Hs4Jf0GuEaTiRoKx"  # made up for this test
    assert secrets.secret_spans(f"{access}={key}") == [("access", 0, 20), ("entropy", 21, 61)]


def test_secret_spans_count_code_points_and_can_be_masked(spark):
    docs = spark.createDataFrame([("𝄞é token=abcdef end",), ("clean",), (None,)], "text string")
    assert [s["start"] for s in docs.select(secrets.find_secrets("text").alias("s")).first()["s"]] == [3]
    assert [r[0] for r in docs.select(secrets.mask_secrets("text")).collect()] == ["𝄞é <secret> end", "clean", None]


def test_incremental_entropy_matches_the_formula():
    rng = random.Random(5)
    text = "a" * 15 + "".join(rng.choice("abcdefghijklmnop0123456789") for _ in range(40)) + "b" * 15
    good = [i for i in range(len(text) - 19)
            if -sum(c / 20 * math.log2(c / 20) for c in Counter(text[i:i + 20]).values()) >= 3.8 - 1e-9]
    assert secrets.random_part(text, 3.8) == (good[0], good[-1] + 20)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(7)
    common = {"en": "the and of with this that from have", "de": "der und die nicht eine mit auch werden",
              "fr": "les des une dans pour avec être nous", "es": "los una para con como pero más este"}
    rows = [(" ".join(rng.choices(common[lang].split(), k=30)), lang) for lang in common for _ in range(40)]
    model = language.train_language_model(spark.createDataFrame(rows + [(None, "en"), ("12", None)], "text string, lang string"))
    unseen = [(" ".join(rng.choices(common[lang].split(), k=12)), lang) for lang in common for _ in range(10)]
    right = [model.predict(text)[0] == lang for text, lang in unseen]
    assert sum(right) >= 38
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    nothing = language.train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("the") == ("und", 0.0)


def test_documents_stay_when_none_names_its_language(spark):
    docs = spark.createDataFrame([(1, "clean text", None), (2, "中文", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_rare_languages_are_learned_among_many_rows(spark):
    rng = random.Random(12)
    common = {"en": "the and of with this that from have", "fi": "ja on ei se että hän oli mutta"}
    rows = [(" ".join(rng.choices(common[lang].split(), k=30)), lang) for lang, n in (("en", 4000), ("fi", 20)) for _ in range(n)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), max_rows=60)
    assert model.predict("että hän ei ollut mutta se on")[0] == "fi"
    assert model.predict("that and this have the")[0] == "en"


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    folder = fresh_path(spark, "test")
    token_files.write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_benchmark(docs, items).count() == 0
    assert decontamination.find_benchmark(documents(spark, ["x"]), items).first()["benchmark_match"]["n_words"] == 1
    folder = fresh_path(spark, "test")
    web_archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert web_archives.read_archives(spark, folder).count() == 0


def test_vector_machine_finds_the_widest_margin():
    points = [(0.9, 0.1, 1), (0.6, 0.4, 1), (0.4, 0.6, -1), (0.1, 0.9, -1)]
    rows = pd.DataFrame([(np.array([3, 7]), np.array([a, b]), side) for a, b, side in points],
                        columns=["slots", "shares", "side"])
    weights, bias = language.separate(rows, passes=2000, tolerance=1e-6)
    margins = [side * (a * weights[3] + b * weights[7] + bias) for a, b, side in points]
    assert margins[1] == pytest.approx(1, abs=0.01) and margins[2] == pytest.approx(1, abs=0.01)
    assert margins[0] > 2 and margins[3] > 2
    assert np.count_nonzero(weights) == 2


def test_repeated_ids_name_documents_of_their_own(spark):
    pick = random.Random(8)
    a, b = invented_text(pick, 60), invented_text(pick, 60)
    docs = spark.createDataFrame([(1, a, 0), (2, a, 1), (2, b, 2), (2, b, 2), (None, a, 3)], "doc_id int, text string, copy int")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r["doc_id"] or 0, r["text"], r["copy"]) for r in kept.collect()) == sorted([(1, a, 0), (2, b, 2), (0, a, 3)])


@pytest.mark.parametrize("text", ["-" * 5000 + "1a", "=-" * 3000 + " x1", " ".join(["0123456789abcdef01234567 x"] * 20_000)])
def test_secret_scans_end_soon_on_signs_and_long_lists(text):
    start = time.process_time()
    secrets.secret_spans(text)
    assert time.process_time() - start < 10


@pytest.mark.parametrize("block_bytes", [60, 10_000])
def test_an_item_with_two_texts_is_listed_once(spark, block_bytes):
    pick = random.Random(9)
    a, b = invented_text(pick, 15), invented_text(pick, 15)
    benchmark = spark.createDataFrame([("x", a), ("x", b)], "item_id string, text string")
    found = decontamination.find_benchmark(documents(spark, [f"{a} und {b}"]), benchmark, block_bytes=block_bytes).first()
    assert found["benchmark_match"]["items"] == ["x"]
