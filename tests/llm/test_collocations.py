"""Collocations against plain counting of all phrases. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagtide.llm import collocations
from tagtide.llm.collocations import filter_of, find_collocations, numbers_of, permuted, restored


def expected(rows, least, top, absorbed_at):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= absorbed_at * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])}
    return out


@pytest.mark.parametrize("hashed", [collocations.HASHED, 40])
def test_phrases_match_plain_counting_also_when_hashes_collide(spark, hashed):
    pick = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "\x1c", "中文", "a-b", "\x00", *(f"w{i}" for i in range(60))]
    rows = []
    for lang in ("en", "fr", None, "und"):
        for _ in range(60):
            words = [pick.choice(vocabulary[:11] if pick.random() < 0.6 else vocabulary) + pick.choice(["", "", "", "", ",", ".", "\n", "\t", "\r"]) for _ in range(60)]
            rows.append((lang, " ".join(words) + pick.choice([" New York city", "new  york", ""])))
    rows += [("en", None), ("de", ""), ("de", "one two"), ("en", "same same " * 500)] + [("fr", "New York city.")] * 50
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int")
    got = {tuple(r) for r in find_collocations(docs, top=40, hashed=hashed).collect()}
    assert got == expected(rows, 10, 40, 50)


def test_an_empty_table_gives_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("n_words", [2, 3])
def test_filters_give_back_every_number_and_count(n_words):
    random_numbers = np.random.default_rng(1)
    words = [random_numbers.integers(0, 1 << 42, 5000, np.uint64) for _ in range(n_words)]
    left, right = permuted(words)
    assert all((a == b).all() for a, b in zip(restored(left, right, n_words), words))
    left[:2500] >>= np.uint64(12)  # crowded quotients
    left, right, counts = collocations._summed(np.repeat(left, 2), np.repeat(right, 2))
    counts = counts * random_numbers.integers(1, 400, len(counts)) ** 4
    bits = 21 * n_words
    block = filter_of(left, right, counts, bits, bits)
    assert all((a == b).all() for a, b in zip(numbers_of(block, bits, bits), (left, right, counts)))
    assert len(block["remainders"]) < 2 * 8 * len(left)
