"""Personal data: usual shapes against plain patterns, other shapes on invented lines that the field has not seen.

All names, numbers and addresses are made up for these tests.
"""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tagtide.llm import personal_data
from tagtide.llm.personal_data import KINDS, SpanField, candidates, find_personal_data, invented_lines, personal_data_in_corpus, personal_spans, trained_field, usual_spans
from tagtide.session import fresh_path


def plain_spans(text):
    """The patterns as they are described, one after the other over the whole text."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@pytest.mark.parametrize("signs", ["a@.", "1.2@b-", "0123456789 -+", "12+(). -", "255.00.1", "9 @.é\n+-7"])
def test_usual_shapes_are_those_of_the_plain_patterns(signs):
    pick = random.Random(signs)
    for _ in range(4000):
        text = "".join(pick.choice(signs) for _ in range(pick.randrange(40)))
        assert sorted(usual_spans(text), key=lambda s: (s[1], KINDS.index(s[0]))) == plain_spans(text), text


def test_other_shapes_are_found_in_unseen_lines_and_clean_lines_stay_clean():
    field, found = trained_field(), Counter()
    for text, spans in invented_lines(99, 1000):
        got = set(field.spans(text))
        found["right"] += len(got & set(spans))
        found["missed"] += len(set(spans) - got)
        found["wrong"] += len(got - set(spans))
    assert found["right"] > 500 and found["missed"] < 0.03 * found["right"] and found["wrong"] < 0.03 * found["right"]
    for text in ("born 12.03.1984, paid 1,234,567.89", "release 1.2.3.4567 of 2024-03-12 10:15:00", "order 20240312001", "look at example.com."):
        assert field.spans(text) == []


def test_the_best_set_of_spans_is_that_of_all_sets(monkeypatch):
    """The dynamic program against all ways to choose spans that lie apart."""
    pick = np.random.default_rng(3)
    monkeypatch.setattr(personal_data, "_traits", lambda text, start, end: [text[start:end]])
    text = "12 345 67 (890) 12"
    bounds, options = candidates(text, 0, len(text))
    for _ in range(30):
        weights = {text[bounds[i]:bounds[j]]: pick.normal(size=len(KINDS)) for i, j in options}
        best = max(sum(weights[text[bounds[i]:bounds[j]]].max() for i, j in some)
                   for n in range(4) for some in combinations(options, n) if all(a[1] <= b[0] for a, b in zip(some, some[1:])))
        got = SpanField(weights).spans(text)
        assert sum(weights[text[a:b]][KINDS.index(kind)] for kind, a, b in got) == pytest.approx(max(best, 0))


@pytest.mark.parametrize("part", ["7", "1234 5578 9", "a@b.c ", "@", "a", "ab:", "(at) ", "+1 ", "1.", "+1 (", "((("])
def test_no_text_takes_much_longer_than_its_length_tells(part):
    start = time.process_time()
    personal_spans(part * (60_000 // len(part)), trained_field())
    assert time.process_time() - start < 5


def test_digests_of_a_corpus(spark):
    folder = fresh_path(spark, "test")
    texts = [None, "a@b.org 10.0.0.1 +1 (743) 555-3824 4111 1111 1111 1111", "tel. (743) 555-3824, 10.0.0.1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in personal_data_in_corpus(spark, folder).collect()}
    for i, text in enumerate(texts):
        usual = plain_spans(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in usual)
        counts = Counter(s[0] for s in usual)
        assert got[i][:5] == (*(counts[k] for k in KINDS), hashlib.sha256(listed.encode()).hexdigest())
    assert got[2][5] == "phone:5:19,ip:21:29"


def test_columns_and_odd_texts(spark):
    texts = [None, "", "tel. (743) 555-3824, 10.0.0.1", "é 中 a@b.org", "tel. (743) 555-3824, 10.0.0.1"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, kind int")
    got = {r["doc_id"]: (r["kind"], [tuple(s) for s in r["personal_data"]]) for r in find_personal_data(docs).collect()}
    lines = [("phone", 5, 19, False), ("ip", 21, 29, True)]
    assert got == {0: (0, []), 1: (1, []), 2: (2, lines), 3: (3, [("email", 4, 11, True)]), 4: (4, lines)}
