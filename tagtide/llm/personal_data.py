"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

What has its usual shape is found by patterns. Addresses and numbers written in other ways ("anna (at) mail dot org",
"030 / 555 0199") are found by a semi-Markov conditional random field: it scores whole spans, by their digits, groups,
signs and the word before, and a dynamic program over spans of bounded length picks their bounds and kinds together.
The field learns from invented lines in which such spans, and dates, prices, versions and the like, are known.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from math import exp, inf, log1p
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.tables import table_path

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def usual_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers in their usual shape."""
    spans = [("email", *s) for s in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return spans


# ---------------------------------------------------------------- spans in other shapes

#: Spans of the random field have so many tokens (letters and digits, blanks or one sign) at most.
MOST_TOKENS = 24
#: Where such spans may lie: numbers with signs, hidden at signs and dots, groups between colons.
PLACES = re.compile(
    r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+"
    r"|[\[({]\x20?(?:at|AT|@|dot|DOT|\.)\x20?[\])}]|\x20@|@\x20|\x20(?:dot|DOT)\x20"
    r"|(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}+")
#: Characters around hidden signs that may belong to an address.
REACH = 60
TOKEN = re.compile(r"[^\W_]+|\s+|[\W_]")
#: Words that announce a kind, in a few languages.
CUES = {"phone": ("tel", "phone", "call", "fax", "mobil", "cell", "telefon", "llama", "appel"), "email": ("mail", "write", "contact", "correo"),
        "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"), "ip": ("ip", "host", "server", "addr")}
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./\x20-][01]?[0-9][./\x20-][0-3]?[0-9]|[0-3]?[0-9][./\x20-][0-3]?[0-9][./\x20-](?:19|20)?[0-9]{2}(?![0-9])|(?:19|20)[0-9]{2}\x20?-\x20?(?:19|20)[0-9]{2}")
_HIDDEN_AT = re.compile(r"([\[({]?)\x20?(?:\bat\b|@)", re.IGNORECASE)
_HIDDEN_DOT = re.compile(r"([\[({])\x20?(?:dot|\.)\x20?[\])}]|\bdot\b", re.IGNORECASE)


def _traits(text: str, start: int, end: int) -> list[str]:
    """What the random field knows of a span as a whole and of its surroundings."""
    span, before = text[start:end], text[max(0, start - 16):start].lower()
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    words = re.findall(r"[^\W\d_]+", before)[-2:]
    cue = next((kind for kind, starts in CUES.items() if any(w.startswith(starts) for w in words)), "none")
    signs = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", span))))
    near = text[max(0, start - 3):start].strip()[-1:] + " " + text[end:end + 3].strip()[:1]
    traits = ["any", f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}", f"signs {signs}", f"cue {cue}", f"first {span[0] if span[0] in '+(0' else ''}",
              f"{'one group' if len(groups) == 1 else 'groups'}, cue {cue}", f"sizes {' '.join(str(len(g)) for g in groups[:6])}"]
    tests = {"luhn": 12 <= len(digits) <= 19 and not re.search("[A-Za-z]", span) and passes_luhn(digits),
             "even groups": len(set(map(len, groups))) == 1, "date": _DATE.search(span), "number goes on": re.search("[0-9+(]", near),
             "colon beside": ":" in text[start - 1:start] + text[end:end + 1], "sign before": text[start - 1:start] in tuple("._%+-"),
             "joined to letters": text[start - 1:start].isalpha() or text[end:end + 1].isalpha(), "open bracket": span.count("(") != span.count(")"),
             "colons": span.count(":") >= 3, "hex letters": ":" in span and re.search("[a-fA-F]", span), "00": span.startswith("00")}
    traits += [name for name, holds in tests.items() if holds]
    if at := _HIDDEN_AT.search(span):
        traits.append(f"at {at[1]}, dot {'hidden' if _HIDDEN_DOT.search(span, at.end()) else 'plain' if '.' in span[at.end():] else 'none'}")
        traits.append(f"words before at {len(re.findall(r'[^ ]+', span[:at.start()]))}")
        tail = re.findall(r"[^\W_]+", re.split(r"\.|\bdot\b", span[at.end():])[-1])
        traits.append(f"words behind the last dot {min(len(tail), 3)}, {'short' if tail and len(tail[-1]) <= 4 else 'long'}")
    return traits


def candidates(text: str, start: int, end: int, taken: list[tuple[int, int]] = ()) -> tuple[list[int], list[tuple[int, int]]]:
    """Bounds of the tokens in a part of a text, and the spans (first, last bound) that can be personal data.

    They have 7 to 19 digits and no letters, or an at sign and a dot in some form, or groups between colons; none
    touches a stretch of `taken`, which are in order and apart.
    """
    tokens = list(TOKEN.finditer(text, start, end))
    bounds = [t.start() for t in tokens] + [tokens[-1].end()] if tokens else [start]
    held, k = [], bisect_right(taken, start, key=itemgetter(1))
    for t in tokens:
        while k < len(taken) and taken[k][1] <= t.start():
            k += 1
        held.append(k < len(taken) and taken[k][0] < t.end())
    found = []
    for i, first in enumerate(tokens):
        if held[i] or not (first[0].isalnum() or first[0] in "+("):
            continue
        digits = colons = 0
        letters = at = dot = False
        for j in range(i, min(i + MOST_TOKENS, len(tokens))):
            token = tokens[j][0]
            if held[j] or "\n" in token:
                break
            if token.isascii() and token.isdigit():
                digits += len(token)
            elif token.isalnum():
                letters = True
                dot |= at and token.lower() == "dot"
                at |= token.lower() == "at" and j > i
            else:
                colons += token == ":"
                dot |= at and token == "."
                at |= token == "@" and j > i
            if letters and not at and j - i > 8 and not colons:
                break
            if digits > 19 and not at and not colons:
                break
            if (token.isalnum() or token == ")") and (
                    (not letters and not at and not colons and 7 <= digits <= 19) or (at and dot and token.lower() not in ("at", "dot")) or (colons >= 3 and not at)):
                found.append((i, j + 1))
    return bounds, found


class SpanField:
    """A semi-Markov conditional random field: weights of (trait, kind); tokens outside of spans weigh nothing."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    def spans(self, text: str, taken: list[tuple[int, int]] = ()) -> list[tuple[str, int, int]]:
        """The most probable set of spans, none of which touches a taken stretch."""
        found, places = [], []
        for m in PLACES.finditer(text):
            reach = 0 if m[0][-1].isdigit() or ":" in m[0] else REACH
            start, end = max(0, m.start() - reach), min(len(text), m.end() + reach)
            if places and start <= places[-1][1]:
                places[-1][1] = max(end, places[-1][1])
            else:
                places.append([start, end])
        apart: list[tuple[int, int]] = []
        for a, b in sorted(taken):
            if apart and a < apart[-1][1]:
                apart[-1] = (apart[-1][0], max(b, apart[-1][1]))
            else:
                apart.append((a, b))
        for start, end in places:
            bounds, options = candidates(text, start, end, apart)
            if not options:
                continue
            best: list[tuple[float, int, str | None]] = [(0.0, 0, None)] + [(-inf, 0, None)] * (len(bounds) - 1)
            at = 0
            for i in range(len(bounds)):
                if i and best[i - 1][0] >= best[i][0]:
                    best[i] = (best[i - 1][0], i - 1, None)
                while at < len(options) and options[at][0] == i:
                    j = options[at][1]
                    scores = sum((self.weights[t] for t in _traits(text, bounds[i], bounds[j]) if t in self.weights), np.zeros(len(KINDS)))
                    kind = int(scores.argmax())
                    if best[i][0] + scores[kind] > best[j][0]:
                        best[j] = (best[i][0] + float(scores[kind]), i, KINDS[kind])
                    at += 1
            i = len(bounds) - 1
            while i:
                _, before, kind = best[i]
                if kind:
                    found.append((kind, bounds[before], bounds[i]))
                i = before
        return found


def invented_lines(seed: int, n: int) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Lines with known spans, all made up: personal data in unusual forms, and numbers and words that are none."""
    pick = random.Random(seed)

    def digits(form: str) -> str:
        return "".join(pick.choice("0123456789") if c == "9" else pick.choice("23456789") if c == "8" else c for c in form)

    def word(low: int = 2, high: int = 9) -> str:
        return "".join(pick.choice("aeiounrstlmdkbgh") for _ in range(pick.randint(low, high)))

    def card(between: str) -> str:
        while not passes_luhn(number := digits("8" + "9" * 15)):
            pass
        return between.join(number[i:i + 4] for i in range(0, 16, 4))

    def date() -> str:
        d, m, y = pick.randint(1, 28), pick.randint(1, 12), pick.randint(1950, 2039)
        return pick.choice([f"{y}-{m:02}-{d:02}", f"{d:02}.{m:02}.{y}", f"{m}/{d}/{y}", f"{y}/{m:02}/{d:02}", f"{d}.{m}.{y} - {d}.{m}.{y + 1}", f"{y} - {y + 3}"])

    phones = ["(899) 899-9999", "899-899-9999", "899.899.9999", "1-899-899-9999", "0089 89 9999999", "0089 899 999 9999", "089/9999999", "089 / 999 9999",
              "0899 999999", "+89 (0)89 / 9999-999", "089 99 99 99 99", "(089) 9999 9999"]
    plain = ["8.99.999.9999", "899,999,999.99", "8 999 999 999 999", "979-8-99-999999-9", "8999999999999999", "89999999", "899999999999", "8/9 99/99 9/99", "89.9999 99.9999", "89:99:99:99"]
    at = [" (at) ", "(at)", " [at] ", "[at]", " at ", " @ ", " {at} "]
    for _ in range(n):
        kind = pick.choice(["phone", "phone", "email", "card", "ip", None, None, None])
        size = pick.choice([(4,), (1, 2, 3), (2, 3, 4)])
        cue = pick.choice(CUES[kind]) if kind and pick.random() < 0.5 else pick.choice(CUES[pick.choice(KINDS)]) if pick.random() < 0.15 else word()
        if kind == "phone":
            span = digits(pick.choice(phones))
            if pick.random() < 0.15:
                span, cue = digits("0899999999"), pick.choice(CUES["phone"])
        elif kind == "email":
            mark = pick.choice(at)
            dot = pick.choice([" dot ", " (dot) ", "[dot]", " [.] "]) if mark == " at " else pick.choice([".", ".", " dot ", "(dot)"])
            span = f"{word()}{pick.choice(['', '.' + word(), digits('99')])}{mark}{word()}{dot}{pick.choice(['org', 'com', 'net', 'de', 'fr', 'io'])}"
        elif kind == "card":
            span = card(pick.choice([".", "/", "  ", " - "]))
        elif kind == "ip":
            span = ":".join(f"{pick.getrandbits(16):x}" for _ in range(pick.choice([4, 6, 8])))
        else:
            span = pick.choice([date(), date(), digits(pick.choice(plain)), digits(pick.choice(plain)), f"{word()} at {word()}.com", f"{word()} (at {word()}) {word()}. {word()}",
                                f"{word()} dot {word()}", pick.choice([" ", ", ", "  "]).join(digits("8999"[:pick.choice(size)]) for _ in range(pick.randint(5, 12)))])
        before = " ".join([*(word() for _ in range(pick.randint(0, 4))), cue]) + pick.choice([" ", ": ", " (" if kind is None else " "])
        yield before + span + pick.choice([". ", ", ", " ", " "]) + " ".join(word() for _ in range(pick.randint(0, 4))), \
            [(kind, len(before), len(before) + len(span))] if kind else []


def _log_add(a: float, b: float) -> float:
    low, high = (a, b) if a < b else (b, a)
    return high if low == -inf else high + log1p(exp(low - high))


def train_field(lines: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 60, decay: float = 0.02) -> SpanField:
    """Weights that make the known spans of the lines probable, by gradient steps on their likelihood."""
    number: dict[str, int] = {"": 0}
    traits, owners, wanted = [], [], []
    for text, spans in lines:
        bounds, options = candidates(text, 0, len(text))
        first = len(traits)
        for i, j in options:
            traits.append([number.setdefault(t, len(number)) for t in _traits(text, bounds[i], bounds[j])])
            wanted.append([(kind, bounds[i], bounds[j]) in spans for kind in KINDS])
        owners.append((len(bounds), first, options))
    wide = max(map(len, traits))
    table = np.array([t + [0] * (wide - len(t)) for t in traits])
    target = np.array(wanted, float)
    weights, squares = np.zeros((len(number), len(KINDS))), np.full((len(number), len(KINDS)), 1e-6)
    for _ in range(steps):
        scores = weights[table].sum(axis=1)
        top = scores.max(axis=1, keepdims=True)
        of_kind = np.exp(scores - top)
        total = (top + np.log(of_kind.sum(axis=1, keepdims=True))).ravel().tolist()
        chance = np.zeros(len(table))
        for n, first, options in owners:  # sums over all ways to part a line, up to and from each bound
            left, right = [0.0] + [-inf] * (n - 1), [-inf] * (n - 1) + [0.0]
            at = 0
            for i in range(n):
                if i:
                    left[i] = _log_add(left[i], left[i - 1])
                while at < len(options) and options[at][0] == i:
                    left[options[at][1]] = _log_add(left[options[at][1]], left[i] + total[first + at])
                    at += 1
            for i in range(n - 2, -1, -1):
                right[i] = _log_add(right[i], right[i + 1])
                while at and options[at - 1][0] == i:
                    at -= 1
                    right[i] = _log_add(right[i], right[options[at][1]] + total[first + at])
            for k, (i, j) in enumerate(options, first):
                chance[k] = exp(left[i] + total[k] + right[j] - left[-1])
        error = target - chance[:, None] * of_kind / of_kind.sum(axis=1, keepdims=True)
        gradient = -decay * weights
        np.add.at(gradient, table, error[:, None, :])
        gradient[0] = 0
        squares += gradient ** 2
        weights += gradient / np.sqrt(squares)
    return SpanField({name: weights[i] for name, i in number.items() if i})


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    """The field that learned from 2,000 invented lines; the same in every session."""
    return train_field(list(invented_lines(1, 2000)))


def personal_spans(text: str | None, field: SpanField) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points of all personal data, by start and kind; spans of usual shape come with True."""
    if not text:
        return []
    usual = usual_spans(text)
    spans = [(*s, True) for s in usual] + [(*s, False) for s in field.spans(text, [s[1:] for s in usual])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int,usual:boolean>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "personal_data") -> DataFrame:
    """Add array column `out` with kind, start, end of each span, and whether it has the usual shape.

    All rows and other columns stay; null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_field())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "usual")
        return pa.array([[dict(zip(names, s)) for s in personal_spans(t.as_py(), shared.value)] for t in texts], kind)

    return docs.withColumn(out, spans(F.col(text_col)))


def personal_data_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of spans in their usual shape, a digest of them, and all spans.

    A span is written kind:start:end; spans are comma-joined by start, then kind.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, out="found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["usual"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    usual = F.filter("found", lambda s: s["usual"])
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
