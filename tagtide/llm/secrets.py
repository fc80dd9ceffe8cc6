"""Finding credentials in text: known shapes, and strings whose characters are too random for words.

Known shapes are assignments to password-like names, cloud access keys and long hexadecimal strings.
Beyond them, every long run of key characters is a candidate: a window slides over it, and the Shannon
entropy of the characters inside is kept up to date by one count up and one count down. Windows above the
bound of their alphabet make a span, unless the candidate is on the allow-list. Of a candidate that a known shape
touches, the parts outside it are searched.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice, takewhile
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.tables import table_path

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Alphabets of keys with the entropy, in bits per character, from which a window counts as random: what 99 % of
#: windows of random characters from 16, 32, 36 and 64 different ones reach. Runs of upper-case letters and digits
#: count as base32, which uses 32 of them.
ALPHABETS = ((re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 2.9), (re.compile(r"[A-Z0-9]{20,}"), 3.34),
             (re.compile(r"[a-z0-9]{20,}"), 3.4), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.64))
#: Strings that are never secrets: words and numbers joined by signs, a word with numbers at its ends, and UUIDs.
ALLOWED = (
    re.compile(r"[0-9]*(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*"),
    re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?(?:[+/_=-]++(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?)*"),
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
)

_C_LOG_C = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_part(text: str, least_bits: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the end of the last window whose characters have `least_bits` of entropy each."""
    counts = Counter(text[:window])
    total = sum(_C_LOG_C[c] for c in counts.values())
    most = window * (log2(window) - least_bits) + 1e-9
    first = last = 0 if total <= most else None
    for end in range(window, len(text)):
        gone, new = text[end - window], text[end]
        if gone != new:
            total += _C_LOG_C[counts[gone] - 1] - _C_LOG_C[counts[gone]]
            counts[gone] -= 1
            total += _C_LOG_C[counts[new] + 1] - _C_LOG_C[counts[new]]
            counts[new] += 1
        if total <= most:
            last = end - window + 1
            first = last if first is None else first
    return None if first is None else (first, last + window)


def is_allowed(text: str) -> bool:
    return any(p.fullmatch(text) for p in ALLOWED)


def random_span(text: str) -> tuple[int, int] | None:
    """From the first to the end of the last random window of a string of key characters, by any alphabet."""
    first = len(text) - len(text.lstrip("="))  # a key can end with this sign, not begin with it
    found = []
    if not is_allowed(text):
        for chars, bits in ALPHABETS:
            for run in chars.finditer(text, first):
                if not is_allowed(run[0]) and (part := random_part(run[0], bits)):
                    found.append((run.start() + part[0], run.start() + part[1]))
    return (min(a for a, _ in found), max(b for _, b in found)) if found else None


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and kind; none for a null text."""
    if not text:
        return []
    spans, lower = [], text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, passed = sorted(s[1:] for s in spans), 0
    for m in CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][1] <= m.start():
            passed += 1
        if is_allowed(m[0]):
            continue
        start = m.start()
        inside = takewhile(lambda k: k[0] < m.end(), islice(known, passed, None))
        for a, b in [*(k for k in inside if m.start() < k[1]), (m.end(), m.end())]:
            if found := random_span(text[start:a]):
                spans.append(("entropy", start + found[0], start + found[1]))
            start = max(start, b)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str | Column) -> Column:
    """Column of secret spans (kind, start, end) of a text column; empty for null texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts], kind)

    return spans(text)


def mask_secrets(text: str | Column, mask: str = "<secret>") -> Column:
    """The text column with every secret replaced by `mask`; spans that overlap are masked as one."""
    def masked(t: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in secret_spans(t):
            if start >= at:
                parts += [t[at:start], mask]
            at = max(at, end)
        return "".join(parts) + t[at:] if at else t

    @F.arrow_udf("string")
    def masks(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return masks(text)


def secrets_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, a digest of their spans, and all spans.

    A span is written kind:start:end; spans are comma-joined by start, then kind.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", find_secrets("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
