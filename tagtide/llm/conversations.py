"""Repairing the order of speakers in conversations at the least cost, with an audit of every edit.

A repaired conversation is one system turn or none, then user and assistant in turns, the assistant last.
Blank and repeated turns have to go. Every turn is kept, given another role or deleted, and empty turns can be
inserted; an audit is the sequence of these edits by their initials (K, R, D, I).

The cheapest audit comes from a dynamic program over the turns. Its unfinished audits are a tree of shared
prefixes: one edit is one node that points to its parent and to one ancestor further up. Audits that cost the
same are compared at their first difference, found by hashes of prefixes on the way up.

Only a code and a digest of each turn meet in one task per conversation; the texts join the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Which initials may follow the last one of a repaired conversation, and the role that an edit can give there.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
LAWFUL_PAIRS = {"su", "ua", "au"}

_WHITE = r"\x20\x09-\x0D"


class AuditTree:
    """Audits as nodes of a tree; node 0 is the empty audit.

    `far` is an ancestor at a distance that doubles as in binary lifting and depends on the depth alone, so that
    two nodes of equal depth climb together in logarithmic time.
    """

    def __init__(self, modulus: int = (1 << 61) - 1) -> None:
        self.modulus = modulus
        self.parent, self.far, self.depth, self.hash, self.edit = [0], [0], [0], [0], [""]

    def add(self, parent: int, edit: str) -> int:
        depth, far = self.depth, self.far[parent]
        doubles = depth[parent] - depth[far] == depth[far] - depth[self.far[far]]
        self.parent.append(parent)
        self.far.append(self.far[far] if doubles else parent)
        depth.append(depth[parent] + 1)
        self.hash.append((self.hash[parent] * 1_000_003 + ord(edit)) % self.modulus)
        self.edit.append(edit)
        return len(self.edit) - 1

    def spelled(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.parent[node]
        return "".join(reversed(edits))

    def _same(self, a: int, b: int) -> bool:
        """Whether two nodes with equal hashes are equal audits. Shared prefixes are one node."""
        return a == b or self.spelled(a) == self.spelled(b)

    def comes_first(self, one: int, other: int) -> bool:
        """Whether audit `one` is less than `other` in ASCII order."""
        depth, parent, far, hashes = self.depth, self.parent, self.far, self.hash
        a, b = (one, other) if depth[one] >= depth[other] else (other, one)
        while depth[a] > depth[b]:
            a = far[a] if depth[far[a]] >= depth[b] else parent[a]
        if depth[one] < depth[other]:
            a, b = b, a
        if hashes[a] == hashes[b]:
            if self._same(a, b):
                return depth[one] < depth[other]
        else:
            while hashes[parent[a]] != hashes[parent[b]]:
                a, b = (far[a], far[b]) if hashes[far[a]] != hashes[far[b]] else (parent[a], parent[b])
            if self._same(parent[a], parent[b]):
                return self.edit[a] < self.edit[b]
        return self.spelled(one) < self.spelled(other)


def cheapest_audit(turns: Iterable[tuple[str, bool, bool]], tree: AuditTree | None = None) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, ties by the least audit in ASCII order.

    A turn is (initial of its role, whether it has to go, whether its text breaks off).
    """
    tree = tree or AuditTree()

    def offer(ends: dict[str, tuple[int, int]], last: str, cost: int, node: int, edit: str) -> bool:
        if last in ends:
            if cost > ends[last][0]:
                return False
            new = tree.add(node, edit)
            if cost == ends[last][0] and not tree.comes_first(new, ends[last][1]):
                return False
        else:
            new = tree.add(node, edit)
        ends[last] = (cost, new)
        return True

    def with_inserts(ends: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        open_ends = list(ends)
        for last in open_ends:
            cost, node = ends[last]
            given = GIVEN_ROLE[last][0]
            if offer(ends, given, cost + INSERT_COST, node, "I"):
                open_ends.append(given)
        return ends

    ends = {"": (0, 0)}
    for initial, has_to_go, breaks_off in turns:
        before, ends = with_inserts(ends), {}
        extra = TRUNCATED_COST if breaks_off else 0
        for last, (cost, node) in before.items():
            offer(ends, last, cost + DELETE_COST, node, "D")
            if not has_to_go:
                if initial and initial in FOLLOWS[last]:
                    offer(ends, initial, cost + extra, node, "K")
                offer(ends, GIVEN_ROLE[last][0], cost + RELABEL_COST + extra, node, "R")
    ends = with_inserts(ends)
    cost, node = ends.get("", ends["a"])
    if ends["a"][0] < cost or (ends["a"][0] == cost and tree.comes_first(ends["a"][1], node)):
        cost, node = ends["a"]
    return cost, tree.spelled(node)


def _audited(turns: list[tuple]) -> dict:
    """Faults, audit and repaired turns of one conversation from (turn, initial, key, blank, truncated) in order."""
    seen, faults, codes = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, initial, key, blank, truncated in turns:
        fault = "blank" if blank else "duplicate" if key in seen else "truncated" if truncated else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        codes.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_audit(codes)
    repaired, last, at = [], "", 0
    for edit in audit:
        if edit in "KR":
            repaired.append({"key": turns[at][2], "new_role": GIVEN_ROLE[last] if edit == "R" else None})
        elif edit == "I":
            repaired.append({"key": None, "new_role": GIVEN_ROLE[last]})
        if edit != "D":
            last = turns[at][1] if edit == "K" else GIVEN_ROLE[last][0]
        at += edit != "I"
    numbers = sorted({t[0] for t in turns if t[0] is not None})
    initials = [t[1] for t in turns]
    return {"gaps": numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in LAWFUL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": repaired}


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conversation, its rows without it) from rows that stand together."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conversation, group in groupby(rows, itemgetter(0)):
        yield conversation, (row[1:] for row in group)


def _turn_key(conv_col: str, role: Column, text: Column) -> Column:
    """Digest that only turns of one conversation with the same role and text share."""
    parts = [F.coalesce(F.col(conv_col).cast("string"), F.lit("-")), role]
    return F.unhex(F.sha2(F.concat(*[F.concat(F.length(p), F.lit(":"), p) for p in parts], text), 256))


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest audit and what it leaves.

    Columns: `conv_col`, gaps (turn numbers that are missing between the first and the last), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbouring roles that don't follow each other), cost, audit,
    repaired (per remaining turn its key and its new role, if any). Turns are taken by number, those without one
    first, turns of one number by role and text digest. Null roles and texts are one blank; turns without a
    conversation are one conversation. Other columns are ignored; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    end = F.regexp_extract(text, f"([^{_WHITE}])[{_WHITE}]*+\\z", 1)
    codes = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
                         F.substring(role, 1, 1).alias("initial"), _turn_key(conv_col, role, text).alias("key"),
                         (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"))
    kind = turns.schema[conv_col].dataType
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([T.StructField("conversation", kind), *(T.StructField(n, T.LongType()) for n in numbers),
                           T.StructField("audit", T.StringType()),
                           T.StructField("repaired", T.ArrayType(T.StructType([
                               T.StructField("key", T.BinaryType()), T.StructField("new_role", T.StringType())])))])

    arrow = to_arrow_schema(schema)

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"conversation": c, **_audited(list(group))} for c, group in _by_conversation(batches))
        for some in batched(found, 500):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    ordered = codes.repartition("conversation").sortWithinPartitions("conversation", "turn", "initial", "key")
    return ordered.mapInArrow(audits, schema).withColumnRenamed("conversation", conv_col)


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(conversation, place from 0, role, text) of the repaired conversations; inserted turns have empty texts."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    texts = (turns.select(_turn_key(conv_col, role, text).alias("key"), role.alias("old_role"), text.alias("old_text"))
             .dropDuplicates(["key"]))
    left = audits.select(conv_col, F.posexplode("repaired").alias("place", "r"))
    return left.join(texts, left["r.key"] == texts["key"], "left").select(
        conv_col, "place", F.coalesce("r.new_role", "old_role").alias("role"), F.coalesce("old_text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation, written as `role:text` lines in order of `place`. Texts only pass through."""
    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType), T.StructField("sha256", T.StringType())])

    arrow = to_arrow_schema(schema)

    def digest(lines: Iterator[tuple[int, str, str]]) -> str:
        found, between = hashlib.sha256(), ""
        for _, role, text in lines:
            found.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
            between = "\n"
        return found.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(({conv_col: c, "sha256": digest(lines)} for c, lines in _by_conversation(batches)), 500):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    ordered = turns.select(conv_col, "place", "role", "text").repartition(conv_col).sortWithinPartitions(conv_col, "place")
    return ordered.mapInArrow(digests, schema)
