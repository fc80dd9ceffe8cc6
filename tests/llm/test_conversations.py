"""Conversation repair against all possible edits of small conversations. All turns are made up for these tests."""

import hashlib
import re
from itertools import product

import pytest

from tagtide.llm.conversations import AuditTree, audit_conversations, cheapest_audit, conversation_digests, repaired_turns

LAWFUL = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_repair(turns, inserts):
    """(cost, audit) of every lawful edit sequence with at most `inserts` inserted turns."""
    def options(turn):
        initial, has_to_go, breaks_off = turn
        extra = 5 * breaks_off
        yield "D", "", 2
        if not has_to_go:
            yield "K", initial or "?", extra
            yield from (("R", role, 1 + extra) for role in "ua")

    for n in range(inserts + 1):
        for places in product(range(len(turns) + 1), repeat=n):
            if list(places) != sorted(places):
                continue
            slots = []
            for i in range(len(turns) + 1):
                slots += [[("I", "u", 5), ("I", "a", 5)]] * places.count(i)
                slots += [list(options(turns[i]))] if i < len(turns) else []
            for edits in product(*slots):
                if LAWFUL.fullmatch("".join(e[1] for e in edits)):
                    yield sum(e[2] for e in edits), "".join(e[0] for e in edits)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3, 1])
def test_audits_are_the_cheapest_and_least_whatever_the_hashes(modulus):
    kinds = [("u", False, False), ("a", False, False), ("s", False, False), ("t", False, False), ("u", True, False), ("a", False, True)]
    for n in range(4):
        for turns in product(kinds, repeat=n):
            assert cheapest_audit(turns, AuditTree(modulus)) == min(every_repair(turns, 2)), turns


def test_long_conversations_compare_like_plain_strings():
    tree, nodes, texts = AuditTree(), [0], [""]
    for i in range(1, 2000):
        parent = (i * 7919) % i if i % 3 else i - 1
        nodes.append(tree.add(nodes[parent], "DIKR"[i * i % 4]))
        texts.append(texts[parent] + "DIKR"[i * i % 4])
    for i in range(0, 1999, 7):
        for j in range(0, 1999, 131):
            assert tree.comes_first(nodes[i], nodes[j]) == (texts[i] < texts[j])


def test_repaired_texts_and_faults(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello!", "x"), (1, 5, "user", "And", "x"),
            (2, None, None, None, "x"), (2, 3, "system", "Be kind.", "x"), (2, 3, "user", "Why?", "x"), (2, 4, "user", "So.\n", "x"),
            (3, 1, "", " \t", "x"), (None, 1, "user", "Lost.", "x"), (None, 2, "assistant", "Found.", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string")
    audits = audit_conversations(turns)
    got = {r["conv_id"]: r.asDict() for r in audits.drop("repaired").collect()}
    keys = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [got[1][k] for k in keys] == [2, 0, 1, 1, 1, 4, "KDKD"]
    assert [got[2][k] for k in keys] == [0, 1, 0, 0, 2, 3, "DKKR"]
    assert [got[3][k] for k in keys] == [0, 1, 0, 0, 0, 2, "D"]
    assert [got[None][k] for k in keys] == [0, 0, 0, 0, 0, 0, "KK"]
    left = repaired_turns(turns, audits)
    texts = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in left.collect()}
    assert texts == {(1, 0): ("user", "Hi."), (1, 1): ("assistant", "Hello!"), (2, 0): ("system", "Be kind."),
                     (2, 1): ("user", "Why?"), (2, 2): ("assistant", "So.\n"), (None, 0): ("user", "Lost."), (None, 1): ("assistant", "Found.")}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(left).collect()}
    assert digests[2] == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:So.\n").hexdigest()


def test_an_empty_table_gives_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn bigint, role string, text string")
    audits = audit_conversations(turns)
    assert audits.count() == 0 and repaired_turns(turns, audits).count() == 0
