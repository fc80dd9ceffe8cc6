"""Audits of codes, evidence for tags, outside corpora and themes. All texts and tags are invented."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tagtide.functions.latest import latest_comments
from tagtide.operators import keywords, themes
from tagtide.operators.models import ModelStore, score_records
from tagtide.plans import jobs
from tagtide.session import fresh_path
from tagtide.sources.tables import CODED_ANSWERS, COMMENTS, Tables


def _tables(spark, rows):
    """Comments and answers from (uid, text, tags)."""
    both = spark.createDataFrame(rows, "uid bigint, text string, tags string").withColumn("t", F.timestamp_seconds(F.lit(0)))
    comments = both.selectExpr("uid", "text", "'' as tags", "1L as survey_id", "t as received_at").select(COMMENTS.names)
    return comments, both.selectExpr("uid", "tags", "1L as coder_id", "t as coded_at").select(CODED_ANSWERS.names)


def test_audited_codes_come_from_the_other_records(spark):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(["sweet", "sour", "good", "x"] if i % 2 else ["cheap", "dear", "good", "x"], k=6)),
             "taste" if i % 2 else "price, odd") for i in range(60)]
    rows[7] = (7, rows[7][1], "price")  # a mistake
    rows += [(100, None, None), (101, "", "taste")]
    got = {(r["uid"], r["tag"]): r for r in keywords.audit_codes(*_tables(spark, rows)).collect()}
    assert {t for _, t in got} == {"taste", "price", "odd"} and len(got) == 62 * 3
    assert {k for k, r in got.items() if r["suspect"] and k[0] < 60 and k[1] != "odd"} == {(7, "taste"), (7, "price")}

    words = {u: set((text or "").split()) for u, text, _ in rows}
    tags = {u: {x.strip() for x in (t or "").split(",")} for u, _, t in rows}
    for (uid, tag), r in list(got.items())[::9]:
        others = [u for u in words if u != uid]
        n1 = sum(tag in tags[u] for u in others)
        odds = math.log((n1 + 1) / (len(others) - n1 + 1))
        for w in words[uid]:
            a, b = (sum(w in words[u] and (tag in tags[u]) == has for u in others) for has in (True, False))
            odds += math.log((a + 1) / (n1 + 2)) - math.log((b + 1) / (len(others) - n1 + 2))
        assert r["proba"] == pytest.approx(1 / (1 + math.exp(-odds))) and r["y"] == (tag in tags[uid])

    changed = [(u, text, "taste" if u == 20 else t) for u, text, t in rows]
    again = {(r["uid"], r["tag"]): r["proba"] for r in keywords.audit_codes(*_tables(spark, changed)).collect()}
    assert all(again[20, tag] == pytest.approx(got[20, tag]["proba"], abs=1e-12) for tag in ("taste", "price", "odd"))



def test_audit_deals_words_by_record_before_tags_are_listed(spark):
    records = spark.createDataFrame([(1, ["a"], ["x", "y"]), (2, [], ["x"])], "uid bigint, tags array<string>, words array<string>")
    words = spark.createDataFrame([("x", 2, {"a": 1}), ("y", 1, {"a": 1})], "word string, n_word bigint, n_by_tag map<string,bigint>")
    odds = keywords._odds(records, words, F.array(F.struct(F.lit("a").alias("tag"), F.lit(1).alias("n_tag"))), 2)
    plan = odds._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(uid#" in plan
    assert not re.search(r"hashpartitioning\(uid#\d+L?, tag#", plan)  # sums of every record in every task
    assert sorted((r["uid"], r["tag"], r["y"]) for r in odds.collect()) == [(1, "a", 1), (2, "a", 0)]


def test_evidence_is_the_best_sentence_and_agrees_with_whole_texts(spark, sf001):
    jobs.train_tag_models(spark, sf001, folder := fresh_path(spark, "models"))
    models, t = ModelStore(spark, folder).load_round(1, 3), Tables(spark, sf001)
    rows = jobs.tag_evidence(spark, sf001, folder).collect()
    whole = {(r["uid"], r["tag"]): r["proba"] for r in score_records(latest_comments(t.comments).select("uid", "text"), models).collect()}
    cut = {(r["uid"], r["pos"]): r["sentence"] for r in jobs.sentences(spark, sf001).collect()}
    owners = {uid for uid, _ in cut}
    assert {(r["uid"], r["tag"]) for r in rows} == {k for k, p in whole.items() if p > 0.6 and k[0] in owners}
    wanted = spark.createDataFrame([(i, s) for i, s in enumerate(sorted(set(cut.values())))], "uid bigint, text string")
    alone = {(r["text"], r["tag"]): r["proba"] for r in score_records(wanted, models).join(wanted, "uid").collect()}
    of = {}
    for (uid, pos), sentence in cut.items():
        of.setdefault(uid, []).append((pos, sentence))
    for r in rows:
        best = max(of[r["uid"]], key=lambda s: (alone[s[1], r["tag"]], -s[0]))
        assert (r["pos"], r["sentence"]) == best and r["sentence_proba"] == alone[best[1], r["tag"]]
        assert r["proba"] == whole[r["uid"], r["tag"]] and r["n_sentences"] == len(of[r["uid"]])


def test_themes_part_records_by_their_words(spark):
    pick = random.Random(6)
    lists = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    rows = [(i, pick.choices(lists[i % 2], k=pick.randint(3, 12))) for i in range(1000)] + [(5000, []), (5001, lists[0][:5]), (5002, lists[0][4::-1])]
    found, words = themes.find_themes(spark.createDataFrame(rows, "uid bigint, tokens array<string>"), 2)
    got = {r["uid"]: (r["theme"], r["weight"]) for r in found.collect()}
    assert len(got) == 1002 and got[5001] == got[5002]
    first = sum(got[i][0] == i % 2 for i in range(1000))
    assert max(first, 1000 - first) >= 900
    assert {len({r["word"][0] for r in words.collect() if r["theme"] == theme}) for theme in (0, 1)} == {1}


def test_themes_count_the_words_once_for_all_steps(spark, monkeypatch):
    kept, fit = [], themes.LDA.fit
    monkeypatch.setattr(themes.LDA, "fit", lambda self, rows: kept.append(rows.storageLevel.useMemory) or fit(self, rows))
    records = spark.createDataFrame([(i, ["red", "green"] if i % 2 else ["salt", "sugar"]) for i in range(20)], "uid long, tokens array<string>")
    assert themes.find_themes(records, k=2, steps=3)[0].count() == 20
    assert kept == [True]
