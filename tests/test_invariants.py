"""Checks for jobs without a reference query: brute-force versions, round trips and invariants."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tagtide.functions import ordinal
from tagtide.functions.ordinal import position_within
from tagtide.functions.tags import parse_tags
from tagtide.functions.text import FILTER_CHARS, tokenize
from tagtide.operators import joins, logs, metrics, sampling, text
from tagtide.operators.models import ModelStore, TrainParams, fit_and_save, score_records, train_tag_models
from tagtide.plans import jobs
from tagtide.session import fresh_path
from tagtide.sources.exchange import RecordSchemaError, canonical_form
from tagtide.sources.tables import Tables

PY_WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def py_tags(s):
    if s is None:
        return []
    out = []
    for p in s.split(","):
        p = p.strip(PY_WS)
        if p and p not in out:
            out.append(p)
    return out


def py_tokens(s):
    if s is None:
        return []
    low = s.lower()
    for ch in FILTER_CHARS:
        low = low.replace(ch, " ")
    return [w for w in low.split(" ") if w]


def brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_tag_parsing_matches_python(spark, odd):
    rows = Tables(spark, odd).comments.select("tags", parse_tags("tags").alias("p")).collect()
    for r in rows:
        assert list(r["p"]) == py_tags(r["tags"]), r["tags"]


def test_tokenizer_matches_python(spark, odd):
    rows = Tables(spark, odd).comments.select("text", tokenize("text").alias("t")).collect()
    for r in rows:
        assert list(r["t"]) == py_tokens(r["text"])


def test_position_within_hot_group(spark):
    rnd = random.Random(3)
    data = [Row(g=("hot" if i % 3 == 0 else f"g{i % 7}") if i % 11 else None, k=rnd.randint(0, 50)) for i in range(600)]
    df = spark.createDataFrame(data, "g string, k int")
    got = position_within(df, ["g"], ["k"], out="pos", num_partitions=5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["k"], r["pos"]))
    for g, items in by_group.items():
        ks = [k for k, _ in sorted(items, key=lambda x: x[1])]
        assert sorted(p for _, p in items) == list(range(len(items)))
        assert ks == sorted(ks), g


def test_exact_auc_matches_brute_force_with_ties(spark):
    rnd = random.Random(5)
    rows = [("r", 1, "t", "test", round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    rows += [("r", 2, "t", "test", 0.5, 1)]  # one class only in this group
    df = spark.createDataFrame(rows, "run_id string, round_id int, tag string, split string, proba double, y int")
    got = {r["round_id"]: r["auc"] for r in metrics.roc_auc(df, buckets=4).collect()}
    want = brute_auc([(p, y) for _, rd, _, _, p, y in rows if rd == 1])
    assert math.isclose(got[1], want, rel_tol=1e-12)
    assert got[2] is None


def test_binned_auc_close_to_exact(spark, sf001):
    rows = metrics.evaluation_rows(*[getattr(Tables(spark, sf001), t) for t in ("round_scores", "round_labels", "coded_answers")])
    exact = {tuple(r[:4]): r["auc"] for r in metrics.roc_auc(rows).collect()}
    binned = {tuple(r[:4]): r["auc"] for r in metrics.roc_auc_binned(rows).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        if v is None:
            assert binned[k] is None
        else:
            assert abs(binned[k] - v) <= 0.002 * v


def test_approx_distinct_words_within_five_percent(spark, sf001):
    got = {r["survey_id"]: (r["n_docs"], r["n_words"]) for r in jobs.approx_distinct_words(spark, sf001).collect()}
    toks = jobs._tokens(spark, sf001).join(
        Tables(spark, sf001).comments.groupBy("uid").agg(F.max(F.struct("received_at", "text", "tags", "survey_id")).alias("r"))
        .select("uid", "r.survey_id"), "uid")
    exact = {r["survey_id"]: (r["d"], r["w"]) for r in toks.groupBy("survey_id").agg(
        F.countDistinct("uid").alias("d"), F.size(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias("w")).collect()}
    assert got.keys() == exact.keys()
    for s, (d, w) in exact.items():
        assert got[s][0] == d
        assert abs(got[s][1] - w) <= 0.05 * max(w, 1)


def test_models_train_save_reload_and_score(spark, sf001):
    t = Tables(spark, sf001)
    labels = t.round_labels.filter("round_id = 3")
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    summary = train_tag_models(labels, t.comments, store, 1, 3, TrainParams()).collect()
    assert 1 <= len(summary) <= 3
    for r in summary:
        assert r["status"] in ("trained", "skipped")
        assert r["n_pos"] + r["n_neg"] == labels.select("uid").distinct().count()
        if r["status"] == "trained":
            assert 0.0 <= r["holdout_auc"] <= 1.0
    models = store.load_round(1, 3)
    assert set(models.tags) == {r["tag"] for r in summary if r["status"] == "trained"}
    recs = spark.createDataFrame([(1, "great taste!"), (2, None), (3, "   ")], "uid long, text string")
    a = score_records(recs, models).collect()
    b = score_records(recs, models).collect()
    assert len(a) == 3 * len(models.tags)
    assert sorted(a) == sorted(b)
    for r in a:
        assert 0.0 <= r["proba"] <= 1.0 and r["label"] == int(r["proba"] > 0.6)
    blank = {r["tag"]: r["proba"] for r in a if r["uid"] == 2}
    assert blank == {r["tag"]: r["proba"] for r in a if r["uid"] == 3}


def test_sampling_strict_modes(spark, sf001):
    pop = spark.range(5).withColumnRenamed("id", "uid")
    with pytest.raises(sampling.SampleError):
        sampling.sample_random(pop, 6, 7)
    assert sampling.sample_random(pop, 5, 7).count() == 5
    clustered = spark.createDataFrame([(i, 0 if i < 9 else 1) for i in range(10)], "uid long, cluster int")
    with pytest.raises(sampling.SampleError):
        sampling.sample_by_cluster(clustered, 6, 7, strict=True)
    got = sampling.sample_by_cluster(clustered, 6, 7).collect()
    assert len(got) == 6 and sum(r["cluster"] for r in got) == 1


def test_same_sample_with_one_and_many_partitions(spark, sf001):
    pop = Tables(spark, sf001).comments.select("uid")
    a = [r["uid"] for r in sampling.sample_random(pop.repartition(1), 30, 7).collect()]
    b = [r["uid"] for r in sampling.sample_random(pop.repartition(16), 30, 7).collect()]
    assert sorted(a) == sorted(b)


def test_canonical_form_requires_key_and_text(spark):
    df = spark.createDataFrame([(1, "a")], "uid long, text string")
    assert canonical_form(df).collect() == [Row(Text="a", UID=1, Tags="")]
    with pytest.raises(RecordSchemaError):
        canonical_form(df.drop("text"))


def test_attach_labels_strict(spark, sf001):
    coded = Tables(spark, sf001).coded_answers
    sample = spark.createDataFrame([(1, -5)], "run_id long, uid long")
    out = joins.attach_labels(sample, coded).collect()
    assert out[0]["missing"] and out[0]["tags"] is None and out[0]["n_answers"] == 0
    with pytest.raises(joins.LabelError):
        joins.attach_labels(sample, coded, strict=True)


def test_connector_units_cut_at_conjunctions(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "Tasty, but too pricey and my dog hated it. However it shipped fast"),
                                (2, None), (3, "no connectors here")], "uid long, text string")
    df = df.withColumn("tags", F.lit(None).cast("string")).withColumn("survey_id", F.lit(1).cast("long")) \
           .withColumn("received_at", F.current_timestamp())
    from tagtide.operators.text import connector_units
    got = {(r["uid"], r["pos"]): r["unit"] for r in connector_units(df).collect()}
    assert [got[k] for k in sorted(k for k in got if k[0] == 1)] == ["Tasty", "too pricey", "my dog hated it",
                                                                     "it shipped fast"]
    assert got[(3, 0)] == "no connectors here"
    assert not any(k[0] == 2 for k in got)


def test_train_word_vectors_deterministic(spark, sf001):
    a = {r["word"]: list(r["vector"]) for r in jobs.train_word_vectors(spark, sf001).collect()}
    b = {r["word"]: list(r["vector"]) for r in jobs.train_word_vectors(spark, sf001).collect()}
    counts = {r["word"]: r["n"] for r in jobs.word_counts(spark, sf001).collect()}
    assert set(a) == {w for w, n in counts.items() if n >= 5}
    assert a == b
    assert all(len(v) == 300 and all(math.isfinite(x) for x in v) for v in a.values())


def test_word_counts_hold_one_entry_per_word(spark):
    tokens = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a"]), (3, [])], "uid bigint, tokens array<string>")
    counts = text.word_counts(tokens)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 3, 2), ("b", 1, 1)]
    assert "keys=[uid" not in counts._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf001):
    p = jobs.scored_positives(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<run_id:bigint,round_id:int,tag:string,proba:double>" in p
    assert os.path.isdir(sf001)


def test_read_log_files_numbers_lines_per_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up log lines for the test.
    files = {"a.log": ["2026-01-01 00:00:00,000: INFO:: start", "", "2026-01-01 00:00:05,000: ERROR:: boom"],
             "b.log": ["2026-01-02 00:00:00,000: DEBUG:: x"]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    from tagtide.sources.exchange import read_log_files
    got = sorted((os.path.basename(r["file"]), r["line_no"], r["line"]) for r in read_log_files(spark, folder).collect())
    want = sorted((n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_large_draws_match_the_top_n_plan(spark, sf001, monkeypatch):
    keys = Tables(spark, sf001).comments.select("uid")
    small = {r["uid"] for r in sampling.sample_keys_by_hash(keys, 500, 7).collect()}
    pop = keys.distinct().withColumn("cluster", (F.col("uid") % 3).cast("int"))
    strat = sorted(tuple(r) for r in sampling.sample_by_cluster(pop, 90, 7).collect())
    monkeypatch.setattr(ordinal, "TOP_N_LIMIT", 10)
    large = {r["uid"] for r in sampling.sample_keys_by_hash(keys, 500, 7).collect()}
    assert small == large and len(small) == 500
    assert sorted(tuple(r) for r in sampling.sample_by_cluster(pop, 90, 7).collect()) == strat
    assert len(strat) == 90 and len({u for u, _ in strat}) == 90


def test_log_reports_survive_oversized_numbers(spark):
    # Made-up log lines for the test.
    rows = [(1, 1, "2026-01-01 10:00:00,000: INFO:: Round 99999999999: tag pet skipped, no positive in test split"),
            (1, 2, "2026-01-01 10:00:01,000: INFO:: Round 2: scoring 99999999999999999999999 records"),
            (1, 3, "2026-01-01 10:00:02,000: INFO:: Round 2: finished in 12 seconds"),
            (1, 4, "2026-01-01 10:00:03,000: INFO:: Round 2: finished in 15 seconds"),
            (1, 5, "not a log line: Round 2: training tag pet")]
    log = spark.createDataFrame(rows, "run_id bigint, line_no int, line string")
    assert [(r["round_id"], r["tag"]) for r in logs.skipped_tags(log).collect()] == [(None, "pet")]
    costs = {r["round_id"]: r for r in logs.round_costs(log).collect()}
    assert costs[2]["scored"] is None and costs[2]["seconds"] == 15 and costs[2]["n_lines"] == 3
    assert costs[2]["tags_trained"] == 0 and costs[None]["tags_skipped"] == 1


def test_scores_sum_the_weights_of_words_once_for_all_tags(spark):
    """Repeated rows stay, null texts score like empty ones, and no record is copied for each tag to count its words."""
    texts = [(i, "good price" if i % 2 else "bad taste") for i in range(8)]
    train = spark.createDataFrame(texts, "uid long, text string").select("uid", tokenize("text").alias("tokens"))
    codes = F.array(*[F.struct(F.lit(tag).alias("tag"), F.array_contains("tokens", F.lit(tag)).cast("double").alias("y")) for tag in ("price", "taste")])
    models = fit_and_save(train, train.select("tokens", codes.alias("codes")), ["price", "taste"], fresh_path(spark, "models"), TrainParams())
    records = [(1, "Price, price bad"), (2, None), (2, ""), (3, "unheard of"), (4, "taste"), (4, "taste"), (None, "good")]
    scored = score_records(spark.createDataFrame(records, "uid long, text string"), models)
    weights = models.regression.coefficients.toArray().reshape(2, -1)
    expected = []
    for uid, text in records:
        for tag, own in zip(models.tags, weights):
            known = [own[models.words.index(w)] for w in (text or "").lower().split() if w in models.words]
            expected.append((str(uid), tag, round(1 / (1 + math.exp(-(sum(known) + own[-1] + models.regression.intercept))), 9)))
    assert sorted((str(r["uid"]), r["tag"], round(r["proba"], 9)) for r in scored.collect()) == sorted(expected)
    assert "UDF" not in scored._jdf.queryExecution().executedPlan().toString()
