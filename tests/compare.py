"""Compare a Spark result with a DuckDB result of the same query, order-insensitively."""

from __future__ import annotations

import math

import duckdb

TABLES = ["comments", "coded_answers", "round_labels", "round_scores", "run_log", "questions", "question_tags",
          "headlines", "coded_wide", "word_vectors"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, places=9):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values, places=9):
    out = [tuple(_norm(x, places) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_df, con, sql, places=6):
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], f"columns differ: {dcols} vs {cols}"
    want = rows_of(res.fetchall(), places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
