"""Round trips of the exchange readers and writers: JSON Lines, JSON arrays, CSV and text lines."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tagtide.sources.exchange import (EXCHANGE_SCHEMA, canonical_form, read_csv_records, read_exchange,
                                      text_lines_to_records, write_exchange)

# Made-up comments for the tests, with quotes, separators, line breaks, blanks and non-ASCII text.
ROWS = [
    (1, 'plain text', 'taste'),
    (2, 'says "great", then leaves', 'taste, price'),
    (3, 'first line\nsecond line', ''),
    (4, '  padded with blanks  ', None),
    (5, 'comma, semicolon; tab\there', 'pet'),
    (6, 'café – naïve ✓', 'price'),
    (7, None, 'taste'),
]


def records(spark):
    return spark.createDataFrame(ROWS, "uid bigint, text string, tags string")


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def expected():
    return sorted((u, t, g if g is not None else "") for u, t, g in ROWS)


def as_tuples(df):
    return sorted((r["UID"], r["Text"], r["Tags"]) for r in df.collect())


def test_json_lines_round_trip(spark):
    out = os.path.join(fresh_dir(), "json")
    write_exchange(canonical_form(records(spark)), out, "json")
    assert as_tuples(read_exchange(spark, out)) == expected()


def test_csv_round_trip_keeps_quotes_breaks_and_blanks(spark):
    out = os.path.join(fresh_dir(), "csv")
    write_exchange(canonical_form(records(spark)), out, "csv")
    back = read_csv_records(spark, out, EXCHANGE_SCHEMA)
    got = sorted((r["UID"], r["Text"], r["Tags"] if r["Tags"] is not None else "") for r in back.collect())
    assert got == expected()
    only = read_csv_records(spark, out, EXCHANGE_SCHEMA, columns=["UID", "Tags"])
    assert only.columns == ["UID", "Tags"]


def test_json_array_file(spark):
    folder = fresh_dir()
    with open(os.path.join(folder, "records.json"), "w", encoding="utf-8") as fh:
        json.dump([{"Text": t, "UID": u, "Tags": g if g is not None else ""} for u, t, g in ROWS], fh)
    assert as_tuples(read_exchange(spark, folder, multiline=True)) == expected()


def test_text_lines_numbered_in_file_order(spark):
    folder = fresh_dir()
    lines = [f"  comment number {i}  " for i in range(2500)] + ["", "last"]
    with open(os.path.join(folder, "lines.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = text_lines_to_records(spark, folder).orderBy("UID").collect()
    assert [r["UID"] for r in got] == list(range(len(lines)))
    assert [r["Text"] for r in got] == [x.strip() for x in lines]
    assert {r["Tags"] for r in got} == {""}


def test_canonical_form_adds_blank_tags(spark):
    df = records(spark).drop("tags")
    out = canonical_form(df)
    assert out.columns == ["Text", "UID", "Tags"]
    assert out.filter(F.col("Tags") != "").count() == 0
