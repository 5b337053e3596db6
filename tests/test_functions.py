"""Column functions on hand-made values."""

import datetime as dt
import json

from pyspark.sql import functions as F

from feedsmith.functions import (
    canonical_json,
    extract_token,
    format_timestamp,
    glob_to_regex,
    message_json,
    shifted_time,
    strip_terminator,
    truncate_text,
)
from feedsmith.functions.json import decode_members


def test_extract_token(spark):
    cells = ["Good, 10pts", "3pts then 9pts", "no score", "7.5pts", "-3pts", "10 pts", "10PTS", "007pts",
             "late; 5ptsx", "très bien 4pts 👍", "  8pts  ", None, ""]
    want = ["10pts", "3pts", "", "5pts", "3pts", "", "", "007pts", "5pts", "4pts", "8pts", None, ""]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(extract_token("c")).collect()]
    assert got == want


def test_truncate_text(spark):
    emoji = "😀" * 501
    quoted = '"' + "a" * 499 + '"'
    values = ["", "a" * 499, "a" * 500, "a" * 501, quoted, emoji, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(truncate_text("v")).collect()]
    assert got[:3] == values[:3]
    assert got[3] == "a" * 500 + ".." and len(got[3]) == 502
    assert got[4] == '"' + "a" * 499 + ".."
    assert got[5] == "😀" * 500 + ".."
    assert got[6] is None
    again = df.select(truncate_text(truncate_text("v")).alias("t"), truncate_text("v").alias("o"))
    assert all(r["t"] == r["o"] for r in again.collect())


def test_format_timestamp(spark):
    ts = [dt.datetime(2024, 2, 1, 0, 0, 0), dt.datetime(2026, 3, 4, 5, 6, 7, 120000), dt.datetime(2026, 3, 4, 5, 6, 7, 1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t timestamp_ntz")
    got = [r[0] for r in df.orderBy("i").select(format_timestamp("t")).collect()]
    assert got == ["2024-02-01 00:00:00", "2026-03-04 05:06:07.120000", "2026-03-04 05:06:07.000001"]


def test_shifted_time_range_and_stability(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    as_of = "2024-02-01 00:00:00"
    out = df.select(shifted_time(F.col("k"), as_of).alias("t"))
    stats = out.agg(F.min("t"), F.max("t"), F.count_distinct("t")).first()
    assert stats[0] >= dt.datetime(2024, 1, 31, 23, 0, 0)
    assert stats[1] <= dt.datetime(2024, 2, 1, 0, 0, 0)
    assert stats[2] > 2000
    first = [r[0] for r in out.orderBy("t").limit(20).collect()]
    again = [r[0] for r in df.repartition(7).select(shifted_time(F.col("k"), as_of).alias("t")).orderBy("t").limit(20).collect()]
    assert first == again
    zero = df.select(shifted_time(F.col("k"), as_of, max_lag_seconds=0).alias("t")).distinct().collect()
    assert [r[0] for r in zero] == [dt.datetime(2024, 2, 1)]


def test_strip_terminator(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("a",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_terminator("s")).collect()] == ["a", "a\r", "", "a", ""]


def test_glob_to_regex(spark):
    names = ["articles1.csv", "articles3 - Copy.csv", "Articles1.csv", "publishers.txt", "articles1.csv.bak",
             "articles.csv", "articlesXcsv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    hits = {r[0] for r in df.where(F.col("n").rlike(glob_to_regex("articles*.csv"))).collect()}
    assert hits == {"articles1.csv", "articles3 - Copy.csv", "articles.csv"}


def test_message_json_round_trip(spark):
    # Made-up field values with quotes, backslashes, control and non-ASCII text.
    rows = [("1", 'say "hi"', "a\\b", "tab\there", "é 😀", "line\nbreak", "\x01\x1f", "", "x")]
    cols = ["a", "b", "c", "d", "e", "f", "g", "h", "i"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    text = df.select(message_json(cols)).first()[0]
    assert list(json.loads(text).items()) == list(zip(cols, rows[0]))


def test_canonical_json(spark):
    # Made-up values; the second holds control characters without a short escape.
    rows = [("plain é", 'q"\\'), ("\x0b\x1f\x01", "t\tn\n")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(canonical_json(["a", "b"])).collect()]
    assert got[0] == '{"a":"plain é","b":"q\\"\\\\"}'
    assert got[1] == '{"a":"\\u000b\\u001f\\u0001","b":"t\\tn\\n"}'
    for text, row in zip(got, rows):
        assert json.loads(text) == {"a": row[0], "b": row[1]}


def test_decode_members(spark):
    # Made-up topic values: valid, spaced and escaped, a number member, cut short, not an object.
    values = [
        '{"a":"x","b":"y"}',
        '{ "a" : "\\u00e9", "b" : "z", "c": 1 }',
        '{"a":1,"b":"y"}',
        '{"a":"x","b":"y',
        '["a","b"]',
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    ok, members = decode_members(F.col("v"), ["a", "b"])
    got = [(r[0], r[1], r[2]) for r in df.orderBy("i").select(F.coalesce(ok, F.lit(False)), *members).collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, False]
    assert got[1][1:] == ("é", "z")
