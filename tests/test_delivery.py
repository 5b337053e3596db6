"""Delivery to the topic, article versions, rising words and the streaming lag report, on small made-up rows."""

import datetime as dt
import json
import os
import random

from feedsmith.operators.articles import ARTICLE_FIELDS, MESSAGE_FIELDS
from feedsmith.plans import delivery, news
from feedsmith.plans.topic import decoded_messages
from feedsmith.streaming.feed import FEED_SHARES, feed_lag_stream_job, read_lag_report

TOPIC = "partition int, offset bigint, timestamp timestamp_ntz, value binary"


def article(id, content="body", title="t"):
    return {**dict.fromkeys(ARTICLE_FIELDS, "x"), "id": id, "title": title, "content": content}


def sent(spark, *messages):
    """Decoded topic records from ``(article, producer time, retrieved)``, at offsets from 0."""
    rows = [
        (0, k, dt.datetime.fromisoformat(at), bytearray(json.dumps({**a, "retrieved": retrieved}).encode()))
        for k, (a, at, retrieved) in enumerate(messages)
    ]
    return decoded_messages(spark.createDataFrame(rows, TOPIC))


def line(index, a):
    return f"{index}," + ",".join(a[f] for f in ARTICLE_FIELDS)


def test_resending_leaves_nothing_missing(spark, scratch):
    articles = [article("1"), article("2", "b" * 600), article("2", "b" * 600), article("3")]
    lines = spark.createDataFrame([("articles1.csv", k + 2, line(k, a)) for k, a in enumerate(articles)], "source_file string, line_no bigint, line string")
    topic = sent(spark, (article("1"), "2026-03-02 10:00:00", "2026-03-02 09:00:00"))
    as_of = "2026-03-03 00:00:00"
    missing = delivery.resend_missing_job(lines, topic, f"{scratch}/resent", as_of=as_of)
    assert missing.columns == list(MESSAGE_FIELDS)
    assert sorted(r["id"] for r in missing.collect()) == ["2", "3"]
    values = [r["value"] for r in spark.read.parquet(f"{scratch}/resent").collect()]
    rows = [(1, k, dt.datetime(2026, 3, 3), bytearray(v.encode())) for k, v in enumerate(values)]
    both = topic.union(decoded_messages(spark.createDataFrame(rows, TOPIC)))
    assert delivery.resend_missing_job(lines, both, f"{scratch}/again", as_of=as_of).count() == 0


def test_return_to_an_earlier_text_is_a_version(spark):
    a, b = article("1", "a"), article("1", "b")
    at = "2026-03-02 10:00:00"
    history = news.article_history(sent(
        spark, (a, at, "2026-03-02 09:00:00"), (a, at, "2026-03-02 09:00:00"), (b, at, "2026-03-02 09:10:00.000001"),
        (a, at, "2026-03-02 09:20:00"), (article(""), at, "2026-03-02 09:00:00"), (b, at, "yesterday"),
    ))
    got = [(r["version"], r["content"], r["valid_to"]) for r in history.orderBy("version").collect()]
    assert got == [(1, "a", dt.datetime(2026, 3, 2, 9, 10, 0, 1)), (2, "b", dt.datetime(2026, 3, 2, 9, 20)), (3, "a", None)]


def test_versions_of_an_article_with_most_messages(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 2)
    messages = []
    for _ in range(900):
        when = start + dt.timedelta(seconds=draw.randrange(400))
        messages.append((article(draw.choice("1222222223"), draw.choice("ab")), str(start + dt.timedelta(days=1)), str(when)))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small rows stay in several parts
    try:
        got = sorted((r["id"], r["version"], r["content"], str(r["valid_from"]), r["valid_to"] and str(r["valid_to"])) for r in news.article_history(sent(spark, *messages)).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = []
    for k in "123":
        own = sorted((when, at) for at, (a, _, when) in enumerate(messages) if a["id"] == k)
        starts = [(when, messages[at][0]["content"]) for n, (when, at) in enumerate(own) if n == 0 or messages[own[n - 1][1]][0] != messages[at][0]]
        want += [(k, n + 1, text, when, starts[n + 1][0] if n + 1 < len(starts) else None) for n, (when, text) in enumerate(starts)]
    assert got == want


def test_rising_words_count_articles_once(spark):
    first, second = "2026-03-02 10:00:00", "2026-03-03 10:00:00"
    words = news.rising_words(sent(
        spark, (article("1", "old rain"), first, ""), (article("2", "old"), first, ""),
        (article("1", "RAIN rain, sun"), second, ""), (article("1", "rain sun"), second, ""), (article("3", "Rain2old"), second, ""),
    ))
    got = [(str(r["day"]), r["rank"], r["word"], r["articles"], r["previous"], r["rise"]) for r in words.orderBy("rank").collect()]
    assert got == [("2026-03-03", 1, "rain", 2, 1, 0.5), ("2026-03-03", 2, "sun", 1, 0, 0.5)]


def test_lag_report_survives_a_restart(spark, scratch):
    watch = os.path.join(scratch, "watch")
    os.makedirs(watch)
    for run, name in enumerate(("articles1.csv", "articles2.csv", "articles3.csv")):
        with open(os.path.join(watch, name), "w") as f:
            f.writelines(line(k, article(str(k))) + "\n" for k in range(5 * (run < 2)))
        feed_lag_stream_job(spark, watch, f"{scratch}/sink", f"{scratch}/report", f"{scratch}/checkpoint")
    rows = read_lag_report(spark, f"{scratch}/report").collect()
    assert sorted((r["source_file"], r["messages"]) for r in rows) == [("articles1.csv", 5), ("articles2.csv", 5)]
    for r in rows:
        assert 0 <= r["min_lag_seconds"] <= r["mean_lag_seconds"] <= r["max_lag_seconds"] <= 3600
        assert r["min_lag_seconds"] == int(r["min_lag_seconds"])
    assert spark.read.parquet(f"{scratch}/sink").count() == 10


def test_each_article_file_belongs_to_one_of_several_streams(spark):
    names = ["articles.csv", "articles12 - Copy.csv", "articles-é.csv", "articles.csv.csv", *(f"articles{n}.csv" for n in range(40))]
    shares = [spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(glob) for glob in FEED_SHARES]
    owners = [[k for k, share in enumerate(shares) if share.matches(name)] for name in names]
    assert all(len(found) == 1 for found in owners)
    assert {found[0] for found in owners} == set(range(len(FEED_SHARES))) and len(FEED_SHARES) > 1
