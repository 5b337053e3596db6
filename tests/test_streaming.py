"""Streams against batch, with stops and restarts (all article text made up)."""

import os
import time

from feedsmith.operators.articles import ARTICLE_HEADER
from feedsmith.plans.feed import article_feed_job
from feedsmith.streaming import feed as feed_stream
from feedsmith.streaming import topic as topic_stream

AS_OF = "2024-02-01 00:00:00"


def write(path, lines, mtime):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def corpus():
    return {
        "articles1.csv": [ARTICLE_HEADER, '1,10,"T, one",Post,A,d,y,m,u,"Body, long"', "2,11,T,,A,d,y,m,u,c"],
        "articles2.csv": ["3,12,T,Post,A,d,y,m,u,c", "4,13,T,Daily,A,d,y,m,u,c\r", "", "junk"],
        "articles10.csv": [ARTICLE_HEADER, "5,14,T,Post,A,d,y,m,u," + "x" * 600, ARTICLE_HEADER],
    }


def test_stream_equals_batch_plus_headerless_first_lines(spark, scratch):
    now = time.time()
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, (name, lines) in enumerate(corpus().items()):
        write(f"{folder}/{name}", lines, now - 10 + i)
    batch = article_feed_job(spark, folder, f"{scratch}/batch", as_of=AS_OF)
    query = feed_stream.feed_stream_job(spark, folder, f"{scratch}/stream", f"{scratch}/ck", as_of=AS_OF)
    observed = [p["observedMetrics"] for p in query.recentProgress if p["numInputRows"]]
    assert sum(o["feed_lines"]["lines"] for o in observed) == sum(len(v) for v in corpus().values())
    assert sum(o["feed_lines"]["headers"] for o in observed) == 3
    assert sum(o["feed_messages"]["messages"] for o in observed) == 4
    streamed = spark.read.parquet(f"{scratch}/stream")
    b = sorted(r["value"] for r in batch.collect())
    s = sorted(r["value"] for r in streamed.collect())
    assert len(b) == 3 and len(s) == 4
    assert set(b) < set(s)


def test_stream_restart_adds_no_duplicates(spark, scratch):
    now = time.time()
    folder = f"{scratch}/in"
    os.makedirs(folder)
    files = list(corpus().items())
    write(f"{folder}/{files[0][0]}", files[0][1], now - 10)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    feed_stream.feed_stream_job(spark, folder, sink, ck, as_of=AS_OF)
    first = spark.read.parquet(sink).count()
    feed_stream.feed_stream_job(spark, folder, sink, ck, as_of=AS_OF)
    assert spark.read.parquet(sink).count() == first == 1
    for i, (name, lines) in enumerate(files[1:]):
        write(f"{folder}/{name}", lines, now - 5 + i)
    feed_stream.feed_stream_job(spark, folder, sink, ck, as_of=AS_OF)
    assert spark.read.parquet(sink).count() == 4
    lines_sink = f"{scratch}/lines"
    feed_stream.line_stream_job(spark, folder, lines_sink, f"{scratch}/ck2")
    assert spark.read.parquet(lines_sink).count() == sum(len(v) for v in corpus().values())


def test_topic_stream_to_table_exactly_once(spark, scratch):
    # Made-up topic records: a replay inside a batch, a replay after a restart,
    # a null value and a value cut short.
    msg = '{"id":"%d","title":"t","publication":"P","author":"a","date":"d","year":"y","month":"m","url":"u","content":"c","retrieved":"2024-01-31 23:30:00"}'
    schema = topic_stream.RECORD_SCHEMA

    def rows(items):
        import datetime as dt

        return [("articles", p, o, dt.datetime(2024, 2, 1, 0, o), 0, None, v if v is None else v.encode())
                for p, o, v in items]

    landing = f"{scratch}/landing"
    first = rows([(0, 0, msg % 1), (0, 1, msg % 2), (0, 1, msg % 2), (1, 0, None)])
    second = rows([(0, 1, msg % 2), (0, 2, '{"id":"3"'), (1, 1, msg % 4)])
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/a")
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    topic_stream.stream_to_table_job(spark, topic_stream.read_record_folder_stream(spark, f"{landing}/*"), out, ck)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/b")
    topic_stream.stream_to_table_job(spark, topic_stream.read_record_folder_stream(spark, f"{landing}/*"), out, ck)
    table = topic_stream.read_decoded_table(spark, out)
    assert sorted((r["partition"], r["offset"], r["id"]) for r in table.collect()) == [
        (0, 0, "1"), (0, 1, "2"), (1, 1, "4")]
    bad = topic_stream.read_decoded_table(spark, out, "quarantine")
    assert sorted((r["partition"], r["offset"]) for r in bad.collect()) == [(0, 2), (1, 0)]


def test_latest_table_merge_on_read_and_compaction(spark, scratch):
    # Made-up topic records: id 1 is re-retrieved later, id 2 ties on retrieval time.
    import datetime as dt

    from feedsmith.plans.topic import decoded_messages, latest_by_article_id

    def msg(i, title, retrieved):
        return ('{"id":"%s","title":"%s","publication":"P","author":"a","date":"d","year":"y",'
                '"month":"m","url":"u","content":"c","retrieved":"%s"}' % (i, title, retrieved))

    def rows(items):
        return [("articles", p, o, dt.datetime(2024, 2, 1, 0, o), 0, None, v.encode()) for p, o, v in items]

    waves = [
        rows([(0, 0, msg(1, "old", "2024-01-31 23:00:00")), (0, 1, msg(2, "a", "2024-01-31 23:10:00"))]),
        rows([(1, 0, msg(1, "new", "2024-01-31 23:30:00")), (1, 1, msg(2, "b", "2024-01-31 23:10:00"))]),
        rows([(0, 2, msg(1, "older", "2024-01-31 22:00:00")), (0, 3, msg(3, "x", "2024-01-31 23:59:59.5"))]),
    ]
    schema = topic_stream.RECORD_SCHEMA
    root, ck = f"{scratch}/latest", f"{scratch}/ck"
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        topic_stream.latest_by_id_job(spark, topic_stream.read_record_folder_stream(spark, f"{scratch}/landing/*"), root, ck)
        if i == 1:
            topic_stream.compact_latest_table(spark, root)
    got = sorted((r["id"], r["title"]) for r in topic_stream.read_latest_table(spark, root).collect())
    assert got == [("1", "new"), ("2", "b"), ("3", "x")]
    everything = spark.createDataFrame([r for w in waves for r in w], schema)
    want = sorted((r["id"], r["title"]) for r in latest_by_article_id(decoded_messages(everything)).collect())
    assert got == want


def test_ingest_report_stream_counts_each_batch(spark, scratch):
    now = time.time()
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, (name, lines) in enumerate(corpus().items()):
        write(f"{folder}/{name}", lines, now - 10 + i)
    report = f"{scratch}/report"
    feed_stream.ingest_report_stream_job(spark, folder, report, f"{scratch}/ck")
    rows = spark.read.parquet(report).collect()
    assert sorted(r["batch_id"] for r in rows) == [0, 1, 2]
    total = sum(len(v) for v in corpus().values())
    assert sum(r["lines"] for r in rows) == total
    assert sum(r["headers"] for r in rows) == 3
    assert sum(r["accepted"] for r in rows) == 4
    assert sum(r["rejected"] for r in rows) == total - 7


def test_watermarked_counts_emit_closed_windows_and_drop_late_rows(spark, scratch):
    # Made-up topic records; only the retrieval time and publication matter here.
    import datetime as dt

    def msg(pub, retrieved):
        return ('{"id":"1","title":"t","publication":"%s","author":"a","date":"d","year":"y",'
                '"month":"m","url":"u","content":"c","retrieved":"%s"}' % (pub, retrieved)).encode()

    def rows(items):
        return [("articles", 0, o, dt.datetime(2024, 2, 1, 12, 0), 0, None, msg(p, r)) for o, (p, r) in items]

    # Spark drops a late row once it is older than the watermark of the
    # previous micro-batch, so the late row lands in the third batch.
    waves = [
        rows([(0, ("P", "2024-02-01 10:01:00")), (1, ("P", "2024-02-01 10:09:59")),
              (2, ("Q", "2024-02-01 10:21:00"))]),
        rows([(3, ("P", "2024-02-01 11:05:00"))]),
        rows([(4, ("P", "2024-02-01 09:00:00"))]),
    ]
    schema = topic_stream.RECORD_SCHEMA
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
    now = time.time()
    for i in range(len(waves)):
        for name in os.listdir(f"{scratch}/landing/{i}"):
            os.utime(f"{scratch}/landing/{i}/{name}", (now - 10 + i, now - 10 + i))
    sink = f"{scratch}/sink"
    topic_stream.watermarked_counts_job(
        spark, topic_stream.read_record_folder_stream(spark, f"{scratch}/landing/*"), sink, f"{scratch}/ck"
    )
    got = sorted((str(r["window_start"]), r["publication"], r["messages"]) for r in spark.read.parquet(sink).collect())
    assert got == [("2024-02-01 10:00:00", "P", 2), ("2024-02-01 10:20:00", "Q", 1)]


def test_stream_without_header_text_rejects_headers(spark, scratch):
    now = time.time()
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, (name, lines) in enumerate(corpus().items()):
        write(f"{folder}/{name}", lines, now - 10 + i)
    query = feed_stream.feed_stream_job(spark, folder, f"{scratch}/sink", f"{scratch}/ck", as_of=AS_OF, header=None)
    assert spark.read.parquet(f"{scratch}/sink").count() == 4
    observed = [p["observedMetrics"] for p in query.recentProgress if p["numInputRows"]]
    assert sum(o["feed_lines"]["headers"] for o in observed) == 0


def test_kafka_stream_source_is_wired(spark):
    # Made-up brokers and credentials; without the connector the source fails at
    # data source lookup, naming the kafka format and not the password.
    import pytest

    try:
        topic_stream.read_kafka_stream(spark, "localhost:1", "articles", "user", "secret", max_offsets=100)
    except Exception as error:
        assert "kafka" in str(error).lower()
        assert "secret" not in str(error)
    else:
        pytest.skip("a Kafka connector is installed; reading is not tested here")
