"""Folder sources and sinks on small files the tests write."""

import os

from pyspark.sql import functions as F

from feedsmith.sources.kafka import kafka_frame, kafka_options, redacted
from feedsmith.sources.lines import drop_headers, in_source_order, scan_lines


def write(path, text, mode="w"):
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def test_scan_lines_names_order_and_terminators(spark, scratch):
    write(f"{scratch}/articles1.csv", "h\na\nb\n")
    write(f"{scratch}/articles2.csv", "h\r\nx\r\n\r\nlast")
    write(f"{scratch}/articles10.csv", "h\n1,2\n")
    write(f"{scratch}/articles3 - Copy.csv", "h\nc+d\n")
    write(f"{scratch}/articles4.csv", "")
    write(f"{scratch}/other.csv", "nope\n")
    write(f"{scratch}/publishers.txt", "nope\n")
    rows = sorted(tuple(r) for r in scan_lines(spark, scratch).collect())
    assert rows == sorted([
        ("articles1.csv", 1, "h"), ("articles1.csv", 2, "a"), ("articles1.csv", 3, "b"),
        ("articles2.csv", 1, "h"), ("articles2.csv", 2, "x"), ("articles2.csv", 3, ""), ("articles2.csv", 4, "last"),
        ("articles10.csv", 1, "h"), ("articles10.csv", 2, "1,2"),
        ("articles3 - Copy.csv", 1, "h"), ("articles3 - Copy.csv", 2, "c+d"),
    ])
    ordered = in_source_order(drop_headers(scan_lines(spark, scratch))).orderBy("position").collect()
    assert [r["source_file"] for r in ordered] == [
        "articles1.csv", "articles1.csv", "articles10.csv", "articles2.csv", "articles2.csv", "articles2.csv",
        "articles3 - Copy.csv",
    ]
    assert [r["position"] for r in ordered] == list(range(1, 8))


def test_scan_lines_many_splits(spark, scratch):
    n = 60_003
    write(f"{scratch}/articles1.csv", "".join(f"line {i} {'x' * (i % 37)}\n" for i in range(1, n + 1)))
    write(f"{scratch}/articles2.csv", "only\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = scan_lines(spark, scratch)
        assert spark.read.text(f"{scratch}/articles1.csv").rdd.getNumPartitions() > 10
        bad = df.where(
            (F.col("source_file") == "articles1.csv")
            & (F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(" "),
                                         F.repeat(F.lit("x"), (F.col("line_no") % 37).cast("int"))))
        ).count()
        assert bad == 0
        stats = df.groupBy("source_file").agg(F.count("*"), F.min("line_no"), F.max("line_no")).collect()
        assert sorted(tuple(r) for r in stats) == [("articles1.csv", n, 1, n), ("articles2.csv", 1, 1, 1)]
        assert drop_headers(df).count() == n - 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_scan_lines_empty_glob(spark, scratch):
    write(f"{scratch}/publishers.txt", "x\n")
    assert scan_lines(spark, scratch).count() == 0


def test_source_order_over_many_partitions(spark):
    lines = spark.range(0, 5000).select(
        F.concat(F.lit("articles"), (F.col("id") % 13).cast("string"), F.lit(".csv")).alias("source_file"),
        (F.col("id") + 2).alias("line_no"),
        F.col("id").cast("string").alias("line"),
    )
    dense = spark.range(1, 301).select(
        F.lit("articlesX.csv").alias("source_file"), F.col("id").alias("line_no"), F.lit("d").alias("line")
    )
    repeated = spark.createDataFrame([("articles7.csv", 3, "r"), ("articles7.csv", 3, "r")], lines.schema)
    lines = lines.unionByName(dense).unionByName(repeated).repartition(9)
    got = in_source_order(lines).orderBy("position").collect()
    want = sorted((r["source_file"], r["line_no"]) for r in lines.collect())
    assert [(r["source_file"], r["line_no"]) for r in got] == want
    assert [r["position"] for r in got] == list(range(1, 5303))


def test_kafka_options_hide_password(spark):
    # Made-up credentials for the test.
    opts = kafka_options("b1:9094,b2:9094", "user", 'pa"ss')
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    assert 'password="pa\\"ss"' in opts["kafka.sasl.jaas.config"]
    assert "pa" not in str(redacted(opts)).split("jaas")[-1]
    frame = kafka_frame(spark.createDataFrame([("t", '{"a":"b"}')], "topic string, value string"), "articles")
    assert frame.schema.simpleString() == "struct<topic:string,value:binary>"
    assert frame.first()["value"] == b'{"a":"b"}'


def test_zero_byte_and_crlf_equal_lf(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    os.makedirs(a)
    os.makedirs(b)
    write(f"{a}/articles1.csv", "h\r\n1\r\n2")
    write(f"{b}/articles1.csv", "h\n1\n2\n")
    assert sorted(scan_lines(spark, a).collect()) == sorted(scan_lines(spark, b).collect())


def test_bad_utf8_byte_does_not_fail_the_scan(spark, scratch):
    # A made-up file with one byte that is not valid UTF-8.
    with open(f"{scratch}/articles1.csv", "wb") as f:
        f.write(b"h\n1,2,T,P,A,d,y,m,u,caf\xe9\n3,4,T,P,A,d,y,m,u,ok\n")
    from feedsmith.operators.articles import parse_articles

    rows = sorted((r["line_no"], r["content"]) for r in parse_articles(drop_headers(scan_lines(spark, scratch))).collect())
    assert [n for n, _ in rows] == [2, 3]
    assert rows[1][1] == "ok"


def test_publish_reaches_the_kafka_connector(spark):
    # Made-up brokers and credentials; without the connector on the class path
    # the write stops at data source lookup, which names the kafka format.
    import pytest

    from feedsmith.sources.kafka import publish

    frame = spark.createDataFrame([("articles", '{"id":"1"}')], "topic string, value string")
    try:
        publish(frame, "articles", "localhost:1", "user", "secret")
    except Exception as error:
        assert "kafka" in str(error).lower()
        assert "secret" not in str(error)
    else:
        pytest.skip("a Kafka connector is installed; delivery is not tested here")
