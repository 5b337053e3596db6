"""Corpus reports on small hand-made line tables (text made up)."""

from feedsmith.plans.corpus import copied_files, latest_by_id


def lines_df(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_copied_files_pairs_only_exact_copies(spark):
    files = {
        "articles1.csv": ["h", "a", "b"],
        "articles1 - Copy.csv": ["h", "a", "b"],
        "articles10.csv": ["h", "a", "b"],
        "articles2.csv": ["h", "b", "a"],
        "articles3.csv": ["h", "a", "c"],
        "articles4.csv": ["h", "a"],
    }
    got = sorted(tuple(r) for r in copied_files(lines_df(spark, files)).collect())
    assert got == [
        ("articles1 - Copy.csv", "articles1.csv", 3),
        ("articles1 - Copy.csv", "articles10.csv", 3),
        ("articles1.csv", "articles10.csv", 3),
    ]


def test_latest_by_id_takes_last_in_name_then_line_order(spark):
    rows = [
        ("articles2.csv", 5, "7", "from 2"),
        ("articles10.csv", 9, "7", "from 10"),
        ("articles2.csv", 3, "8", "early"),
        ("articles2.csv", 4, "8", "late"),
        ("articles1.csv", 2, "", "no id"),
        ("articles1.csv", 3, '"7"', "quoted id"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, id string, content string")
    got = sorted((r["id"], r["content"]) for r in latest_by_id(df).collect())
    assert got == [('"7"', "quoted id"), ("7", "from 2"), ("8", "late")]


def test_reconciliation_counts_delivered_missing_and_stray(spark):
    from feedsmith.operators.articles import ARTICLE_FIELDS, MESSAGE_FIELDS
    from feedsmith.plans.reconcile import corpus_topic_reconciliation

    # Made-up articles and topic messages.
    long_body = "x" * 600

    def art(i, pub, content):
        return (str(i), "t", pub, "a", "d", "y", "m", "u", content)

    articles = spark.createDataFrame(
        [art(1, "P", "short"), art(1, "P", "short"), art(2, "P", long_body), art(3, "Q", "c")],
        ", ".join(f"{f} string" for f in ARTICLE_FIELDS),
    )
    messages = spark.createDataFrame(
        [art(1, "P", "short") + ("r1",), art(1, "P", "short") + ("r2",),
         art(2, "P", "x" * 500 + "..") + ("r",), art(9, "Z", "c") + ("r",)],
        ", ".join(f"{f} string" for f in MESSAGE_FIELDS),
    )
    got = sorted(tuple(r) for r in corpus_topic_reconciliation(articles, messages).collect())
    assert got == [("P", 3, 3, 0, 0), ("Q", 1, 0, 1, 0), ("Z", 0, 0, 0, 1)]


def test_feed_and_quarantine_split_every_line_once(spark, scratch):
    from tests.test_grammar import CASES

    from feedsmith.plans.feed import feed_with_quarantine

    lines = spark.createDataFrame(
        [("articles1.csv", i + 2, line) for i, (_, line, _) in enumerate(CASES)],
        "source_file string, line_no long, line string",
    )
    accepted, rejected = feed_with_quarantine(lines, f"{scratch}/out", as_of="2024-02-01 00:00:00")
    good = spark.read.parquet(accepted).select("line_no", "topic", "value").collect()
    bad = spark.read.parquet(rejected).select("line_no", "line").collect()
    want_good = {i + 2 for i, (_, _, fields) in enumerate(CASES) if fields is not None}
    assert {r["line_no"] for r in good} == want_good
    assert {r["line_no"] for r in bad} == {i + 2 for i in range(len(CASES))} - want_good
    assert all(r["topic"] == "articles" and r["value"].startswith('{"id":') for r in good)
    assert {r["line"] for r in bad} == {line for _, line, fields in CASES if fields is None}


def test_decode_quarantine_keeps_raw_values(spark, scratch):
    # Made-up topic values: one good, one cut short, one null, one not UTF-8.
    import datetime as dt

    from feedsmith.plans.topic import decode_with_quarantine

    good = ('{"id":"1","title":"t","publication":"P","author":"a","date":"d","year":"y","month":"m",'
            '"url":"u","content":"c","retrieved":"2024-01-31 23:00:00"}').encode()
    rows = [(0, 0, good), (0, 1, b'{"id":"2"'), (0, 2, None), (1, 0, b"\xff\xfe")]
    df = spark.createDataFrame(
        [("articles", p, o, dt.datetime(2024, 2, 1), 0, None, v) for p, o, v in rows],
        "topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, key binary, value binary",
    )
    ok_path, bad_path = decode_with_quarantine(df, f"{scratch}/decoded")
    assert [(r["partition"], r["offset"], r["id"]) for r in spark.read.parquet(ok_path).collect()] == [(0, 0, "1")]
    bad = {(r["partition"], r["offset"]): r["value"] for r in spark.read.parquet(bad_path).collect()}
    assert bad == {(0, 1): bytearray(b'{"id":"2"'), (0, 2): None, (1, 0): bytearray(b"\xff\xfe")}
