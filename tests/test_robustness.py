"""Cases in which a job might lose or misstate rows without an error (all article text made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsmith.functions.json import parse_document
from feedsmith.functions.time import format_timestamp, micros_between
from feedsmith.plans.feed import feed_with_quarantine, read_rejected, write_parsed_table
from feedsmith.plans.topic import decode_with_quarantine, read_decoded
from feedsmith.sources.lines import SPLITS_CONF, lines_from_table, scan_lines
from feedsmith.streaming.topic import (
    fresh_records,
    read_decoded_table,
    read_record_folder_stream,
    read_window_counts,
    remember_records,
    stream_to_table_job,
    window_counts_job,
)


@pytest.fixture()
def restored(spark):
    names = [SPLITS_CONF, "spark.sql.files.openCostInBytes", "spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"]
    before = {n: spark.conf.get(n, None) for n in names}
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_changed_splits_never_lose_lines(spark, scratch, restored):
    with open(f"{scratch}/articles1.csv", "w") as f:
        f.writelines(f"line {k}\n" for k in range(1, 40_001))
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    spark.conf.set(SPLITS_CONF, "7")
    lines = scan_lines(spark, scratch)
    right = F.count_if(F.col("line") == F.concat(F.lit("line "), F.col("line_no")))
    assert lines.agg(right).first()[0] == 40_000
    spark.conf.set(SPLITS_CONF, "3")
    try:
        assert scan_lines(spark, scratch).agg(right).first()[0] == 40_000
        assert lines.select("*").agg(right).first()[0] == 40_000
    except Exception as e:
        assert "changed during the scan" in str(e)


def test_braces_in_a_glob(spark, scratch):
    names = ["articles1.csv", "news2.csv", "other.csv"]
    for name in names:
        with open(f"{scratch}/{name}", "w") as f:
            f.write("x\n")
    stored = spark.createDataFrame([(n, 1, "x") for n in names], "source_file string, line_no long, line string")
    for found in (scan_lines(spark, scratch, "{articles,news}*.csv"), lines_from_table(stored, "{articles,news}*.csv")):
        assert sorted(r.source_file for r in found.collect()) == names[:2]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_zone_less_times_ignore_the_session_zone(spark, restored, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    times = ["2026-03-29 02:18:36", "2026-03-08 02:30:00.5", "2026-03-29 03:29:00.000001"]  # skipped hours in two zones
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    found = df.select(format_timestamp("t").alias("text"), micros_between(F.lit("2026-03-29 01:00:00").cast("timestamp_ntz"), F.col("t")).alias("us")).collect()
    assert [r.text for r in found] == [times[0], "2026-03-08 02:30:00.500000", times[2]]
    base = dt.datetime(2026, 3, 29, 1)
    assert [r.us for r in found] == [(dt.datetime.fromisoformat(r.text) - base) // dt.timedelta(microseconds=1) for r in found]


def test_text_after_a_json_value_is_invalid(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"a":1}', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"a":1}', '{"a":', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_document(F.col("t")).isNotNull()).collect()] == [True, True] + [False] * 7


def test_outcomes_without_rows(spark, scratch):
    good = spark.createDataFrame([("articles1.csv", 2, "1,10,T,P,A,d,y,m,u,body")], "source_file string, line_no long, line string")
    feed_with_quarantine(good, f"{scratch}/feed")
    assert read_rejected(spark, f"{scratch}/feed").count() == 0
    bad = spark.createDataFrame([(0, 1, None, b"{")], "partition int, offset long, timestamp timestamp_ntz, value binary")
    decode_with_quarantine(bad, f"{scratch}/topic")
    assert read_decoded(spark, f"{scratch}/topic").count() == 0


def test_parsed_table_takes_long_names_and_is_replaced(spark, scratch, restored):
    from feedsmith.operators.articles import ARTICLE_FIELDS

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for publication in ("P" * 300, "Q/ü"):
        row = ("articles1.csv", 2, *[publication if f == "publication" else "x" for f in ARTICLE_FIELDS])
        df = spark.createDataFrame([row], "source_file string, line_no long, " + ", ".join(f"{f} string" for f in ARTICLE_FIELDS))
        assert [r.publication for r in write_parsed_table(df, f"{scratch}/parsed").collect()] == [publication]


def test_records_out_of_offset_order_are_all_written(spark, scratch, data_root):
    records = spark.read.parquet(f"{data_root}/odd/feed_messages.parquet")
    pairs = records.select("partition", "offset").distinct().count()
    rows = records.collect()
    for run in range(2):  # a stop and a restart
        for k in range(2):
            part = rows[(2 * run + k) * len(rows) // 4: (2 * run + k + 1) * len(rows) // 4]
            spark.createDataFrame(part, records.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream_to_table_job(spark, read_record_folder_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/c1")
        window_counts_job(spark, read_record_folder_stream(spark, f"{scratch}/in"), f"{scratch}/counts", f"{scratch}/c2")
    good = read_decoded_table(spark, f"{scratch}/table").count()
    assert good + read_decoded_table(spark, f"{scratch}/table", "quarantine").count() == pairs
    assert read_window_counts(spark, f"{scratch}/counts").agg(F.sum("messages")).first()[0] == good


def test_a_batch_reads_only_the_folders_of_its_offsets(spark, scratch):
    kind, seen = "partition int, offset long", f"{scratch}/seen"
    for batch_id, first in enumerate((0, 5_000_000, 5_000_003)):
        batch = spark.createDataFrame([(0, first + k) for k in range(5)], kind)
        fresh = fresh_records(spark, batch, seen, batch_id)
        assert all("offset_range=5/batch_id=1" in file for file in fresh.inputFiles())
        assert fresh.count() == (3 if batch_id == 2 else 5)
        remember_records(fresh, seen, batch_id)
        remember_records(fresh, seen, batch_id)  # a batch that runs again
    assert spark.read.parquet(seen).count() == 13
