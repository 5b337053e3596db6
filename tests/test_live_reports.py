"""Reports kept up to date from streams: records in any order, stops and restarts. All records are made up."""

import datetime as dt
import json

from feedsmith.operators.articles import MESSAGE_FIELDS
from feedsmith.streaming import bursts, changelog, overdue, silences
from feedsmith.streaming.topic import RECORD_SCHEMA, read_record_folder_stream

START = dt.datetime(2026, 3, 2, 12)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def record(offset, at, n, publication="Times"):
    value = json.dumps(dict(zip(MESSAGE_FIELDS, [str(n), f"title {n}", publication, "A", "", "", "", "", f"text {n}", ""]))).encode()
    return ("articles", 0, offset, minutes(at), 0, None, value)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def line(file, no, landed, n):
    return (file, no, f"{no},{n},title {n},Times,A,,,,,text {n}\r", minutes(landed))


def test_alerts_are_raised_and_withdrawn(spark, scratch):
    lines, records, root = f"{scratch}/lines", f"{scratch}/records", f"{scratch}/alerts"

    def run(new_lines, new_records):
        land(spark, new_lines, overdue.LINE_SCHEMA, lines)
        land(spark, new_records, RECORD_SCHEMA, records)
        streams = overdue.read_landed_lines_stream(spark, lines), read_record_folder_stream(spark, records)
        overdue.overdue_alerts_job(spark, *streams, root, f"{scratch}/ck")
        return sorted((r.source_file, r.line_no) for r in overdue.read_overdue_alerts(spark, root).collect())

    first = [("articles1.csv", 1, "header", minutes(0)), *[line("articles1.csv", k, 0, k) for k in (2, 3, 4, 5)], ("other.csv", 2, "1,9,t,Times,,,,,,", minutes(0))]
    assert run(first, [record(0, 10, 2), record(1, 60, 3)]) == []  # an hour is not over yet
    assert run([line("articles2.csv", 2, 50, 6)], [record(2, 61, 4)]) == [("articles1.csv", 4), ("articles1.csv", 5)]
    assert run([line("articles2.csv", 3, 55, 2)], [record(3, 60, 4), record(4, 30, 5)]) == []  # produced in time, read late
    # The same text in a later file needs a message of its own time; a null value also moves the clock.
    assert run([line("articles3.csv", 2, 300, 3)], [("articles", 0, 5, minutes(400), 0, None, None)]) == [("articles2.csv", 2), ("articles3.csv", 2)]
    raised = spark.read.parquet(f"{root}/alerts")
    assert raised.count() == raised.select("source_file", "line_no").distinct().count() == 4


def test_a_late_message_joins_two_bursts(spark, scratch):
    folder, out = f"{scratch}/records", f"{scratch}/bursts"

    def run(rows):
        land(spark, rows, RECORD_SCHEMA, folder)
        bursts.burst_minutes_job(spark, read_record_folder_stream(spark, folder), out, f"{scratch}/ck")
        found = bursts.read_bursts(spark, out).collect()
        return sorted((r.publication, r.burst_start, r.burst_end, r.messages, r.busiest_minute) for r in found)

    rows = [record(0, 0, 1), record(1, 10, 2), record(2, 21, 3), record(3, 21.5, 3), record(4, 5, 4, "Post")]
    post = ("Post", minutes(5), minutes(5), 1, 1)
    assert run(rows) == [post, ("Times", minutes(0), minutes(10), 2, 1), ("Times", minutes(21), minutes(21.5), 2, 2)]
    assert run([rows[0], record(5, 15, 5)]) == [post, ("Times", minutes(0), minutes(21.5), 5, 2)]


def test_a_late_record_splits_a_silence(spark, scratch):
    folder, root = f"{scratch}/records", f"{scratch}/silences"

    def run(rows):
        land(spark, [("articles", partition, k, minutes(at), 0, None, None) for k, (partition, at) in enumerate(rows)], RECORD_SCHEMA, folder)
        silences.silence_alerts_job(spark, read_record_folder_stream(spark, folder), root, f"{scratch}/ck")
        return sorted((r.partition, r.silent_from, r.silent_until, r.raised) for r in silences.read_silence_alerts(spark, root).collect())

    assert run([(0, 0), (0, 60), (0, 200), (1, 139.9)]) == [(0, minutes(60), minutes(200), 0), (1, minutes(139.9), None, 0)]
    assert run([(0, 0), (0, 125), (1, 150)]) == [(0, minutes(60), minutes(125), 0), (0, minutes(125), minutes(200), 1)]


def test_counts_follow_articles_that_move(spark, scratch):
    folder, root = f"{scratch}/lines", f"{scratch}/counts"

    def run(rows):
        lines = [(file, no, f"{no},{n},t,{publication},,,,,,", minutes(landed)) for file, no, landed, n, publication in rows]
        land(spark, lines, overdue.LINE_SCHEMA, folder)
        changelog.publication_counts_job(spark, overdue.read_landed_lines_stream(spark, folder), root, f"{scratch}/ck")
        return {(r.source_file, r.publication): (r.articles_before, r.articles_after) for r in changelog.read_count_changes(spark, root).collect()}

    first = run([("articles1.csv", 2, 0, 1, "A"), ("articles1.csv", 3, 0, 2, "A"), ("articles2.csv", 2, 5, 1, "B"), ("articles2.csv", 3, 5, 1, "A"), ("articles3.csv", 2, 6, 2, "B")])
    assert first == {("articles1.csv", "A"): (0, 2), ("articles3.csv", "A"): (2, 1), ("articles3.csv", "B"): (0, 1)}
    second = run([("articles0.csv", 2, 9, 1, "B"), ("articles0.csv", 3, 9, 3, "C")])
    assert second == first | {("articles0.csv", "A"): (1, 0), ("articles0.csv", "B"): (1, 2), ("articles0.csv", "C"): (0, 1)}
