import datetime as dt

from feedsmith.plans.audience import shared_authors, write_author_summaries


def test_any_span_from_daily_summaries(spark, scratch):
    rows = [("A" if n % 3 else "B", f"author {n % 30_000}", dt.datetime(2026, 3, 1 + n % 4)) for n in range(80_000)]  # made-up authors
    rows += [("C", "author 1", dt.datetime(2026, 3, 1)), ("C", "", dt.datetime(2026, 3, 2)), ("D", "", dt.datetime(2026, 3, 2))]
    messages = spark.createDataFrame(rows, "publication string, author string, timestamp timestamp_ntz")
    write_author_summaries(messages, f"{scratch}/summaries")
    write_author_summaries(messages.where("timestamp < '2026-03-02'"), f"{scratch}/summaries")  # a day again
    summaries = spark.read.parquet(f"{scratch}/summaries")
    assert summaries.count() == 9
    for span in ((None, None), (dt.date(2026, 3, 2), dt.date(2026, 3, 3))):
        names = {}
        for publication, author, at in rows:
            if author and (span[0] is None or span[0] <= at.date() <= span[1]):
                names.setdefault(publication, set()).add(author)
        found = {(r.publication_a, r.publication_b): r for r in shared_authors(summaries, *span).collect()}
        assert set(found) == {(a, b) for a in names for b in names if a < b}
        for (a, b), r in found.items():
            either = len(names[a] | names[b])
            assert abs(r.all_authors - either) <= 0.05 * either and abs(r.shared_authors - len(names[a] & names[b])) <= 0.05 * either
