import base64
import hashlib
import re

from feedsmith.llm import warc
from feedsmith.llm.url_rules import CRAWL_RULES, page_verdicts
from feedsmith.llm.warc import archived_pages

URLS = [None, "", "no scheme", "http://", "https://Example.COM/en/1", "http://www.example.com/en/2?x#y", "http://a.b.net/es/", "http://net/fr/x", "http://net/frx",
        "http://example.com", "http://example.com?q=/en/", "http://example.com:80/en/", "http://x.org/a://b.com/", "http://notexample.com/en/", "http://é.com/\n/ü", "http://com/en/"]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(h), len(p), h + p, v) for h, p, v in CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_rule_decides(spark):
    rows = [(k, u, "clash") for k, u in enumerate(URLS)] + [(1, URLS[4], None), (None, URLS[5], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame([*CRAWL_RULES, CRAWL_RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    got = [tuple(r) for r in page_verdicts(pages, rules).collect()]
    assert sorted(got, key=str) == sorted([(k, *plain_verdict(u)) for k, u, _ in rows], key=str)
    assert page_verdicts(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in page_verdicts(pages, rules.limit(0)).collect()} == {"allow"}


def test_archive_round_trip(spark):
    bodies = [None, "", "<p>é😀</p>", "<p>same</p>", "x" * 2_000_000, "\r\n\r\n"]
    rows = [(k, URLS[k % len(URLS)], bodies[k % 7] if k % 7 < 6 else f"own {k}", 1) for k in range(400)]
    rows += [rows[9], (None, "http://a.com/", "<p>same</p>", 1), (None, None, None, None)]
    got = archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string, key int").repartition(5)).collect()
    first = {}
    for page, _, html, _ in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        response = page is None or first[html or ""] == page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, "response" if response else "revisit", None if response else first[html or ""]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_archive_of_no_pages(spark):
    assert archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_control_characters_in_hosts(spark):
    urls = ["http://a\tb.com/1", "http://a\nb.com/2", "http://\n/", "http://ab.com/3", "http://x.com\t", "http://a b.com/\t4"]  # deliberately broken
    pages = spark.createDataFrame([(k, u, f"page {k}") for k, u in enumerate(urls * 20)], "page_id long, url string, html string")
    assert sorted(r.page_id for r in archived_pages(pages).collect()) == list(range(120))


def test_a_very_long_host_and_an_archive_read_by_several_tasks(spark, monkeypatch):
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    hosts = spark.createDataFrame([(1, "http://" + "a." * 500_000 + "example.com/en/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in page_verdicts(hosts, rules).collect()] == [("example.com/en/", "block")]

    monkeypatch.setattr(warc, "BYTES_PER_TASK", 4_000)
    pages = spark.createDataFrame([(k, f"http://a.com/{k}", f"<p>{k}</p>" * 50) for k in range(100)], "page_id long, url string, html string")
    found = archived_pages(pages)
    assert found.rdd.getNumPartitions() > 5 and found.count() == 100
