"""Property checks of the record grammar and the feed on generated lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedsmith.operators.articles import ARTICLE_FIELDS, RECORD_PATTERN_RE2, parse_articles, rejected_lines

# The grammar as a Python backtracking regex: a brute-force reference.
PY_PATTERN = re.compile(RECORD_PATTERN_RE2.replace(r"\z", r"\Z"))

# Lines built from the characters that matter to the grammar.
ALPHABET = st.sampled_from(list(',"\\ab1 é'))
FIELD = st.one_of(
    st.text(ALPHABET, max_size=6),
    st.builds(lambda s: '"' + s + '"', st.text(st.sampled_from(list('a,\\" ')), max_size=6)),
)
LINE = st.one_of(
    st.text(ALPHABET, max_size=40),
    st.builds(lambda idx, fs: idx + "," + ",".join(fs), st.sampled_from(["1", "12", "x", ""]),
              st.lists(FIELD, min_size=7, max_size=11)),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40))
def test_grammar_matches_backtracking_reference(spark, lines):
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "source_file string, line_no long, line string")
    parsed = {r["line_no"]: [r[f] for f in ARTICLE_FIELDS] for r in parse_articles(df.repartition(3)).collect()}
    rejected = {r["line_no"] for r in rejected_lines(df).collect()}
    for i, line in enumerate(lines):
        m = PY_PATTERN.fullmatch(line)
        if m is None:
            assert i in rejected and i not in parsed
        else:
            assert i not in rejected
            assert parsed[i] == list(m.groups())
    assert len(parsed) + len(rejected) == len(lines)


TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_json_encoders_round_trip(spark, rows):
    import json

    from feedsmith.functions.json import canonical_json, decode_members, message_json

    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(
        "a", "b", message_json(["a", "b"]).alias("m"), canonical_json(["a", "b"]).alias("c")
    ).collect()
    for r in out:
        assert json.loads(r["m"]) == {"a": r["a"], "b": r["b"]}
        assert json.loads(r["c"]) == {"a": r["a"], "b": r["b"]}
    from pyspark.sql import functions as F

    ok, members = decode_members(F.col("c"), ["a", "b"])
    decoded = df.select(canonical_json(["a", "b"]).alias("c")).select(ok.alias("ok"), *members).collect()
    assert all(r["ok"] for r in decoded)
    assert sorted((r["a"], r["b"]) for r in decoded) == sorted(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.characters(blacklist_categories=("Cs",)), max_size=700), min_size=1, max_size=10))
def test_truncation_is_idempotent_and_bounded(spark, texts):
    from feedsmith.functions.text import truncate_text

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", truncate_text("t").alias("once"), truncate_text(truncate_text("t")).alias("twice")).collect()
    for r in out:
        assert r["once"] == r["twice"]
        if len(r["t"]) <= 500:
            assert r["once"] == r["t"]
        else:
            assert r["once"] == r["t"][:500] + ".." and len(r["once"]) == 502


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["articles1.csv", "articles10.csv", "articles2.csv", "articles3 - Copy.csv"]),
                  st.integers(min_value=1, max_value=40)),
        min_size=1,
        max_size=60,
        unique=True,
    ),
    st.integers(min_value=1, max_value=6),
)
def test_source_order_matches_a_sort(spark, keys, parts):
    from feedsmith.sources.lines import in_source_order

    df = spark.createDataFrame([(f, n, f"{f}:{n}") for f, n in keys], "source_file string, line_no long, line string")
    got = [(r["source_file"], r["line_no"]) for r in in_source_order(df.repartition(parts)).orderBy("position").collect()]
    assert got == sorted(keys)
    positions = [r["position"] for r in in_source_order(df).collect()]
    assert sorted(positions) == list(range(1, len(keys) + 1))


LINE_TEXT = st.text(st.sampled_from(list("ab ,\"é😀\r")), max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(LINE_TEXT, max_size=200), min_size=1, max_size=3), st.booleans())
def test_scan_lines_round_trips_files(spark, files, final_newline):
    import tempfile

    from feedsmith.sources.lines import scan_lines

    folder = tempfile.mkdtemp(prefix="feedsmith-prop-")
    want = []
    for i, lines in enumerate(files):
        name = f"articles{i}.csv"
        text = "\n".join(lines) + ("\n" if final_newline and lines else "")
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        # Python's view of the same file: split at \n, one final \r dropped.
        pieces = text.split("\n")
        if text.endswith("\n") or not text:
            pieces = pieces[:-1]
        want += [(name, n + 1, p[:-1] if p.endswith("\r") else p) for n, p in enumerate(pieces)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted(tuple(r) for r in scan_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)
