"""The article record grammar on hand-made lines (all text made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.articles import (
    ARTICLE_FIELDS,
    is_record,
    parse_articles,
    reject_reason,
    rejected_lines,
)

# (case, line, expected nine fields or None when the line is rejected)
CASES = [
    ("plain", "0,101,Title,Post,Ann Lee,2020-01-02,2020,1,,Body",
     ["101", "Title", "Post", "Ann Lee", "2020-01-02", "2020", "1", "", "Body"]),
    ("quotes are kept", '1,102,"Rain, sun",P,A,d,y,m,u,"One, two"',
     ["102", '"Rain, sun"', "P", "A", "d", "y", "m", "u", '"One, two"']),
    ("only publication", "2,,,P,,,,,,", ["", "", "P", "", "", "", "", "", ""]),
    ("empty publication", "3,104,T,,A,d,y,m,u,c", None),
    ("quoted empty publication", '4,105,T,"",A,d,y,m,u,c',
     ["105", "T", '""', "A", "d", "y", "m", "u", "c"]),
    ("backslashes are kept", '5,106,"Say \\"hi\\", go",P,A,d,y,m,u,c',
     ["106", '"Say \\"hi\\", go"', "P", "A", "d", "y", "m", "u", "c"]),
    ("doubled quotes, no comma", '6,107,"Say ""hi""",P,A,d,y,m,u,c',
     ["107", '"Say ""hi"""', "P", "A", "d", "y", "m", "u", "c"]),
    ("doubled quotes and a comma", '7,108,T,P,A,d,y,m,u,"Say ""hi"", go"', None),
    ("too few fields", "8,109,T,P,A,d,y,m,c", None),
    ("too many fields", "9,110,T,P,A,d,y,m,u,c,extra", None),
    ("non-numeric index", "x,111,T,P,A,d,y,m,u,c", None),
    ("short line, split inside quotes", '11,112,"a,b",P,A,d,y,m,c',
     ["112", '"a', 'b"', "P", "A", "d", "y", "m", "c"]),
    ("blank line", "", None),
    ("multi-line record, first half", '13,114,T,P,A,d,y,m,u,"starts here',
     ["114", "T", "P", "A", "d", "y", "m", "u", '"starts here']),
    ("multi-line record, second half", 'and ends here"', None),
    ("non-ASCII, spaces kept", "15,116, Blåbær ,P,A,d,y,m,u,été 😀",
     ["116", " Blåbær ", "P", "A", "d", "y", "m", "u", "été 😀"]),
    ("non-ASCII digits in the index", "١٢,117,T,P,A,d,y,m,u,c", None),
    ("header", ",id,title,publication,author,date,year,month,url,content", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i, line) for i, (name, line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_parse_cases(lines):
    got = {r["source_file"]: [r[f] for f in ARTICLE_FIELDS] for r in parse_articles(lines).collect()}
    for name, _, fields in CASES:
        assert got.get(name) == fields, name


def test_rejects_complement_accepts(lines):
    rejected = {r["source_file"] for r in rejected_lines(lines).collect()}
    assert rejected == {name for name, _, fields in CASES if fields is None}
    flags = {r["source_file"]: r["ok"] for r in lines.select("source_file", is_record(F.col("line")).alias("ok")).collect()}
    assert flags == {name: fields is not None for name, _, fields in CASES}


def test_reject_reasons(lines):
    reasons = {
        r["source_file"]: r["reason"]
        for r in rejected_lines(lines).select("source_file", reject_reason(F.col("line")).alias("reason")).collect()
    }
    assert reasons["blank line"] == "blank"
    assert reasons["header"] == "header"
    assert reasons["non-numeric index"] == "bad_index"
    assert reasons["empty publication"] == "empty_publication"
    assert reasons["too few fields"] == "field_count"
    assert reasons["multi-line record, second half"] == "bad_index"


def test_long_quoted_field_does_not_overflow(spark):
    body = '"' + ("word, \\\"quoted\\\" " * 9000) + '"'
    line = "1,2,T,P,A,d,y,m,u," + body
    df = spark.createDataFrame([("f", 2, line)], "source_file string, line_no long, line string")
    row = parse_articles(df).collect()[0]
    assert len(line) > 130_000
    assert row["content"] == body


def test_grammar_runs_once_per_line(lines):
    plan = parse_articles(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1
