"""Rejoining records split over several lines (all article text made up)."""

from feedsmith.plans.fragments import multiline_fragments

LINES = [
    ("articles1.csv", 2, '1,10,T,P,A,d,y,m,u,"first part'),
    ("articles1.csv", 3, "middle, with a comma"),
    ("articles1.csv", 4, 'last part"'),
    ("articles1.csv", 5, "2,11,T,P,A,d,y,m,u,c"),
    ("articles1.csv", 6, ""),
    ("articles1.csv", 7, "orphan after a blank line"),
    ("articles2.csv", 2, "3,12,T,P,A,d,y,m,u,body"),
    ("articles2.csv", 3, "stray words"),
]


def test_runs_rejoined_and_judged(spark):
    records = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    rows = {(r["source_file"], r["first_line_no"]): r for r in multiline_fragments(records).collect()}
    assert set(rows) == {("articles1.csv", 2), ("articles1.csv", 7), ("articles2.csv", 2)}
    first = rows[("articles1.csv", 2)]
    # The first line alone fits the grammar too: its content is a bare "first part.
    assert (first["last_line_no"], first["lines"], first["start_accepted"], first["recovered"]) == (4, 3, True, True)
    assert first["content"] == '"first part\nmiddle, with a comma\nlast part"'
    orphan = rows[("articles1.csv", 7)]
    assert (orphan["lines"], orphan["recovered"], orphan["id"]) == (1, False, None)
    tail = rows[("articles2.csv", 2)]
    assert (tail["start_accepted"], tail["recovered"], tail["content"]) == (True, False, None)


def test_lines_after_an_unclosed_quote_are_listed_not_gathered(spark):
    lines = [("a.csv", 1, '1,10,T,P,A,d,y,m,u,"never closed')] + [("a.csv", k, "junk " * 20) for k in range(2, 3000)]
    row = multiline_fragments(spark.createDataFrame(lines, "source_file string, line_no long, line string")).first()
    assert (row["first_line_no"], row["last_line_no"], row["lines"], row["recovered"]) == (1, 2999, 2999, False)
