"""Records whose content spans several physical lines, rejoined and re-judged.

The feed judges every physical line alone, so a record whose content holds
a line break arrives as a first line (often rejected, sometimes accepted
with a cut body) followed by *fragments*: lines that neither start like a
record (digits, then a comma) nor are blank or a header. This report
rejoins a line that leaves a quote open with the fragments up to the closing
one, using ``\\n`` as the lost line break, and tells whether the text then fits
the record grammar.

Fragment runs are found without a per-file window: fragments are ranked in
(file, line) order by a distributed sort, and within a run
``line_no - rank`` is constant, so (file, line_no - rank) names the run.
Only fragments and the lines right before runs are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators.articles import ARTICLE_FIELDS, ARTICLE_HEADER, field_columns, is_record, with_fields
from feedsmith.operators.grades import is_blank
from feedsmith.plans.corpus import ARTICLES_CTE_SQL, RECORD_PATTERN_RE2, corpus_records
from feedsmith.session import materialize
from feedsmith.sources.lines import in_source_order

# A line that starts like a record: a run of digits (any script), then a comma.
RECORD_START = r"\A\p{Nd}+,"


def leaves_quote_open(line: Column) -> Column:
    """An odd number of quotes, not counting escaped ones."""
    plain = F.regexp_replace(line, r"\\.", "")
    return F.length(F.regexp_replace(plain, '[^"]', "")) % 2 == 1


def multiline_fragments(records: DataFrame) -> DataFrame:
    """One row per run of fragment lines, with the record that the run completes.

    Columns: source_file, first_line_no (the record's first line, or the
    run's first fragment when no record line precedes it), last_line_no,
    lines (physical lines from the first to the last), start_accepted (the
    first line alone fits the grammar), recovered and the nine fields of a
    recovered record (null otherwise).

    Only an open quote carries a record over a line end. So a record is
    rejoined from a line that leaves a quote open up to the next fragment that
    closes it; all other fragments are reported where they stand and never
    gathered.
    """
    line = F.col("line")
    fragments = materialize(
        records.where(~line.rlike(RECORD_START) & ~is_blank(line) & (line != ARTICLE_HEADER)).select(
            "source_file", "line_no", "line"
        ),
        "record-fragments",
    )
    ranked = in_source_order(fragments).withColumn("_run", F.col("line_no") - F.col("position"))
    keys = ["source_file", "_run"]
    stats = ranked.groupBy(*keys).agg(
        F.min("line_no").alias("_head"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("_fragments"),
        F.min(F.when(leaves_quote_open(line), F.col("line_no"))).alias("_close"),
    )
    runs = materialize(stats, "fragment-runs")
    # The line before each run, if it starts like a record: a join of the
    # lines with the (few) run heads instead of a second pass over all lines.
    before = runs.select("source_file", (F.col("_head") - 1).alias("line_no"))
    starts = (
        records.join(before, ["source_file", "line_no"], "left_semi")
        .where(line.rlike(RECORD_START))
        .select(
            "source_file",
            (F.col("line_no") + 1).alias("_head"),
            F.col("line_no").alias("_start_no"),
            F.col("line").alias("_start"),
        )
    )
    joined = materialize(runs.join(starts, ["source_file", "_head"], "left"), "fragment-starts")
    whole = joined.where(leaves_quote_open(F.col("_start")) & F.col("_close").isNotNull()).select(*keys, "_close")
    texts = (
        ranked.join(whole, keys).where(F.col("line_no") <= F.col("_close"))
        .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    )
    joined = joined.join(texts, keys, "left")
    text = F.concat_ws("\n", F.col("_start"), F.concat_ws("\n", F.col("_parts.line")))
    rejoined = joined.select(
        "source_file",
        F.coalesce(F.col("_start_no"), F.col("_head")).alias("first_line_no"),
        "last_line_no",
        (F.col("_fragments") + F.when(F.col("_start").isNotNull(), 1).otherwise(0)).alias("lines"),
        F.coalesce(is_record(F.col("_start")), F.lit(False)).alias("start_accepted"),
        F.col("_parts").isNotNull().alias("_assembled"),
        text.alias("line"),
    )
    split = with_fields(rejoined, allow_breaks=True)
    ok = F.col("_accepted") & F.col("_assembled")
    return split.select(
        "source_file",
        "first_line_no",
        "last_line_no",
        "lines",
        "start_accepted",
        F.coalesce(ok, F.lit(False)).alias("recovered"),
        *[F.when(ok, c).alias(name) for c, name in zip(field_columns(), ARTICLE_FIELDS)],
    )


def multiline_fragments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line records of the stored corpus, rejoined and re-judged."""
    return multiline_fragments(corpus_records(spark, tables_dir))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_FIELD_LIST = ", ".join(f"'{f}'" for f in ARTICLE_FIELDS)

_ODD_QUOTES = """(length(regexp_replace(regexp_replace(line, '\\\\.', '', 'g'), '[^"]', '', 'g')) % 2 = 1)"""

MULTILINE_FRAGMENTS_SQL = f"""WITH {ARTICLES_CTE_SQL},
fragments AS (
  SELECT source_file, line_no, line FROM records
  WHERE NOT regexp_matches(line, '^\\p{{Nd}}+,') AND NOT regexp_full_match(line, '[\\x00-\\x20]*')
    AND line <> '{ARTICLE_HEADER}'
),
runs AS (
  SELECT source_file, min(line_no) AS head, max(line_no) AS last_line_no, count(*) AS n, bool_or(odd) AS closed,
         string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(line_no <= closing, false)) AS body
  FROM (SELECT *, min(line_no) FILTER (odd) OVER (PARTITION BY source_file, run) AS closing
        FROM (SELECT *, {_ODD_QUOTES} AS odd,
                     line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run FROM fragments))
  GROUP BY source_file, run
),
starts AS (SELECT source_file, line_no, line FROM records WHERE regexp_matches(line, '^\\p{{Nd}}+,')),
joined AS (
  SELECT r.source_file, coalesce(s.line_no, r.head) AS first_line_no, r.last_line_no,
         r.n + CASE WHEN s.line IS NULL THEN 0 ELSE 1 END AS lines,
         coalesce(regexp_full_match(s.line, '{RECORD_PATTERN_RE2}'), false) AS start_accepted,
         CASE WHEN closed AND {_ODD_QUOTES} THEN s.line || chr(10) || r.body ELSE '' END AS text
  FROM runs r LEFT JOIN starts s ON s.source_file = r.source_file AND s.line_no = r.head - 1
),
judged AS (
  SELECT *, regexp_full_match(text, '{RECORD_PATTERN_RE2}') AS ok,
         regexp_extract(text, '{RECORD_PATTERN_RE2}', [{_FIELD_LIST}]) AS f
  FROM joined
)
SELECT source_file, first_line_no, last_line_no, lines, start_accepted, ok AS recovered,
       {", ".join(f"CASE WHEN ok THEN f.{n} END AS {n}" for n in ARTICLE_FIELDS)}
FROM judged"""
