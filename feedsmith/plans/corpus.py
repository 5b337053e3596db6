"""Reports over the article corpus: accepted records grouped and counted.

Each report takes the accepted articles (``parse_articles`` output: file,
line number and nine verbatim fields) and returns a small table. Text is
compared verbatim: case, spaces and quotes matter, so ``"Harbor Times"`` and
``Harbor Times`` are different publications.

Every aggregate runs map-side first (partial aggregation), so a publication
or id holding a large share of the rows costs one aggregate entry per task
before the shuffle, never one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.functions.text import BODY_LIMIT
from feedsmith.operators.articles import ARTICLE_FIELDS, RECORD_PATTERN_RE2, parse_articles
from feedsmith.sources.lines import ARTICLE_GLOB, drop_headers, lines_from_table
from feedsmith.session import materialize
from feedsmith.tables import read_table

# Sketch size (log2 of buckets) of the distinct-count estimates: about 0.4%
# relative standard error, and exact-in-practice below a few thousand values
# (the sketch keeps a list of 26-bit coupons until it fills).
HLL_LG_K = 16
# Rank accuracy of the percentile sketches: rank error at most n / this.
PERCENTILE_ACCURACY = 10_000


def corpus_lines(spark: SparkSession, tables_dir: str, glob: str = ARTICLE_GLOB) -> DataFrame:
    """The stored article folder: lines of ``articles*.csv`` files, terminators removed."""
    return lines_from_table(read_table(spark, tables_dir, "article_lines"), glob)


def corpus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines after line 1 of each file: what the feed judges."""
    return drop_headers(corpus_lines(spark, tables_dir))


def accepted_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted corpus records: source_file, line_no and the nine fields."""
    return parse_articles(corpus_records(spark, tables_dir))


def content_chars(c="content"):
    return F.length(F.col(c)).cast("bigint")


def nonempty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def publication_article_counts(articles: DataFrame) -> DataFrame:
    """Per publication: accepted lines (repeats counted) and distinct non-empty ids."""
    return articles.groupBy("publication").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct(nonempty("id")).alias("distinct_ids"),
    )


def publication_month_counts(articles: DataFrame) -> DataFrame:
    """Accepted lines per publication, year and month, grouped as written."""
    return articles.groupBy("publication", "year", "month").agg(
        F.count(F.lit(1)).alias("articles")
    )


def content_length_profile(articles: DataFrame, limit: int = BODY_LIMIT) -> DataFrame:
    """Per publication: count, min/max/mean content length, contents the feed shortens."""
    n = content_chars()
    return articles.groupBy("publication").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min(n).alias("min_chars"),
        F.max(n).alias("max_chars"),
        F.avg(n).alias("avg_chars"),
        F.count_if(n > limit).alias("shortened"),
    )


def content_length_quantiles(articles: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per publication: approximate 50th, 90th and 99th percentile content length.

    A mergeable quantile sketch per publication; each result is an actual
    length whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(content_chars(), [0.5, 0.9, 0.99], accuracy)
    return articles.groupBy("publication").agg(q.alias("q")).select(
        "publication",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_ids(articles: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per publication: estimated distinct non-empty ids, from a mergeable HLL sketch."""
    return articles.groupBy("publication").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(nonempty("id"), lg_k)).cast("double").alias("approx_ids")
    )


def top_authors(articles: DataFrame, k: int = 5) -> DataFrame:
    """Per publication, the ``k`` authors with most accepted lines (ties by name).

    Counts are aggregated first, then ranked; Spark limits each window
    partition to ``k`` rows before the shuffle.
    """
    counts = (
        articles.where(F.col("author") != "")
        .groupBy("publication", "author")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    w = Window.partitionBy("publication").orderBy(F.col("articles").desc(), F.col("author").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("publication", "rank", "author", "articles")
    )


def duplicate_ids(articles: DataFrame) -> DataFrame:
    """Ids on two or more accepted lines: lines, distinct files, distinct contents.

    Contents are compared by their SHA-256 digest, so the shuffle carries 64
    characters per row instead of bodies of any length.
    """
    with_id = articles.where(F.col("id") != "").select(
        "id", "source_file", F.sha2(F.col("content"), 256).alias("digest")
    )
    return (
        with_id.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("digest").alias("versions"),
        )
        .where(F.col("lines") >= 2)
    )


def latest_by_id(articles: DataFrame, order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """One row per non-empty id: the line last in ``order`` (file name as text, then line).

    ``max`` over a struct led by the order columns picks it in one
    aggregation with map-side combine: a hot id never gathers all its rows
    in one task.
    """
    payload = [c for c in articles.columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("b")
    return (
        articles.where(F.col("id") != "")
        .groupBy(F.col("id").alias("_key"))
        .agg(best)
        .select("b.*")
    )


def unlike_first(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Files of ``candidates`` (``source_file, first_file``) with a line that differs from their first file's.

    The candidates' names go to the lines, so that only their lines are shuffled.
    """
    is_first = F.col("source_file") == F.col("first_file")
    members = lines.join(candidates.where(~is_first), "source_file")
    firsts = lines.join(candidates.where(is_first).select("source_file"), "source_file").select(
        F.col("source_file").alias("first_file"), "line_no", F.col("line").alias("first_line")
    )
    return (
        members.join(firsts, ["first_file", "line_no"], "left")
        .where(F.col("first_line").isNull() | (F.col("first_line") != F.col("line")))
        .select("source_file")
        .distinct()
    )


def copied_files(lines: DataFrame) -> DataFrame:
    """Pairs of files with the same line count and equal text at every line number.

    Each file gets a fingerprint: its line count and two position-sensitive
    64-bit hash sums, in exact integer arithmetic. Only files that share a
    fingerprint can be copies. Each such file is then compared line by line
    with its group's first file (a join on line number), so a hash
    collision can never report a false pair. The cost stays linear in the
    candidates' lines, and pairs are formed only among files that verified
    equal to that first file.
    """
    h1 = F.xxhash64(F.lit("copy-a"), F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("copy-b"), F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    prints = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    prints = materialize(prints, "file-fingerprints")
    groups = prints.groupBy("lines", "h1", "h2").agg(
        F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("members")
    ).where(F.col("members") > 1)
    candidates = prints.join(groups, ["lines", "h1", "h2"]).select("source_file", "first_file", "lines")
    # Written, so that Spark knows their size and broadcasts them only if they are few.
    candidates = materialize(candidates, "copy-candidates")
    mismatched = unlike_first(lines, candidates)
    # One small row per verified file, written once: the pairing below reads
    # it twice without repeating the verification.
    verified = materialize(candidates.join(mismatched, "source_file", "left_anti"), "copied-files")
    a = verified.alias("a")
    b = verified.alias("b")
    return a.join(
        b,
        (F.col("a.first_file") == F.col("b.first_file")) & (F.col("a.source_file") < F.col("b.source_file")),
    ).select(
        F.col("a.source_file").alias("file_a"),
        F.col("b.source_file").alias("file_b"),
        F.col("a.lines").alias("lines"),
    )


# Entry points over a folder of tables ---------------------------------------


def publication_article_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted articles and distinct non-empty ids per publication, over the stored corpus."""
    return publication_article_counts(accepted_articles(spark, tables_dir))


def publication_month_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted articles per publication, year and month as written, over the stored corpus."""
    return publication_month_counts(accepted_articles(spark, tables_dir))


def content_length_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content length profile per publication, over the stored corpus."""
    return content_length_profile(accepted_articles(spark, tables_dir))


def content_length_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate content length percentiles per publication, over the stored corpus."""
    return content_length_quantiles(accepted_articles(spark, tables_dir))


def approx_distinct_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per publication, over the stored corpus."""
    return approx_distinct_ids(accepted_articles(spark, tables_dir))


def top_authors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most prolific authors of each publication, over the stored corpus."""
    return top_authors(accepted_articles(spark, tables_dir))


def duplicate_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more accepted lines, over the stored corpus."""
    return duplicate_ids(accepted_articles(spark, tables_dir))


def latest_by_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current article per id (last in file-name, line order), over the stored corpus."""
    return latest_by_id(accepted_articles(spark, tables_dir)).select(
        "source_file", "line_no", *ARTICLE_FIELDS
    )


def copied_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of line-for-line identical article files, over the stored corpus."""
    return copied_files(corpus_lines(spark, tables_dir))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_FIELD_LIST_SQL = ", ".join(f"'{f}'" for f in ARTICLE_FIELDS)
_FIELD_COLUMNS_SQL = ", ".join(f"f.{f} AS {f}" for f in ARTICLE_FIELDS)

# Corpus lines, the records after line 1, and the accepted articles.
ARTICLES_CTE_SQL = f"""
corpus AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
  FROM article_lines
  WHERE regexp_full_match(source_file, 'articles.*\\.csv')
),
records AS (SELECT * FROM corpus WHERE line_no > 1),
matched AS (
  SELECT source_file, line_no, line,
         regexp_extract(line, '{RECORD_PATTERN_RE2}', [{_FIELD_LIST_SQL}]) AS f
  FROM records
  WHERE regexp_full_match(line, '{RECORD_PATTERN_RE2}')
),
articles AS (SELECT source_file, line_no, line, {_FIELD_COLUMNS_SQL} FROM matched)
"""

PUBLICATION_ARTICLE_COUNTS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT publication, count(*) AS articles,
       count(DISTINCT CASE WHEN id <> '' THEN id END) AS distinct_ids
FROM articles GROUP BY publication"""

PUBLICATION_MONTH_COUNTS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT publication, year, month, count(*) AS articles
FROM articles GROUP BY publication, year, month"""

CONTENT_LENGTH_PROFILE_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT publication, count(*) AS articles,
       min(length(content))::BIGINT AS min_chars, max(length(content))::BIGINT AS max_chars,
       avg(length(content))::DOUBLE AS avg_chars,
       count(*) FILTER (WHERE length(content) > 500) AS shortened
FROM articles GROUP BY publication"""

CONTENT_LENGTH_QUANTILES_SQL = f"""WITH {ARTICLES_CTE_SQL},
ranked AS (
  SELECT publication, length(content)::BIGINT AS n_chars,
         row_number() OVER (PARTITION BY publication ORDER BY length(content)) AS r,
         count(*) OVER (PARTITION BY publication) AS n
  FROM articles
)
SELECT publication,
       max(n_chars) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS p50,
       max(n_chars) FILTER (WHERE r = greatest(1, ceil(0.9 * n))) AS p90,
       max(n_chars) FILTER (WHERE r = greatest(1, ceil(0.99 * n))) AS p99
FROM ranked GROUP BY publication"""

APPROX_DISTINCT_IDS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT publication, count(DISTINCT CASE WHEN id <> '' THEN id END)::DOUBLE AS approx_ids
FROM articles GROUP BY publication"""

TOP_AUTHORS_SQL = f"""WITH {ARTICLES_CTE_SQL},
counts AS (
  SELECT publication, author, count(*) AS articles FROM articles
  WHERE author <> '' GROUP BY publication, author
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY publication ORDER BY articles DESC, author ASC) AS r
  FROM counts
)
SELECT publication, r::INTEGER AS rank, author, articles FROM ranked WHERE r <= 5"""

DUPLICATE_IDS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT id, count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT content) AS versions
FROM articles WHERE id <> '' GROUP BY id HAVING count(*) >= 2"""

LATEST_BY_ID_SQL = f"""WITH {ARTICLES_CTE_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) AS r
  FROM articles WHERE id <> ''
)
SELECT source_file, line_no, {", ".join(ARTICLE_FIELDS)} FROM ranked WHERE r = 1"""

COPIED_FILES_SQL = f"""WITH {ARTICLES_CTE_SQL},
sizes AS (SELECT source_file, count(*) AS lines FROM corpus GROUP BY source_file),
pairs AS (
  SELECT a.source_file AS file_a, b.source_file AS file_b, a.lines
  FROM sizes a JOIN sizes b ON a.lines = b.lines AND a.source_file < b.source_file
),
same AS (
  SELECT p.file_a, p.file_b, count(*) AS equal_lines
  FROM pairs p
  JOIN corpus x ON x.source_file = p.file_a
  JOIN corpus y ON y.source_file = p.file_b AND y.line_no = x.line_no AND y.line = x.line
  GROUP BY p.file_a, p.file_b
)
SELECT p.file_a, p.file_b, p.lines FROM pairs p
JOIN same s ON s.file_a = p.file_a AND s.file_b = p.file_b AND s.equal_lines = p.lines"""
