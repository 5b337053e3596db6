"""Keywords of each article: the words it uses often and the rest of the corpus seldom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.plans.corpus import LATEST_BY_ID_SQL, accepted_articles, latest_by_id
from feedsmith.session import materialize

KEYWORDS = 10


def article_keywords(articles: DataFrame, top: int = KEYWORDS) -> DataFrame:
    """``id, rank, word, occurrences, articles, score`` for up to ``top`` words of each article.

    ``articles`` has one row per ``id``, with ``title`` and ``content``. Words are runs of
    letters in lower case. The score is the word's occurrences in the article times the
    logarithm of all articles over those that hold it; equal ones rank by more
    occurrences, then by word. A word in every article is no keyword.
    """
    found = F.regexp_extract_all(F.concat_ws("\n", "title", "content"), F.lit(r"\p{L}+"), F.lit(0))
    words = articles.select("id", F.explode(F.transform(found, F.lower)).alias("word"))
    counts = materialize(words.groupBy("id", "word").agg(F.count("*").alias("occurrences")), "article-words")
    total = articles.count()
    held = counts.groupBy("word").agg(F.count("*").alias("articles")).where(F.col("articles") < total)
    scored = counts.join(held, "word").withColumn("score", F.col("occurrences") * F.log(F.lit(float(total)) / F.col("articles")))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.desc("occurrences"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("id", "rank", "word", "occurrences", "articles", "score")


def article_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of the current articles of the stored folder."""
    return article_keywords(materialize(latest_by_id(accepted_articles(spark, tables_dir)).select("id", "title", "content"), "current-articles"))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

ARTICLE_KEYWORDS_SQL = rf"""WITH latest AS ({LATEST_BY_ID_SQL}),
words AS (SELECT id, lower(unnest(regexp_extract_all(title || chr(10) || content, '\p{{L}}+'))) AS word FROM latest),
counts AS (SELECT id, word, count(*) AS occurrences FROM words GROUP BY ALL),
held AS (SELECT word, count(*) AS articles FROM counts GROUP BY word),
scored AS (SELECT *, occurrences * ln((SELECT count(*) FROM latest)::DOUBLE / articles) AS score FROM counts JOIN held USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, occurrences DESC, word) AS rank FROM scored WHERE articles < (SELECT count(*) FROM latest))
SELECT id, rank::INTEGER AS rank, word, occurrences, articles, score FROM ranked WHERE rank <= {KEYWORDS}"""
