"""Reconciling the corpus with the topic: did every accepted article get delivered?

A corpus record and a topic message match when their nine article fields
are equal, the record's body shortened as the feed shortens it (the
retrieval time is ignored: it is stamped at send time). Per publication the
report counts accepted corpus records, those delivered, those missing, and
distinct topic messages with no corpus record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import truncate_text
from feedsmith.operators.articles import ARTICLE_FIELDS
from feedsmith.plans.corpus import ARTICLES_CTE_SQL, accepted_articles
from feedsmith.plans.delivery import article_key
from feedsmith.plans.topic import DECODED_CTE_SQL, decoded_messages, topic_records

def corpus_topic_reconciliation(articles: DataFrame, messages: DataFrame) -> DataFrame:
    """Per publication: corpus records, delivered, missing, and unmatched topic messages.

    ``articles``: accepted records (nine fields, content as captured);
    ``messages``: decoded topic messages (ten members). Records are counted
    with repeats; topic messages once per distinct article.
    """
    shortened = articles.withColumn("content", truncate_text(F.col("content")))
    corpus = shortened.select(article_key().alias("key"), "publication", F.lit(1).alias("held"), F.lit(False).alias("sent"))
    topic = messages.select(article_key().alias("key"), "publication", F.lit(0).alias("held"), F.lit(True).alias("sent"))
    # Equal articles of both sides meet in one aggregation, combined before the shuffle.
    per_article = corpus.union(topic).groupBy("key", "publication").agg(F.sum("held").alias("held"), F.max("sent").alias("sent"))
    held, sent = F.col("held"), F.col("sent")
    return per_article.groupBy("publication").agg(
        F.sum(held).alias("corpus_records"),
        F.sum(F.when(sent, held).otherwise(0)).alias("delivered"),
        F.sum(F.when(sent, 0).otherwise(held)).alias("missing"),
        F.count_if(held == 0).alias("unmatched_messages"),
    )


def reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_topic_reconciliation(
        accepted_articles(spark, tables_dir), decoded_messages(topic_records(spark, tables_dir))
    )


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_NINE = ", ".join(ARTICLE_FIELDS)
_SHORT = ", ".join(
    "CASE WHEN length(content) > 500 THEN substr(content, 1, 500) || '..' ELSE content END AS content"
    if f == "content"
    else f
    for f in ARTICLE_FIELDS
)

RECONCILIATION_SQL = f"""WITH {ARTICLES_CTE_SQL}, {DECODED_CTE_SQL},
corpus_rows AS (SELECT {_SHORT} FROM articles),
sent AS (SELECT DISTINCT {_NINE} FROM decoded),
per_record AS (
  SELECT c.publication, count(*) AS corpus_records,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sent s WHERE {" AND ".join(f"s.{f} = c.{f}" for f in ARTICLE_FIELDS)})) AS delivered
  FROM corpus_rows c GROUP BY c.publication
),
stray AS (
  SELECT s.publication, count(*) AS unmatched_messages FROM sent s
  WHERE NOT EXISTS (SELECT 1 FROM corpus_rows c WHERE {" AND ".join(f"s.{f} = c.{f}" for f in ARTICLE_FIELDS)})
  GROUP BY s.publication
)
SELECT coalesce(p.publication, s.publication) AS publication,
       coalesce(p.corpus_records, 0) AS corpus_records, coalesce(p.delivered, 0) AS delivered,
       coalesce(p.corpus_records - p.delivered, 0) AS missing,
       coalesce(s.unmatched_messages, 0) AS unmatched_messages
FROM per_record p FULL OUTER JOIN stray s ON p.publication = s.publication"""
