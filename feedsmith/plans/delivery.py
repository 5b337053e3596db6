"""Delivery of the corpus to the topic: what never arrived, and how long the rest took.

A *record* is the nine article fields as the feed sends them, the body
shortened. Lines that give equal fields, such as those of copied files, are
one record. A record is delivered when a decodable topic value holds the same
nine fields; its retrieval time, JSON layout and place on the topic don't matter.

Both jobs reduce the corpus to distinct records before they join it with the
topic, and the topic side of the join carries a digest instead of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import truncate_text
from feedsmith.functions.time import MAX_LAG_SECONDS, micros_between
from feedsmith.operators.articles import ARTICLE_FIELDS, parse_records, to_messages
from feedsmith.plans.corpus import ARTICLES_CTE_SQL, accepted_articles, corpus_records
from feedsmith.plans.feed import DEFAULT_TOPIC, REPORT_AS_OF, SHORTENED_FIELDS_SQL, shifted_time_sql, timestamp_text_sql
from feedsmith.plans.topic import DECODED_CTE_SQL, decoded_messages
from feedsmith.session import fresh_dir, materialize
from feedsmith.tables import read_table


def article_key() -> Column:
    """SHA-256 of the nine fields, each led by its length, so that no separator can be taken for text."""
    parts = []
    for f in ARTICLE_FIELDS:
        parts += [F.length(F.col(f)).cast("string"), F.lit(":"), F.col(f)]
    return F.sha2(F.concat(*parts), 256)


def undelivered_records(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Records (ten message fields) that no decoded message holds, each once.

    Of several lines with equal fields, the earliest retrieval time stands.
    """
    earliest = F.min(F.struct("retrieved", *ARTICLE_FIELDS)).alias("record")
    distinct = records.groupBy(article_key().alias("key")).agg(earliest)
    sent = messages.select(article_key().alias("key")).distinct()
    return distinct.join(sent, "key", "left_anti").select(*(f"record.{c}" for c in (*ARTICLE_FIELDS, "retrieved")))


def resend_missing_job(
    lines: DataFrame,
    messages: DataFrame,
    sink_dir: str,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
) -> DataFrame:
    """Send every accepted article that is not on the topic to a folder sink; returns what was sent.

    ``lines`` are corpus lines without headers, ``messages`` decoded topic
    records. Once the sink's messages are on the topic, another run sends none.
    """
    records = parse_records(lines, as_of=as_of, max_lag_seconds=max_lag_seconds)
    missing = materialize(undelivered_records(records, messages), "undelivered")
    to_messages(missing, topic).write.mode("errorifexists").parquet(sink_dir)
    return missing


def delivery_latency(articles: DataFrame, files: DataFrame, messages: DataFrame) -> DataFrame:
    """Per publication: records, how many arrived, and the time from landing to first message.

    A record lands with the earliest of its files (``files``: ``source_file,
    landed_at``); lines of unlisted files are ignored. Its first message is the
    one with the earliest producer time, which may lie before the landing.
    """
    landed = (
        articles.withColumn("content", truncate_text(F.col("content")))
        .select("source_file", "publication", article_key().alias("key"))
        .join(files.select("source_file", "landed_at"), "source_file")
        .groupBy("key", "publication").agg(F.min("landed_at").alias("landed"))
    )
    first = messages.groupBy(article_key().alias("key")).agg(F.min("timestamp").alias("first"))
    us, seconds = F.col("us"), F.lit(1_000_000.0)
    return (
        landed.join(first, "key", "left")
        .select("publication", micros_between(F.col("landed"), F.col("first")).alias("us"))
        .groupBy("publication").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(us).alias("delivered"),
            (F.min(us) / seconds).alias("min_seconds"),
            (F.max(us) / seconds).alias("max_seconds"),
            # Whole microseconds add up exactly, in whatever order partial sums meet.
            (F.sum(us) / F.nullif(F.count(us), F.lit(0)) / seconds).alias("mean_seconds"),
        )
    )


# Entry points over a folder of tables ---------------------------------------


def resend_missing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the stored corpus that never reached the topic, sent again to a folder sink."""
    messages = decoded_messages(read_table(spark, tables_dir, "delivered_messages"))
    return resend_missing_job(corpus_records(spark, tables_dir), messages, fresh_dir(spark, "resent"), as_of=REPORT_AS_OF)


def delivery_latency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a file's landing to its articles' first messages, per publication."""
    messages = decoded_messages(read_table(spark, tables_dir, "delivered_messages"))
    return delivery_latency(accepted_articles(spark, tables_dir), read_table(spark, tables_dir, "article_files"), messages)


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_NINE = ", ".join(ARTICLE_FIELDS)
_DELIVERED_CTE_SQL = DECODED_CTE_SQL.replace("FROM feed_messages", "FROM delivered_messages")

RESEND_MISSING_SQL = f"""WITH {ARTICLES_CTE_SQL}, {_DELIVERED_CTE_SQL},
sendable AS (SELECT {SHORTENED_FIELDS_SQL}, {timestamp_text_sql(shifted_time_sql())} AS retrieved FROM articles)
SELECT {_NINE}, min(retrieved) AS retrieved FROM sendable
WHERE ({_NINE}) NOT IN (SELECT ({_NINE}) FROM decoded)
GROUP BY {_NINE}"""

DELIVERY_LATENCY_SQL = f"""WITH {ARTICLES_CTE_SQL}, {_DELIVERED_CTE_SQL},
sendable AS (SELECT source_file, {SHORTENED_FIELDS_SQL} FROM articles),
landed AS (SELECT {_NINE}, min(landed_at) AS landed FROM sendable JOIN article_files USING (source_file) GROUP BY {_NINE}),
first_sent AS (SELECT {_NINE}, min("timestamp") AS first FROM decoded GROUP BY {_NINE}),
latencies AS (SELECT publication, epoch_us(first) - epoch_us(landed) AS us FROM landed LEFT JOIN first_sent USING ({_NINE}))
SELECT publication, count(*) AS records, count(us) AS delivered, min(us) / 1000000.0 AS min_seconds,
       max(us) / 1000000.0 AS max_seconds, avg(us) / 1000000.0 AS mean_seconds
FROM latencies GROUP BY publication"""
