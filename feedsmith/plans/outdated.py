"""Messages that sent outdated text: each one against the folder's version of its article at that time.

Articles are corrected and republished in later files. A message is up to date if it
holds what the folder's latest version of the article said when it was produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import truncate_text
from feedsmith.operators.articles import ARTICLE_FIELDS
from feedsmith.operators.asof import as_of_join
from feedsmith.plans.corpus import ARTICLES_CTE_SQL, accepted_articles
from feedsmith.plans.delivery import article_key
from feedsmith.plans.feed import SHORTENED_FIELDS_SQL
from feedsmith.plans.topic import DECODED_CTE_SQL, decoded_messages
from feedsmith.tables import read_table


def outdated_messages(articles: DataFrame, files: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per message with an id: the version valid at its time, and whether the message equals it.

    ``articles`` are accepted lines, ``files`` has ``source_file`` and ``landed_at``,
    ``messages`` are decoded records with their ``topic``. Texts are compared as sent,
    with the body shortened, by their digests.
    """
    versions = (
        articles.where("id != ''").withColumn("content", truncate_text(F.col("content")))
        .select("id", "source_file", "line_no", article_key().alias("text_key"))
        .join(files.select("source_file", "landed_at"), "source_file")
    )
    sent = messages.where("id != ''").select("topic", "partition", "offset", "timestamp", "id", article_key().alias("text_key"))
    matched = as_of_join(sent, versions, "id", "timestamp", "landed_at", ("source_file", "line_no"))
    return matched.select(
        "topic", "partition", "offset", "timestamp", "id", "version.source_file", "version.line_no",
        (F.col("text_key") == F.col("version.text_key")).alias("is_current"),
    )


def outdated_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered messages against the versions of the stored article folder."""
    records = read_table(spark, tables_dir, "delivered_messages").dropDuplicates(["topic", "partition", "offset"])
    return outdated_messages(accepted_articles(spark, tables_dir), read_table(spark, tables_dir, "article_files"), decoded_messages(records, keep=("topic",)))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_NINE = ", ".join(ARTICLE_FIELDS)
#: Decoded records of the delivered topic, each (topic, partition, offset) once in ``distinct_decoded``.
DELIVERED_CTE_SQL = (
    DECODED_CTE_SQL.replace("FROM feed_messages", "FROM delivered_messages")
    .replace('SELECT "partition"', 'SELECT topic, "partition"').replace('PARTITION BY "partition"', 'PARTITION BY topic, "partition"')
)

OUTDATED_MESSAGES_SQL = f"""WITH {ARTICLES_CTE_SQL}, {DELIVERED_CTE_SQL},
sendable AS (SELECT source_file, line_no, {SHORTENED_FIELDS_SQL} FROM articles WHERE id <> ''),
versions AS (SELECT id AS version_id, source_file, line_no, landed_at, ({_NINE}) AS said FROM sendable JOIN article_files USING (source_file))
SELECT topic, "partition", "offset", "timestamp", id, source_file, line_no, ({_NINE}) = said AS is_current
FROM distinct_decoded LEFT JOIN versions ON version_id = id AND landed_at <= "timestamp"
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1"""
