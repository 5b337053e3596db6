"""Authors that publications share, estimated from small summaries instead of the topic.

A summary is a theta sketch of the distinct authors of a publication on one day.
Sketches can be merged and intersected, so any span of days is answered from the
table of summaries alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.plans.topic import DECODED_CTE_SQL, decoded_messages, topic_records
from feedsmith.session import fresh_dir

#: Log2 of a sketch's size. Up to 16,384 authors are counted exactly; beyond that the
#: standard error is under 1% of all authors of a pair.
THETA_LG_K = 14


def write_author_summaries(messages: DataFrame, path: str) -> None:
    """One row per publication and day of producer time, with a sketch of its authors.

    Days are written as folders, and only those in ``messages`` are replaced, so a day
    can be summarised again after late records. Messages without an author are ignored.
    """
    daily = messages.where("author != ''").groupBy("publication", F.to_date("timestamp").alias("day")).agg(F.theta_sketch_agg("author", THETA_LG_K).alias("authors"))
    daily.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def shared_authors(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Per pair of publications, estimated authors in both and in at least one, over a span of days.

    Both ends of the span are included; by default it holds all days. The pairs are
    made of one merged sketch per publication.
    """
    for day, outside in ((first_day, F.col("day") < F.lit(first_day)), (last_day, F.col("day") > F.lit(last_day))):
        if day is not None:
            summaries = summaries.where(~outside)
    merged = summaries.groupBy("publication").agg(F.theta_union_agg("authors", THETA_LG_K).alias("authors"))
    a, b = (merged.select(F.col("publication").alias(f"publication_{k}"), F.col("authors").alias(f"authors_{k}")) for k in "ab")
    estimate = lambda merge: F.theta_sketch_estimate(merge).cast("double")
    return a.join(b, F.col("publication_a") < F.col("publication_b")).select(
        "publication_a", "publication_b", estimate(F.theta_intersection("authors_a", "authors_b")).alias("shared_authors"),
        estimate(F.theta_union("authors_a", "authors_b", THETA_LG_K)).alias("all_authors"),
    )


def shared_authors_from_tables(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Shared authors on the stored topic, from summaries written first."""
    path = fresh_dir(spark, "author-summaries")
    write_author_summaries(decoded_messages(topic_records(spark, tables_dir)), path)
    summaries = spark.read.schema("publication string, authors binary, day date").parquet(path)
    return shared_authors(summaries, first_day, last_day)


# Reference SQL (DuckDB, over the stored tables): exact counts.

SHARED_AUTHORS_SQL = f"""WITH {DECODED_CTE_SQL},
wrote AS (SELECT DISTINCT publication, author FROM decoded WHERE author <> ''),
totals AS (SELECT publication, count(*) AS n FROM wrote GROUP BY publication),
both_wrote AS (
  SELECT a.publication AS pa, b.publication AS pb, count(*) AS n
  FROM wrote a JOIN wrote b ON a.author = b.author AND a.publication < b.publication GROUP BY ALL
)
SELECT a.publication AS publication_a, b.publication AS publication_b, coalesce(s.n, 0)::DOUBLE AS shared_authors,
       (a.n + b.n - coalesce(s.n, 0))::DOUBLE AS all_authors
FROM totals a JOIN totals b ON a.publication < b.publication LEFT JOIN both_wrote s ON s.pa = a.publication AND s.pb = b.publication"""
