"""Bursts of messages per publication, from the topic read as a stream.

Each micro-batch adds to a table of clock minutes: first and last producer time, and the
number of messages. As minutes are shorter than the pause that ends a burst, no burst
is cut inside one. So the bursts follow from the table alone, whatever the order in
which messages arrived; a late one may join two bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.plans.outdated import DELIVERED_CTE_SQL
from feedsmith.plans.topic import decoded_messages
from feedsmith.streaming.topic import fresh_records, remember_records

#: Longest pause within a burst, included.
PAUSE_MINUTES = 10


def burst_minutes_job(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the table of minutes in ``out_dir`` up to date with a stream of topic records."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_records(spark, batch, f"{out_dir}/seen", batch_id)
        minutes = decoded_messages(fresh).groupBy("publication", F.window("timestamp", "1 minute").start.alias("minute")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("messages")
        )
        minutes.write.mode("overwrite").parquet(f"{out_dir}/minutes/batch_id={batch_id}")
        remember_records(fresh, f"{out_dir}/seen", batch_id)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_bursts(spark: SparkSession, out_dir: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per burst: ``publication, burst_start, burst_end, messages, busiest_minute``.

    ``pause_minutes`` is at least 1. A window holds a publication's minutes, not its messages.
    """
    minutes = spark.read.parquet(f"{out_dir}/minutes").groupBy("publication", "minute").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages")
    )
    order = Window.partitionBy("publication").orderBy("minute")
    resumes = F.lag("last").over(order) + F.expr(f"INTERVAL '{pause_minutes}' MINUTE") >= F.col("first")
    numbered = minutes.withColumn("_begins", F.when(resumes, 0).otherwise(1)).withColumn("_burst", F.sum("_begins").over(order))
    return numbered.groupBy("publication", "_burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("messages").alias("messages"), F.max("messages").alias("busiest_minute")
    ).drop("_burst")


# Reference SQL (DuckDB, over the stored tables) ----------------------------

BURSTS_SQL = f"""WITH {DELIVERED_CTE_SQL},
placed AS (
  SELECT publication, "timestamp", CASE WHEN lag("timestamp") OVER o + INTERVAL {PAUSE_MINUTES} MINUTE >= "timestamp" THEN 0 ELSE 1 END AS begins
  FROM distinct_decoded WINDOW o AS (PARTITION BY publication ORDER BY "timestamp")
),
numbered AS (SELECT publication, "timestamp", sum(begins) OVER (PARTITION BY publication ORDER BY "timestamp") AS burst FROM placed),
minutes AS (SELECT publication, burst, min("timestamp") AS first, max("timestamp") AS last, count(*) AS n FROM numbered GROUP BY publication, burst, date_trunc('minute', "timestamp"))
SELECT publication, min(first) AS burst_start, max(last) AS burst_end, sum(n)::BIGINT AS messages, max(n) AS busiest_minute
FROM minutes GROUP BY publication, burst"""
