"""Alerts on topic partitions that receive nothing for over an hour.

A partition's producer times are kept as clock minutes with their first and last time.
Minutes are shorter than any silence, so the gaps between them are all that is needed,
and records may come in any order. After each micro-batch the table of alerts is
brought up to date: new silences are added with the batch that raised them, and
silences that records ended, split or filled are changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.session import batch_versions

#: Seconds without a record after which a partition is silent.
SILENCE_SECONDS = 3600
_KEY = ["topic", "partition", "silent_from"]
_ALERTS = "topic string, partition int, silent_from timestamp_ntz, silent_until timestamp_ntz, raised bigint"


def silences(minutes: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``topic, partition, silent_from, silent_until`` from ``topic, partition, minute, first, last``.

    ``seconds`` is at least 60. ``silent_until`` is null while a silence lasts, which is
    judged by the latest time of the whole topic.
    """
    merged = minutes.groupBy("topic", "partition", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # A partition's last minute is followed by the topic's latest time.
    latest = merged.groupBy("topic").agg(F.max("last").alias("_now"))
    following = F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("minute"))
    gaps = merged.withColumn("silent_until", following).join(latest, "topic").withColumnRenamed("last", "silent_from")
    long = F.coalesce("silent_until", "_now") > F.col("silent_from") + F.expr(f"INTERVAL '{seconds}' SECOND")
    return gaps.where(long).select(*_KEY, "silent_until")


def silence_alerts_job(spark: SparkSession, records: DataFrame, root: str, checkpoint_dir: str, seconds: int = SILENCE_SECONDS, available_now: bool = True):
    """Keep alerts under ``root`` up to date with a stream of topic records; see :func:`read_silence_alerts`.

    Repeated reads change nothing. A batch that runs again after a failure replaces
    its own folders, so no alert is raised twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        minutes = batch.groupBy("topic", "partition", F.window("timestamp", "1 minute").start.alias("minute")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        minutes.write.mode("overwrite").parquet(f"{root}/minutes/batch_id={batch_id}")
        found = silences(spark.read.parquet(f"{root}/minutes").where(F.col("batch_id") <= batch_id), seconds)
        before = spark.read.schema(_ALERTS).parquet(f"{root}/alerts/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], _ALERTS)
        alerts = found.join(before.select(*_KEY, "raised"), _KEY, "left").withColumn("raised", F.coalesce("raised", F.lit(batch_id)))
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last finished batch, one per silence, with the batch that ``raised`` each."""
    done = batch_versions(spark, f"{root}/alerts")
    return spark.read.schema(_ALERTS).parquet(f"{root}/alerts/batch_id={done[-1]}") if done else spark.createDataFrame([], _ALERTS)


# Reference SQL (DuckDB, over the stored tables) ----------------------------

SILENT_PARTITIONS_SQL = f"""WITH gaps AS (
  SELECT topic, "partition", "timestamp" AS silent_from, lead("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS silent_until,
         max("timestamp") OVER (PARTITION BY topic) AS latest
  FROM feed_messages
)
SELECT topic, "partition", silent_from, silent_until FROM gaps
WHERE coalesce(silent_until, latest) > silent_from + INTERVAL {SILENCE_SECONDS} SECOND"""
