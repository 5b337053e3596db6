"""Live alerts on accepted articles that are not on the topic an hour after their file landed.

Landed lines and topic messages come in as two streams, in any order. Every micro-batch
matches new lines with all messages so far, and new messages with the lines that still
wait for theirs. A line that waits beyond its time raises an alert. A message that
arrives late, but was produced in time, withdraws it again.

Folders under the job's root are named by batch id and replaced if a batch runs again,
so a restart neither repeats nor loses an alert:

* ``sent``: digest and producer time of each message;
* ``waiting``: lines without a message so far, with the batch that raised their alert;
* ``clock``: the latest producer time so far;
* ``alerts`` and ``withdrawn``: the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.text import glob_to_regex, strip_terminator, truncate_text
from feedsmith.operators.articles import ARTICLE_FIELDS, parse_articles
from feedsmith.plans.corpus import ARTICLES_CTE_SQL
from feedsmith.plans.delivery import article_key
from feedsmith.plans.feed import SHORTENED_FIELDS_SQL
from feedsmith.plans.outdated import DELIVERED_CTE_SQL
from feedsmith.plans.topic import decoded
from feedsmith.sources.lines import ARTICLE_GLOB, drop_headers

#: Hours after the landing at which an article is overdue, and by which producer clocks may be early.
DUE_HOURS = 1
EARLY_HOURS = 2

LINE_SCHEMA = "source_file string, line_no bigint, line string, landed_at timestamp_ntz"
ALERT_COLUMNS = ["source_file", "line_no", "landed_at", "id", "title", "publication"]
_WAITING = "source_file string, line_no bigint, landed_at timestamp_ntz, id string, title string, publication string, text_key string, raised bigint"
_SENT = "text_key string, sent_at timestamp_ntz, batch_id bigint"


def read_landed_lines_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """Corpus lines without headers and terminators, with their file's landing time, landing as Parquet files in ``folder``."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(folder)
    lines = lines.where(F.col("source_file").rlike(glob_to_regex(ARTICLE_GLOB)))
    return drop_headers(lines).withColumn("line", strip_terminator(F.col("line")))


def _on_time(lines: DataFrame, sent: DataFrame, how: str) -> DataFrame:
    s = sent.select(F.col("text_key").alias("_sent_key"), "sent_at")
    hours = lambda n: F.expr(f"INTERVAL '{n}' HOUR")
    in_time = F.col("sent_at").between(F.col("landed_at") - hours(EARLY_HOURS), F.col("landed_at") + hours(DUE_HOURS))
    return lines.join(s, (F.col("text_key") == F.col("_sent_key")) & in_time, how)


def overdue_alerts_job(spark: SparkSession, lines: DataFrame, records: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the alerts under ``root`` up to date with two streams.

    ``lines`` are corpus lines without headers, with ``landed_at``; ``records`` are topic
    records. Read the alerts with :func:`read_overdue_alerts`.
    """
    landed = parse_articles(lines, keep=("source_file", "line_no", "landed_at")).withColumn("content", truncate_text(F.col("content")))
    landed = landed.select(*ALERT_COLUMNS, article_key().alias("text_key"))
    sent = decoded(records).select(F.when(F.col("decodable"), article_key()).alias("text_key"), F.col("timestamp").alias("sent_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

        def last(name: str, schema: str) -> DataFrame:
            before = f"{root}/{name}/batch_id={batch_id - 1}"
            return spark.read.schema(schema).parquet(before) if batch_id else spark.createDataFrame([], schema)

        batch = batch.persist()
        new_sent = batch.where("sent_at is not null")
        write(new_sent.where("text_key is not null").select("text_key", "sent_at").distinct(), "sent")
        write(new_sent.select("sent_at").union(last("clock", "sent_at timestamp_ntz")).agg(F.max("sent_at").alias("sent_at")), "clock")

        # A replayed batch must not see what later ones wrote.
        every = spark.read.schema(_SENT).parquet(f"{root}/sent").where(F.col("batch_id") <= batch_id)
        arrived = batch.where("landed_at is not null").drop("sent_at")
        first = arrived.agg(F.min("landed_at")).first()[0]
        if first is not None:  # older messages can't be in time for any of the new lines
            every = every.where(F.col("sent_at") >= F.lit(first).cast("timestamp_ntz") - F.expr(f"INTERVAL '{EARLY_HOURS}' HOUR"))
        earlier = last("waiting", _WAITING)
        waiting = _on_time(arrived, every, "left_anti").withColumn("raised", F.lit(None).cast("bigint")).unionByName(_on_time(earlier, new_sent, "left_anti"))
        now = spark.read.parquet(f"{root}/clock/batch_id={batch_id}").first()[0]
        due = F.col("landed_at") + F.expr(f"INTERVAL '{DUE_HOURS}' HOUR") < F.lit(now).cast("timestamp_ntz")
        write(waiting.withColumn("raised", F.when(F.col("raised").isNull() & due, batch_id).otherwise(F.col("raised"))), "waiting")

        write(spark.read.schema(_WAITING).parquet(f"{root}/waiting/batch_id={batch_id}").where(F.col("raised") == batch_id).select(ALERT_COLUMNS), "alerts")
        write(_on_time(earlier.where("raised is not null"), new_sent, "left_semi").select("source_file", "line_no"), "withdrawn")
        batch.unpersist()

    writer = landed.unionByName(sent, allowMissingColumns=True).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: raised and not withdrawn."""
    alerts, withdrawn = (spark.read.parquet(f"{root}/{name}") for name in ("alerts", "withdrawn"))
    return alerts.join(withdrawn, ["source_file", "line_no"], "left_anti").select(ALERT_COLUMNS)


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_NINE = ", ".join(ARTICLE_FIELDS)

OVERDUE_ALERTS_SQL = f"""WITH {ARTICLES_CTE_SQL}, {DELIVERED_CTE_SQL},
landed AS (
  SELECT a.source_file, line_no, landed_at, id, title, publication, ({_NINE}) AS said
  FROM (SELECT source_file, line_no, {SHORTENED_FIELDS_SQL} FROM articles) a JOIN article_files USING (source_file)
),
sent AS (SELECT ({_NINE}) AS sent_text, "timestamp" AS sent_at FROM decoded)
SELECT source_file, line_no, landed_at, id, title, publication FROM landed l
WHERE landed_at + INTERVAL {DUE_HOURS} HOUR < (SELECT max("timestamp") FROM delivered_messages)
  AND NOT EXISTS (SELECT 1 FROM sent WHERE sent_text = said AND sent_at BETWEEN landed_at - INTERVAL {EARLY_HOURS} HOUR AND landed_at + INTERVAL {DUE_HOURS} HOUR)"""
