"""Current articles per publication, kept up to date as files land, with a log of every change.

An article's current version is the last one by landing time, file name and line. When a
file lands, each id in it may leave one publication and join another. So a landing
costs a look-up of its own ids, and counts change by sums of moves; nothing is recounted.

Under the job's root, folders are named by batch id and replaced if a batch runs again:
``moved`` (where each id of the batch ended up), ``counts`` (all publications) and ``log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.operators.articles import parse_articles
from feedsmith.plans.corpus import ARTICLES_CTE_SQL
from feedsmith.session import materialize

_MOVED = "id string, publication string, batch_id bigint"
_COUNTS = "publication string, articles bigint"
LOG_COLUMNS = ["source_file", "landed_at", "publication", "articles_before", "articles_after"]


def publication_counts_job(spark: SparkSession, lines: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True):
    """Follow a stream of landed lines (``source_file, line_no, line, landed_at``, without headers).

    Files come whole and in landing order; a batch may hold several.
    """
    articles = parse_articles(lines, keep=("source_file", "line_no", "landed_at")).where("id != ''").select("source_file", "line_no", "landed_at", "id", "publication")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.groupBy("id", "landed_at", "source_file").agg(F.max_by("publication", "line_no").alias("publication"))
        landed = materialize(landed, "landed-articles")
        ids = landed.select("id").distinct()
        if batch_id:
            before = spark.read.schema(_MOVED).parquet(f"{root}/moved").where(F.col("batch_id") < batch_id)
            before = before.join(ids, "id", "left_semi").groupBy("id").agg(F.max_by("publication", "batch_id").alias("_was"))
            counts = spark.read.schema(_COUNTS).parquet(f"{root}/counts/batch_id={batch_id - 1}")
        else:
            before, counts = spark.createDataFrame([], "id string, _was string"), spark.createDataFrame([], _COUNTS)

        landing = Window.partitionBy("id").orderBy("landed_at", "source_file")
        moves = landed.join(before, "id", "left").withColumn("_was", F.coalesce(F.lag("publication").over(landing), "_was"))
        sides = F.array(F.struct(F.col("_was").alias("publication"), F.lit(-1).alias("change")), F.struct(F.col("publication"), F.lit(1).alias("change")))
        changes = (
            moves.select("landed_at", "source_file", F.inline(sides)).where("publication is not null")
            .groupBy("landed_at", "source_file", "publication").agg(F.sum("change").alias("change")).where("change != 0")
        )
        so_far = Window.partitionBy("publication").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, 0)
        log = changes.join(counts, "publication", "left").withColumn("articles_after", F.coalesce("articles", F.lit(0)) + F.sum("change").over(so_far))
        log = log.withColumn("articles_before", F.col("articles_after") - F.col("change")).select(LOG_COLUMNS)
        log.write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")

        log = spark.read.schema(log.schema).parquet(f"{root}/log/batch_id={batch_id}")
        latest = log.groupBy("publication").agg(F.max_by("articles_after", F.struct("landed_at", "source_file")).alias("_now"))
        kept = counts.join(latest, "publication", "full").select("publication", F.coalesce("_now", "articles").alias("articles"))
        kept.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
        last = landed.groupBy("id").agg(F.max_by("publication", F.struct("landed_at", "source_file")).alias("publication"))
        last.write.mode("overwrite").parquet(f"{root}/moved/batch_id={batch_id}")

    writer = articles.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log: one row per file and publication whose number of current articles it changed."""
    return spark.read.parquet(f"{root}/log").select(LOG_COLUMNS)


# Reference SQL (DuckDB, over the stored tables) ----------------------------

COUNT_CHANGES_SQL = f"""WITH {ARTICLES_CTE_SQL},
landed AS (
  SELECT id, landed_at, source_file, arg_max(publication, line_no) AS publication
  FROM articles JOIN article_files USING (source_file) WHERE id <> '' GROUP BY ALL
),
moves AS (SELECT *, lag(publication) OVER (PARTITION BY id ORDER BY landed_at, source_file) AS was FROM landed),
sides AS (SELECT landed_at, source_file, publication, 1 AS change FROM moves UNION ALL SELECT landed_at, source_file, was, -1 FROM moves WHERE was IS NOT NULL),
changes AS (SELECT landed_at, source_file, publication, sum(change) AS change FROM sides GROUP BY ALL HAVING sum(change) <> 0),
totals AS (SELECT *, sum(change) OVER (PARTITION BY publication ORDER BY landed_at, source_file) AS total FROM changes)
SELECT source_file, landed_at, publication, (total - change)::BIGINT AS articles_before, total::BIGINT AS articles_after FROM totals"""
