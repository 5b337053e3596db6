"""What the topic says over time: each article's versions, the words on the rise, and unusual days.

The reports take decoded topic records and ignore those with an empty id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.operators.articles import ARTICLE_FIELDS
from feedsmith.plans.topic import DECODED_CTE_SQL, decoded_messages, retrieved_time, topic_records
from feedsmith.session import materialize

# Local time text as the feed writes it.
RETRIEVED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?$"
RISING_WORDS = 20
DAYS_BEFORE = 7
UNUSUAL_SPREADS = 4.0

_SAID = ARTICLE_FIELDS[1:]


def article_history(messages: DataFrame) -> DataFrame:
    """One row per version of each article, with the time it became valid and was replaced.

    Messages are ordered by retrieval time, producer time, partition and offset.
    A version is an unbroken run of equal texts in that order, so re-sends add
    none, while a return to an earlier text does. Messages without a readable
    retrieval time are ignored.

    All messages are range-partitioned by id and this order, so an article with very
    many is spread over several parts. Each part is worked on alone. What it needs to know
    of its neighbours comes from small tables, with a few rows for each part.
    """
    order = ["valid_from", "timestamp", "partition", "offset"]
    timed = messages.where((F.col("id") != "") & F.col("retrieved").rlike(RETRIEVED_PATTERN))
    timed = timed.withColumn("valid_from", retrieved_time()).where("valid_from is not null")
    sent = timed.select("id", F.struct(*_SAID).alias("_said"), *order)
    sent = materialize(sent.repartitionByRange("id", *order).withColumn("_part", F.spark_partition_id()), "messages-in-order")
    in_part = Window.partitionBy("id", "_part").orderBy(*order)
    parts = Window.partitionBy("id").orderBy("_part")

    # A border between two parts cuts one id at most.
    borders = sent.groupBy("_part").agg(F.min("id").alias("_first"), F.max("id").alias("id"))
    cut = borders.withColumn("_next", F.lead("_first").over(Window.orderBy("_part"))).where("id = _next").select("id").distinct()
    cut = F.broadcast(materialize(cut, "cut-ids"))

    ends = sent.join(cut, "id").groupBy("id", "_part").agg(F.max_by("_said", F.struct(*order)).alias("_last"))
    ends = ends.select("id", "_part", F.lag("_last").over(parts).alias("_earlier"))
    before = F.coalesce(F.lag("_said").over(in_part), "_earlier")
    starts = sent.join(F.broadcast(ends), ["id", "_part"], "left").withColumn("_before", before).where(~F.col("_said").eqNullSafe(F.col("_before")))
    starts = materialize(starts.drop("_earlier", "_before"), "article-versions")

    counts = starts.join(cut, "id").groupBy("id", "_part").agg(F.count("*").alias("_n"), F.min("valid_from").alias("_from"))
    counts = counts.select("id", "_part", (F.sum("_n").over(parts) - F.col("_n")).alias("_versions"), F.lead("_from").over(parts).alias("_to"))
    return starts.join(F.broadcast(counts), ["id", "_part"], "left").select(
        "id",
        (F.coalesce("_versions", F.lit(0)) + F.row_number().over(in_part)).cast("bigint").alias("version"),
        "_said.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(in_part), "_to").alias("valid_to"),
    )


def rising_words(messages: DataFrame, top: int = RISING_WORDS) -> DataFrame:
    """Per day, the ``top`` words whose share of the day's articles rose most since the day before.

    A word is a run of letters in title or content, in lower case. An article
    counts once per day and word, however often it was sent. Days whose
    previous day has no articles have no rows. Equal rises are ranked by word.
    """
    text = F.concat_ws("\n", "title", "content")
    found = F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    # The empty word stands for the article itself and counts all of a day's articles.
    words = F.array_distinct(F.concat(F.array(F.lit("")), found))
    held = messages.where(F.col("id") != "").select(F.to_date("timestamp").alias("day"), "id", F.explode(words).alias("word"))
    counts = materialize(held.groupBy("day", "word").agg(F.count_distinct("id").alias("n")), "word-counts")

    # Each count serves its own day and the next one.
    none = F.lit(0).cast("bigint")
    uses = F.array(
        F.struct(F.col("day"), F.col("n").alias("articles"), none.alias("previous")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("articles"), F.col("n").alias("previous")),
    )
    both = (
        counts.select("word", F.inline(uses))
        .groupBy("day", "word").agg(F.sum("articles").alias("articles"), F.sum("previous").alias("previous"))
    )
    # One row per day.
    days = both.where("word = '' and articles > 0 and previous > 0").select(
        "day", F.col("articles").alias("_all"), F.col("previous").alias("_all_before")
    )
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    # Within a day all rises have the same denominator.
    gain = exact("articles") * exact("_all_before") - exact("previous") * exact("_all")
    ranked = both.where("word <> ''").join(days, "day").withColumn("_gain", gain).where("_gain > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("_gain"), "word"))
    rise = F.col("articles") / F.col("_all") - F.col("previous") / F.col("_all_before")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "day", "rank", "word", "articles", "previous", rise.alias("rise")
    )


def unusual_days(messages: DataFrame, before: int = DAYS_BEFORE, limit: float = UNUSUAL_SPREADS) -> DataFrame:
    """Per publication and day: articles, what was usual in the days before, and whether the day stands out.

    ``articles`` counts distinct ids; every calendar day from the topic's first to its
    last has a row, but the first ``before`` days only serve as the past of others.
    ``usual`` is the median of the days before, ``spread`` their median distance from
    it. A day is unusual if it is off by more than ``limit`` spreads (of at least 1).
    """
    day = F.to_date("timestamp").alias("day")
    counts = materialize(messages.where("id != ''").groupBy("publication", day).agg(F.count_distinct("id").alias("articles")), "daily-articles")
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = counts.select("publication").distinct().join(F.broadcast(span)).where("first is not null")  # the span is one row
    days = days.select("publication", F.explode(F.sequence("first", "last")).alias("day"), F.date_add("first", before).alias("_from"))
    past = Window.partitionBy("publication").orderBy("day").rowsBetween(-before, -1)
    counted = days.join(counts, ["publication", "day"], "left").withColumn("articles", F.coalesce("articles", F.lit(0)))
    week = counted.withColumn("_week", F.collect_list("articles").over(past)).where("day >= _from")
    with_usual = week.withColumn("usual", _median(F.col("_week")))
    distances = F.transform("_week", lambda n: F.abs(n - F.col("usual")))
    off = F.abs(F.col("articles") - F.col("usual")) > limit * F.greatest("spread", F.lit(1.0))
    return with_usual.withColumn("spread", _median(distances)).select("publication", "day", "articles", "usual", "spread", off.alias("unusual"))


def _median(values: Column) -> Column:
    """Middle of an array, or the mean of its two middle values."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = lambda at: F.get(ordered, at.cast("int")).cast("double")
    return (middle(F.floor((size - 1) / 2)) + middle(F.floor(size / 2))) / 2


# Entry points over a folder of tables ---------------------------------------


def article_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each article on the stored topic."""
    return article_history(decoded_messages(topic_records(spark, tables_dir)))


def rising_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words on the rise per day, over the stored topic."""
    return rising_words(decoded_messages(topic_records(spark, tables_dir)))


def unusual_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual days of each publication on the stored topic."""
    return unusual_days(decoded_messages(topic_records(spark, tables_dir)))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_SAID_SQL = ", ".join(_SAID)

ARTICLE_HISTORY_SQL = f"""WITH {DECODED_CTE_SQL},
timed AS (
  SELECT *, try_cast(retrieved AS TIMESTAMP) AS valid_from FROM decoded
  WHERE id <> '' AND regexp_matches(retrieved, '{RETRIEVED_PATTERN}') AND try_cast(retrieved AS TIMESTAMP) IS NOT NULL
),
compared AS (
  SELECT *, lag(({_SAID_SQL})) OVER (PARTITION BY id ORDER BY valid_from, "timestamp", "partition", "offset") AS before FROM timed
),
starts AS (SELECT * FROM compared WHERE before IS NULL OR before <> ({_SAID_SQL}))
SELECT id, row_number() OVER o AS version, {_SAID_SQL}, valid_from, lead(valid_from) OVER o AS valid_to
FROM starts WINDOW o AS (PARTITION BY id ORDER BY valid_from, "timestamp", "partition", "offset")"""

RISING_WORDS_SQL = f"""WITH {DECODED_CTE_SQL},
articles AS (SELECT CAST("timestamp" AS DATE) AS day, id, title || chr(10) || content AS txt FROM decoded WHERE id <> ''),
words AS (SELECT DISTINCT day, id, lower(unnest(regexp_extract_all(txt, '\\p{{L}}+'))) AS word FROM articles),
totals AS (SELECT day, count(DISTINCT id) AS n FROM articles GROUP BY day),
counts AS (SELECT day, word, count(*) AS n FROM words GROUP BY day, word),
compared AS (
  SELECT c.day, c.word, c.n AS articles, coalesce(p.n, 0) AS previous, t.n AS total, b.n AS total_before
  FROM counts c JOIN totals t ON t.day = c.day JOIN totals b ON b.day = c.day - 1
  LEFT JOIN counts p ON p.day = c.day - 1 AND p.word = c.word
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY articles * total_before - previous * total DESC, word) AS rank
  FROM compared WHERE articles * total_before > previous * total
)
SELECT day, rank::INTEGER AS rank, word, articles, previous,
       articles::DOUBLE / total - previous::DOUBLE / total_before AS rise
FROM ranked WHERE rank <= {RISING_WORDS}"""


UNUSUAL_DAYS_SQL = f"""WITH {DECODED_CTE_SQL},
counts AS (SELECT publication, CAST("timestamp" AS DATE) AS day, count(DISTINCT id) AS n FROM decoded WHERE id <> '' GROUP BY ALL),
span AS (SELECT min(day) AS first, max(day) AS last FROM counts),
days AS (SELECT publication, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, first FROM (SELECT DISTINCT publication FROM counts), span),
filled AS (SELECT publication, day, first, coalesce(n, 0) AS articles FROM days LEFT JOIN counts USING (publication, day)),
weeks AS (
  SELECT a.publication, a.day, a.articles, b.articles AS past, median(b.articles) OVER (PARTITION BY a.publication, a.day) AS usual
  FROM filled a JOIN filled b ON b.publication = a.publication AND b.day >= a.day - {DAYS_BEFORE} AND b.day < a.day
  WHERE a.day >= a.first + {DAYS_BEFORE}
),
spreads AS (SELECT publication, day, articles, usual, median(abs(past - usual)) AS spread FROM weeks GROUP BY ALL)
SELECT publication, day, articles, usual, spread, abs(articles - usual) > {UNUSUAL_SPREADS} * greatest(spread, 1.0) AS unusual FROM spreads"""
