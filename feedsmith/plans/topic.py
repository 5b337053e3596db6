"""Reports over the article topic as a consumer reads it.

Input rows have the Kafka consumer shape: ``partition``, ``offset``,
``timestamp`` (producer time, zone-less) and ``value`` (bytes). A value is
*decodable* when it is valid UTF-8 JSON text of an object whose ten members
id .. retrieved are all JSON strings; layout and escapes do not matter.

Reads of the same (partition, offset) are replays and carry identical rows;
a re-send is the same article object at a new offset. Reports that count
records de-duplicate on (partition, offset) with an aggregation (map-side
combined), never by collecting a partition's offsets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.json import canonical_json, member_checks, member_values, parse_document
from feedsmith.functions.time import format_timestamp, micros_between
from feedsmith.operators.articles import MESSAGE_FIELDS
from feedsmith.plans.corpus import HLL_LG_K
from feedsmith.session import fresh_dir
from feedsmith.tables import read_table

WINDOW_MINUTES = 10
LAG_LIMIT_SECONDS = 3600


def _documents(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with ``_doc``: the value parsed once (null unless valid UTF-8 JSON)."""
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return messages.select(
        *keep, "partition", "offset", "timestamp", "value", parse_document(F.when(utf8, text)).alias("_doc")
    )


def decoded(messages: DataFrame) -> DataFrame:
    """All rows with ``decodable`` and the ten members (null when not decodable)."""
    doc = F.col("_doc")
    ok = member_checks(doc, MESSAGE_FIELDS)
    return _documents(messages).select(
        "partition",
        "offset",
        "timestamp",
        "value",
        ok.alias("decodable"),
        *[F.when(ok, v).alias(m) for v, m in zip(member_values(doc, MESSAGE_FIELDS), MESSAGE_FIELDS)],
    )


def decoded_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodable rows: partition, offset, timestamp and the ten decoded members, after the text columns in ``keep``.

    Each value is parsed once. A filter on the parse result would be pushed
    below the projection and parse every value twice, so a decodable row
    becomes a one-element array that ``inline`` unpacks (a generator is a
    boundary the optimizer does not inline across).
    """
    doc = F.col("_doc")
    record = F.struct(
        *keep, F.col("partition"), F.col("offset"), F.col("timestamp"), *member_values(doc, MESSAGE_FIELDS)
    )
    schema = (
        "struct<"
        + "".join(f"{c}:string," for c in keep)
        + "partition:int,offset:bigint,timestamp:timestamp_ntz,"
        + ",".join(f"{m}:string" for m in MESSAGE_FIELDS)
        + ">"
    )
    unpacked = F.when(member_checks(doc, MESSAGE_FIELDS), F.array(record)).otherwise(
        F.array().cast(f"array<{schema}>")
    )
    return _documents(messages, keep).select(F.inline(unpacked))


def decode_with_quarantine(messages: DataFrame, out_dir: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Decode every record once and write it to ``outcome=decoded`` or ``outcome=quarantine``.

    Quarantined rows keep partition, offset, timestamp and the raw value.
    ``mode`` is the Spark save mode for ``out_dir`` (``overwrite`` replaces
    what it held). Returns the two folder paths.
    """
    d = decoded(messages)
    ok = F.col("decodable")
    out = d.select(
        "partition",
        "offset",
        "timestamp",
        F.when(~ok, F.col("value")).alias("value"),
        *[F.when(ok, F.col(m)).alias(m) for m in MESSAGE_FIELDS],
        F.when(ok, F.lit("decoded")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    out.write.mode(mode).partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=decoded", f"{out_dir}/outcome=quarantine"


def read_decoded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decoded rows in ``out_dir``; none if no value could be decoded."""
    members = ", ".join(f"{m} string" for m in MESSAGE_FIELDS)
    stored = spark.read.schema(f"partition int, offset bigint, timestamp timestamp_ntz, {members}, outcome string").parquet(out_dir)
    return stored.where("outcome = 'decoded'").drop("outcome")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): replayed reads collapse."""
    return messages.dropDuplicates(["partition", "offset"])


def dedup_redeliveries(decoded_rows: DataFrame) -> DataFrame:
    """One row per distinct ten-member message: copies and first producer time."""
    return decoded_rows.groupBy(*MESSAGE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen")
    )


def retrieved_time(c="retrieved"):
    """``retrieved`` text read as a zone-less timestamp (null when unreadable)."""
    return F.col(c).try_cast("timestamp_ntz")


def latest_by_article_id(decoded_rows: DataFrame) -> DataFrame:
    """Per non-empty id, the message retrieved last (ties: producer time, partition, offset)."""
    order = F.struct(
        retrieved_time().alias("_r"),
        F.col("timestamp").alias("_t"),
        F.col("partition").alias("_p"),
        F.col("offset").alias("_o"),
        *[F.col(m) for m in MESSAGE_FIELDS],
    )
    return (
        decoded_rows.where(F.col("id") != "")
        .groupBy(F.col("id").alias("_key"))
        .agg(F.max(order).alias("b"))
        .select(*[F.col(f"b.{m}").alias(m) for m in MESSAGE_FIELDS])
    )


def lag_check(decoded_rows: DataFrame, limit: int = LAG_LIMIT_SECONDS) -> DataFrame:
    """Per record: producer time minus retrieval time in seconds, and whether it is in range."""
    micros = micros_between(retrieved_time(), F.col("timestamp"))
    lag = micros.cast("double") / F.lit(1_000_000.0)
    return distinct_records(decoded_rows).select(
        "partition",
        "offset",
        lag.alias("lag_seconds"),
        ((lag >= 0) & (lag <= limit)).alias("in_range"),
    )


def lag_by_publication(decoded_rows: DataFrame, limit: int = LAG_LIMIT_SECONDS) -> DataFrame:
    """Per publication: records, how many keep the lag law, and the lag range and mean.

    Lags are summed as whole microseconds, so the mean does not depend on
    the order in which partial sums meet.
    """
    micros = micros_between(retrieved_time(), F.col("timestamp"))
    lags = distinct_records(decoded_rows).select("publication", micros.alias("_us"))
    us = F.col("_us")
    seconds = F.lit(1_000_000.0)
    return lags.groupBy("publication").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if((us >= 0) & (us <= limit * 1_000_000)).alias("in_range"),
        (F.min(us) / seconds).alias("min_lag_seconds"),
        (F.max(us) / seconds).alias("max_lag_seconds"),
        (F.avg(us) / seconds).alias("avg_lag_seconds"),
    )


def normalize_json(decoded_rows: DataFrame) -> DataFrame:
    """Per record, the value re-encoded in one canonical compact layout."""
    return distinct_records(decoded_rows).select(
        "partition", "offset", canonical_json(MESSAGE_FIELDS).alias("value")
    )


def offset_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, range, gaps and replayed reads."""
    per_offset = messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("reads"))
    return (
        per_offset.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum("reads").alias("rows"),
        )
        .select(
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
            (F.col("rows") - F.col("records")).alias("replayed"),
        )
    )


def approx_distinct_authors(decoded_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per publication and producer day: estimated distinct non-empty authors."""
    return (
        decoded_rows.where(F.col("author") != "")
        .groupBy("publication", F.to_date("timestamp").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)).cast("double").alias("approx_authors"))
    )


def window_counts(decoded_rows: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Distinct records per publication in tumbling windows of producer time."""
    w = F.window("timestamp", f"{minutes} minutes")
    return (
        distinct_records(decoded_rows)
        .groupBy(w.alias("w"), "publication")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "publication", "messages")
    )


def timestamp_text(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", format_timestamp(F.col("timestamp")).alias("ts_text"))


# Entry points over a folder of tables ---------------------------------------


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic records."""
    return read_table(spark, tables_dir, "feed_messages")


def decode_feed_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows read back after a run that also quarantines bad values."""
    out = fresh_dir(spark, "topic-decoded")
    decode_with_quarantine(topic_records(spark, tables_dir), out)
    return read_decoded(spark, out)


def dedup_redeliveries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct topic message with its copies and first producer time."""
    return dedup_redeliveries(decoded_messages(topic_records(spark, tables_dir)))


def latest_by_article_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently retrieved topic message per article id."""
    return latest_by_article_id(decoded_messages(topic_records(spark, tables_dir)))


def lag_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer time minus retrieval time per topic record."""
    return lag_check(decoded_messages(topic_records(spark, tables_dir)))


def lag_by_publication_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-law summary per publication, over the topic."""
    return lag_by_publication(decoded_messages(topic_records(spark, tables_dir)))


def normalize_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable topic value in one canonical JSON layout."""
    return normalize_json(decoded_messages(topic_records(spark, tables_dir)))


def offset_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets read, range, gaps and replays per topic partition."""
    return offset_report(topic_records(spark, tables_dir))


def approx_distinct_authors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per publication and producer day, over the topic."""
    return approx_distinct_authors(decoded_messages(topic_records(spark, tables_dir)))


def window_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct topic records per publication in ten-minute producer-time windows."""
    return window_counts(decoded_messages(topic_records(spark, tables_dir)))


def timestamp_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record's producer time as text."""
    return timestamp_text(topic_records(spark, tables_dir))


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_MEMBER_CHECKS_SQL = " AND ".join(f"json_type(txt, '$.{m}') = 'VARCHAR'" for m in MESSAGE_FIELDS)
_MEMBERS_SQL = ", ".join(f"json_extract_string(txt, '$.{m}') AS {m}" for m in MESSAGE_FIELDS)

# Topic records with their value text, and the decodable ones decoded.
DECODED_CTE_SQL = f"""
texts AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM feed_messages
),
decoded AS (
  SELECT "partition", "offset", "timestamp", {_MEMBERS_SQL}
  FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND {_MEMBER_CHECKS_SQL}
),
distinct_decoded AS (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
)
"""

_FIELDS_SQL = ", ".join(MESSAGE_FIELDS)

DECODE_FEED_MESSAGES_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT "partition", "offset", "timestamp", {_FIELDS_SQL} FROM decoded"""

DEDUP_REDELIVERIES_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT {_FIELDS_SQL}, count(*) AS copies, min("timestamp") AS first_seen
FROM decoded GROUP BY ALL"""

LATEST_BY_ARTICLE_ID_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT {_FIELDS_SQL} FROM decoded WHERE id <> ''
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(retrieved AS TIMESTAMP) DESC NULLS LAST, "timestamp" DESC, "partition" DESC, "offset" DESC
) = 1"""

LAG_CHECK_SQL = f"""WITH {DECODED_CTE_SQL},
lags AS (
  SELECT "partition", "offset",
         (epoch_us("timestamp") - epoch_us(try_cast(retrieved AS TIMESTAMP)))::DOUBLE / 1000000 AS lag_seconds
  FROM distinct_decoded
)
SELECT "partition", "offset", lag_seconds, lag_seconds >= 0 AND lag_seconds <= 3600 AS in_range FROM lags"""

NORMALIZE_JSON_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT "partition", "offset",
       json_object({", ".join(f"'{m}', {m}" for m in MESSAGE_FIELDS)})::VARCHAR AS value
FROM distinct_decoded"""

OFFSET_REPORT_SQL = """
SELECT "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) - count(DISTINCT "offset") AS replayed
FROM feed_messages GROUP BY "partition\""""

APPROX_DISTINCT_AUTHORS_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT publication, CAST("timestamp" AS DATE) AS day, count(DISTINCT author)::DOUBLE AS approx_authors
FROM decoded WHERE author <> '' GROUP BY ALL"""

WINDOW_COUNTS_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT time_bucket(INTERVAL 10 minutes, "timestamp") AS window_start, publication, count(*) AS messages
FROM distinct_decoded GROUP BY ALL"""

TIMESTAMP_TEXT_SQL = """
SELECT "partition", "offset",
       strftime("timestamp", '%Y-%m-%d %H:%M:%S')
       || CASE WHEN epoch_us("timestamp") % 1000000 <> 0 THEN '.' || strftime("timestamp", '%f') ELSE '' END
       AS ts_text
FROM feed_messages"""

STREAM_TO_TABLE_SQL = f"""WITH {DECODED_CTE_SQL}
SELECT "partition", "offset", "timestamp", {_FIELDS_SQL} FROM distinct_decoded"""

LAG_BY_PUBLICATION_SQL = f"""WITH {DECODED_CTE_SQL},
lags AS (
  SELECT publication, epoch_us("timestamp") - epoch_us(try_cast(retrieved AS TIMESTAMP)) AS us
  FROM distinct_decoded
)
SELECT publication, count(*) AS records, count(*) FILTER (WHERE us >= 0 AND us <= 3600000000) AS in_range,
       min(us) / 1000000.0 AS min_lag_seconds, max(us) / 1000000.0 AS max_lag_seconds,
       avg(us) / 1000000.0 AS avg_lag_seconds
FROM lags GROUP BY publication"""
