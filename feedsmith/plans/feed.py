"""The article feed: accepted lines to JSON messages, with reports and side tables.

``article_messages`` is the core transform shared by the batch job, the
streaming job and the Kafka job: parse each line once with the record
grammar, shorten the body, stamp a retrieval time, encode the ten fields as
JSON. Lines are independent, so the whole job is one narrow stage: no
shuffle, no ordering, each input split feeds one output task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedsmith.functions.json import message_json
from feedsmith.functions.text import truncate_text
from feedsmith.functions.time import (
    DEFAULT_SEED,
    MAX_LAG_SECONDS,
    format_timestamp,
    shifted_time,
)
from feedsmith.operators.articles import (
    ARTICLE_FIELDS,
    ARTICLE_HEADER,
    MESSAGE_FIELDS,
    is_record,
    parse_articles,
    parse_records,
    reject_reason,
    rejected_lines,
    to_messages,
    with_fields,
)
from feedsmith.plans.corpus import (
    ARTICLES_CTE_SQL,
    RECORD_PATTERN_RE2,
    accepted_articles,
    corpus_lines,
    corpus_records,
    latest_by_id,
)
from feedsmith.session import fresh_dir
from feedsmith.sources.lines import drop_headers, in_source_order, scan_lines
from feedsmith.tables import read_table

DEFAULT_TOPIC = "articles"
# Files of a per-id table; a table beyond a few gigabytes needs more.
ID_BUCKETS = 16
# Reference time of the registered reports, so that reruns agree.
REPORT_AS_OF = "2026-04-01 12:00:00"

ARTICLE_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(f, StringType()) for f in ARTICLE_FIELDS]
)


def article_messages(
    lines: DataFrame,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``(topic, value)`` for every line that fits the record grammar; the rest drop out."""
    records = parse_records(lines, as_of=as_of, max_lag_seconds=max_lag_seconds, seed=seed)
    return to_messages(records, topic)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def article_feed_job(
    spark: SparkSession,
    directory: str,
    sink_dir: str,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    mode: str = "errorifexists",
) -> DataFrame:
    """Batch feed: folder of article files -> messages in a folder sink (read back).

    Reads only files matching ``articles*.csv``, drops line 1 of each file
    and writes one Parquet row ``(topic, value)`` per accepted line. ``mode``
    is the Spark save mode for the sink (``overwrite`` replaces what it held).
    """
    lines = drop_headers(scan_lines(spark, directory))
    messages = article_messages(lines, topic, as_of, max_lag_seconds, seed)
    messages.write.mode(mode).parquet(sink_dir)
    return read_sink(spark, sink_dir)


def article_feed_kafka_job(
    spark: SparkSession,
    directory: str,
    topic: str,
    brokers: str,
    username: str,
    password: str,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Batch feed to a Kafka topic: keyless JSON messages over SASL_SSL / SCRAM-SHA-256.

    Every task sends its share of the messages; a failed send fails the
    job, and a retried task sends again (at-least-once delivery). Returns
    the frame that was handed to the topic.
    """
    from feedsmith.sources.kafka import publish

    if as_of is None:  # one time for what is sent and what is returned
        as_of = spark.range(1).select(F.localtimestamp()).first()[0]
    lines = drop_headers(scan_lines(spark, directory))
    messages = article_messages(lines, topic, as_of, max_lag_seconds, seed)
    publish(messages, topic, brokers, username, password)
    return messages


def ingest_report(lines: DataFrame) -> DataFrame:
    """Per file: physical lines, and lines after line 1 accepted or rejected.

    Law: accepted + rejected = lines - 1.
    """
    flagged = lines.select("source_file", (F.col("line_no") > 1).alias("_body"), is_record(F.col("line")).alias("_ok"))
    body = F.col("_body")
    ok = F.col("_ok")
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(body & ok).alias("accepted"),
        F.count_if(body & ~ok).alias("rejected"),
    )


def reject_breakdown(records: DataFrame) -> DataFrame:
    """Rejected lines per file and reason (blank, header, bad_index, empty_publication, field_count)."""
    return (
        rejected_lines(records)
        .select("source_file", reject_reason(F.col("line")).alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def feed_with_quarantine(
    lines: DataFrame,
    out_dir: str,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    mode: str = "errorifexists",
) -> tuple[str, str]:
    """Publish accepted lines and quarantine the rest in a single pass.

    Every line is matched once and written once, into
    ``out_dir/outcome=accepted`` (``topic``, ``value`` plus lineage) or
    ``out_dir/outcome=rejected`` (``source_file``, ``line_no``, raw
    ``line``). Returns the two folder paths.
    """
    split = with_fields(lines)
    fields = F.col("_fields")
    retrieved = format_timestamp(shifted_time(F.col("line"), as_of, max_lag_seconds, seed))
    message = F.to_json(
        F.struct(
            *[fields[i].alias(name) for i, name in enumerate(ARTICLE_FIELDS[:-1])],
            truncate_text(fields[len(ARTICLE_FIELDS) - 1]).alias("content"),
            retrieved.alias("retrieved"),
        )
    )
    ok = F.col("_accepted")
    out = split.select(
        "source_file",
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit(topic)).alias("topic"),
        F.when(ok, message).alias("value"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    out.write.mode(mode).partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=accepted", f"{out_dir}/outcome=rejected"


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines in ``out_dir``; none if every line was accepted."""
    stored = spark.read.schema("source_file string, line_no bigint, line string, outcome string").parquet(out_dir)
    return stored.where("outcome = 'rejected'").drop("outcome")


def write_parsed_table(articles: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write accepted articles partitioned by publication and read the table back.

    The job's table is replaced on every run (``mode`` ``overwrite``, the
    caller's choice of ``path``); pass ``errorifexists`` to refuse an
    existing folder.

    A ``rebalance`` hint on publication lets adaptive execution size the
    output: rows of a publication are gathered so each writes few files,
    while a publication holding a large share of the rows is split over
    several tasks instead of landing in one. Folders are named by a digest of
    the publication, since its text may be too long for a file name; filter on
    ``publication_key`` = ``md5(publication)`` to read one of them only.
    """
    keyed = articles.withColumn("publication_key", F.md5("publication"))
    writer = keyed.hint("rebalance", "publication").write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy("publication_key").parquet(path)
    return (
        articles.sparkSession.read.schema(ARTICLE_SCHEMA)
        .parquet(path)
        .select("source_file", "line_no", *ARTICLE_FIELDS)
    )


def save_id_table(df: DataFrame, path: str, buckets: int) -> str:
    """Write a per-id table bucketed (and sorted) by id at ``path``; return its table name.

    Bucketing records the id hash partitioning in the catalog, so a later
    merge reads the table already partitioned by id and shuffles only the
    increment. Rows are hash-partitioned into the buckets first, so each
    bucket is one file.
    """
    name = "feedsmith_by_id_" + uuid.uuid4().hex[:16]
    (
        df.repartition(buckets, "id")
        .write.mode("errorifexists")
        .bucketBy(buckets, "id")
        .sortBy("id")
        .option("path", path)
        .saveAsTable(name)
    )
    return name


def merge_into_id_table(
    spark: SparkSession, table: str, increment: DataFrame, order: tuple[str, ...], path: str, buckets: int
) -> str:
    """Upsert an increment (one row per id) into a bucketed per-id table; write the new version.

    The increment is hash-partitioned into the table's buckets, so the full
    outer join reads the table without a shuffle. Returns the new table name;
    the old one leaves the catalog (its files stay in the work folder).
    """
    merged = save_id_table(upsert_latest(spark.table(table), increment.repartition(buckets, "id"), order), path, buckets)
    spark.sql(f"DROP TABLE {table}")
    return merged


def upsert_latest(table: DataFrame, increment: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Merge an increment into a per-id table: the row later in ``order`` wins.

    Both sides hold at most one row per id; a full outer join on id picks
    the winner, so ids only in the table stay, new ids are inserted and
    existing ids are updated when the increment's row is later.
    """
    cols = table.columns
    t = table.alias("t")
    i = increment.alias("i")
    t_key = F.struct(*[F.col(f"t.{c}") for c in order])
    i_key = F.struct(*[F.col(f"i.{c}") for c in order])
    take_i = F.col("t.id").isNull() | (F.col("i.id").isNotNull() & (i_key > t_key))
    return t.join(i, F.col("t.id") == F.col("i.id"), "full_outer").select(
        *[F.when(take_i, F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )


# Entry points over a folder of tables ---------------------------------------


def parse_articles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted corpus lines split into their nine fields."""
    return accepted_articles(spark, tables_dir)


def drop_headers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines without line 1 of each file."""
    return corpus_records(spark, tables_dir)


def source_order_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines after line 1, numbered in file-name then line order."""
    return in_source_order(corpus_records(spark, tables_dir))


def truncate_content_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted articles with their body shortened as the feed sends it."""
    articles = accepted_articles(spark, tables_dir)
    return articles.select("source_file", "line_no", truncate_text(F.col("content")).alias("content"))


def shifted_retrieval_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A retrieval time for each accepted article, up to an hour before the report time."""
    lines = corpus_records(spark, tables_dir)
    accepted = parse_articles(lines, keep=("source_file", "line_no", "line"))
    return accepted.select(
        "source_file", "line_no", shifted_time(F.col("line"), REPORT_AS_OF).alias("retrieved")
    )


def article_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten message fields of each accepted article."""
    return parse_records(corpus_records(spark, tables_dir), as_of=REPORT_AS_OF)


def json_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted article's nine fields as one JSON object."""
    articles = accepted_articles(spark, tables_dir)
    return articles.select("source_file", "line_no", message_json(ARTICLE_FIELDS).alias("value"))


def article_feed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's frame over the stored folder, as handed to a topic or folder sink."""
    return article_messages(corpus_records(spark, tables_dir), DEFAULT_TOPIC, REPORT_AS_OF)


def kafka_frame_from_tables(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The frame the Kafka sink is handed (keyless, value as bytes), value shown as text."""
    from feedsmith.sources.kafka import kafka_frame

    frame = kafka_frame(article_messages(corpus_records(spark, tables_dir), topic, REPORT_AS_OF), topic)
    return frame.select("topic", F.col("value").cast("string").alias("value"))


def ingest_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected per corpus file."""
    return ingest_report(corpus_lines(spark, tables_dir))


def reject_breakdown_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected corpus lines per file and reason."""
    return reject_breakdown(corpus_records(spark, tables_dir))


def reject_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines, read back from the quarantine folder of a feed run."""
    out = fresh_dir(spark, "feed-quarantine")
    feed_with_quarantine(corpus_records(spark, tables_dir), out, as_of=REPORT_AS_OF)
    return read_rejected(spark, out)


def parsed_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted articles written as a table partitioned by publication, read back."""
    path = fresh_dir(spark, "articles-parsed")
    return write_parsed_table(accepted_articles(spark, tables_dir), path)


def upsert_increment_from_tables(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-16 00:00:00", buckets: int = ID_BUCKETS
) -> DataFrame:
    """Per-id table from files landed by ``cutoff``, then merge the later landings.

    Both versions are tables of ``buckets`` files bucketed by id, written under
    the work folder. Choose as many buckets as give files of a few hundred megabytes.
    """
    files = read_table(spark, tables_dir, "article_files").select("source_file", "landed_at")
    articles = accepted_articles(spark, tables_dir).join(files, "source_file")
    order = ("landed_at", "source_file", "line_no")
    early = F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")
    table_path = fresh_dir(spark, "articles-by-id")
    base = save_id_table(latest_by_id(articles.where(early), order), table_path + "/v=0", buckets)
    increment = latest_by_id(articles.where(~early), order)
    merged = merge_into_id_table(spark, base, increment, order, table_path + "/v=1", buckets)
    return spark.table(merged).select("source_file", "line_no", *ARTICLE_FIELDS)


# Reference SQL (DuckDB, over the stored tables) ----------------------------

_LAG_SQL = "(('0x' || substr(md5('{seed}:' || line), 1, 8))::BIGINT % {span})"


def shifted_time_sql(as_of: str = REPORT_AS_OF, seed: int = DEFAULT_SEED, max_lag: int = MAX_LAG_SECONDS) -> str:
    """SQL for ``shifted_time`` keyed on ``line``: as_of minus the md5-derived lag."""
    lag = _LAG_SQL.format(seed=seed, span=max_lag + 1)
    return f"(TIMESTAMP '{as_of}' - to_seconds({lag}))"


def timestamp_text_sql(ts: str) -> str:
    """SQL for ``format_timestamp``."""
    return (
        f"(strftime({ts}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({ts}) % 1000000 <> 0 "
        f"THEN '.' || strftime({ts}, '%f') ELSE '' END)"
    )


_TRUNCATED_SQL = "CASE WHEN length(content) > 500 THEN substr(content, 1, 500) || '..' ELSE content END"
SHORTENED_FIELDS_SQL = ", ".join(ARTICLE_FIELDS[:-1]) + f", {_TRUNCATED_SQL} AS content"
_RECORD_COLUMNS_SQL = f"{SHORTENED_FIELDS_SQL}, {timestamp_text_sql(shifted_time_sql())} AS retrieved"
_MESSAGE_SQL = "json_object(" + ", ".join(f"'{m}', {m}" for m in MESSAGE_FIELDS) + ")::VARCHAR"

PARSE_ARTICLES_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, {", ".join(ARTICLE_FIELDS)} FROM articles"""

DROP_HEADERS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, line FROM records"""

SOURCE_ORDER_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT row_number() OVER (ORDER BY source_file, line_no) AS position, source_file, line_no, line
FROM records"""

TRUNCATE_CONTENT_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, {_TRUNCATED_SQL} AS content FROM articles"""

SHIFTED_RETRIEVAL_TIME_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, {shifted_time_sql()} AS retrieved FROM articles"""

ARTICLE_RECORDS_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, {_RECORD_COLUMNS_SQL} FROM articles"""

JSON_MESSAGES_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no,
       json_object({", ".join(f"'{f}', {f}" for f in ARTICLE_FIELDS)})::VARCHAR AS value
FROM articles"""

ARTICLE_FEED_SQL = f"""WITH {ARTICLES_CTE_SQL},
rec AS (SELECT {_RECORD_COLUMNS_SQL} FROM articles)
SELECT '{DEFAULT_TOPIC}' AS topic, {_MESSAGE_SQL} AS value FROM rec"""

INGEST_REPORT_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE line_no > 1 AND regexp_full_match(line, '{RECORD_PATTERN_RE2}')) AS accepted,
       count(*) FILTER (WHERE line_no > 1 AND NOT regexp_full_match(line, '{RECORD_PATTERN_RE2}')) AS rejected
FROM corpus GROUP BY source_file"""

REJECT_QUARANTINE_SQL = f"""WITH {ARTICLES_CTE_SQL}
SELECT source_file, line_no, line FROM records
WHERE NOT regexp_full_match(line, '{RECORD_PATTERN_RE2}')"""

PARSED_TABLE_SQL = PARSE_ARTICLES_SQL

_RELAXED_RE2 = RECORD_PATTERN_RE2.replace("[^,]+", "[^,]*")

REJECT_BREAKDOWN_SQL = f"""WITH {ARTICLES_CTE_SQL},
rejected AS (SELECT * FROM records WHERE NOT regexp_full_match(line, '{RECORD_PATTERN_RE2}'))
SELECT source_file,
       CASE WHEN trim(line) = '' THEN 'blank'
            WHEN line = '{ARTICLE_HEADER}' THEN 'header'
            WHEN NOT regexp_matches(line, '^[0-9]+,') THEN 'bad_index'
            WHEN regexp_full_match(line, '{_RELAXED_RE2}') THEN 'empty_publication'
            ELSE 'field_count' END AS reason,
       count(*) AS lines
FROM rejected GROUP BY ALL"""

UPSERT_INCREMENT_SQL = f"""WITH {ARTICLES_CTE_SQL},
landed AS (
  SELECT a.*, f.landed_at FROM articles a JOIN article_files f USING (source_file)
  WHERE a.id <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS r
  FROM landed
)
SELECT source_file, line_no, {", ".join(ARTICLE_FIELDS)} FROM ranked WHERE r = 1"""
