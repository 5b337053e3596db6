"""The article feed as a stream over a landing folder.

New ``articles*.csv`` files are taken in bounded steps (``maxFilesPerTrigger``)
and progress lives in a checkpoint, so a stopped job restarts where it left
off and reads only files it has not processed. A stream has no line
numbers, so header lines are dropped by their text instead of their
position; every other line is judged by the record grammar. Messages go to
a Parquet folder sink, whose commit log makes each micro-batch land exactly
once even when a batch is retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions.json import message_json
from feedsmith.functions.text import strip_terminator
from feedsmith.functions.time import DEFAULT_SEED, MAX_LAG_SECONDS, as_of_column, micros_between
from feedsmith.operators.articles import ARTICLE_HEADER, MESSAGE_FIELDS, is_record, parse_records
from feedsmith.plans.feed import DEFAULT_TOPIC, article_messages
from feedsmith.plans.topic import retrieved_time
from feedsmith.sources.lines import ARTICLE_GLOB, file_name


def header_line(header: str | None):
    """True for a line equal to ``header``; never true when there is no header."""
    if header is None:
        return F.lit(False)
    return F.coalesce(F.col("line") == F.lit(header), F.lit(False))


def stream_lines(
    spark: SparkSession,
    directory: str,
    glob: str = ARTICLE_GLOB,
    max_files: int = 1,
    *,
    header: str | None = None,
) -> DataFrame:
    """Lines of new matching files as a stream: ``source_file`` and ``line`` (no terminator).

    At most ``max_files`` new files per micro-batch; with ``header`` given,
    lines equal to it are left out (a stream has no line positions).
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        .option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .text(directory)
        .select(
            file_name(F.col("_metadata.file_name")).alias("source_file"),
            strip_terminator(F.col("value")).alias("line"),
        )
    )
    return lines.where(~header_line(header)) if header is not None else lines


def _run(writer, path: str | None = None, available_now: bool = True, processing_time: str | None = None):
    return _run_all([(writer, path)], available_now, processing_time)[0]


def _run_all(writers: list[tuple], available_now: bool = True, processing_time: str | None = None) -> list:
    """Start ``(writer, path)`` streams side by side; with ``available_now`` wait for all of them."""
    queries = []
    for writer, path in writers:
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start(path) if path is not None else writer.start())
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def line_stream_job(
    spark: SparkSession,
    directory: str,
    sink_dir: str,
    checkpoint_dir: str,
    glob: str = ARTICLE_GLOB,
    max_files: int = 1,
    available_now: bool = True,
):
    """Copy every line of newly landed files into a Parquet sink, exactly once."""
    lines = stream_lines(spark, directory, glob, max_files)
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _run(writer, sink_dir, available_now)


def feed_stream_job(
    spark: SparkSession,
    directory: str,
    sink_dir: str,
    checkpoint_dir: str,
    topic: str = DEFAULT_TOPIC,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    max_files: int = 1,
    header: str | None = ARTICLE_HEADER,
    available_now: bool = True,
):
    """Streaming feed into a Parquet folder sink of ``(topic, value)``.

    ``as_of`` defaults to each micro-batch's time. With ``available_now`` the
    call processes every file present and returns; otherwise the query keeps
    running and is returned. Every micro-batch reports, in its progress
    (``observedMetrics``), the lines it read (``feed_lines``: lines and
    headers) and the messages it wrote (``feed_messages``); the lines
    rejected are the difference.
    """
    raw = stream_lines(spark, directory, ARTICLE_GLOB, max_files)
    is_header = header_line(header)
    raw = raw.observe(
        "feed_lines", F.count(F.lit(1)).alias("lines"), F.count_if(is_header).alias("headers")
    )
    lines = raw.where(~is_header)
    messages = article_messages(lines, topic, as_of, max_lag_seconds, seed)
    messages = messages.observe("feed_messages", F.count(F.lit(1)).alias("messages"))
    writer = messages.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _run(writer, sink_dir, available_now)


def feed_stream_to_kafka_job(
    spark: SparkSession,
    directory: str,
    checkpoint_dir: str,
    topic: str,
    brokers: str,
    username: str,
    password: str,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    max_files: int = 1,
    header: str | None = ARTICLE_HEADER,
    processing_time: str | None = "30 seconds",
):
    """The live feed: newly landed files to keyless JSON messages on a Kafka topic.

    Runs until stopped, taking at most ``max_files`` new files per trigger
    (every ``processing_time``). Each message's retrieval time lies up to
    ``max_lag_seconds`` before its micro-batch's time. Delivery is at least
    once: a batch retried after a failure is sent again.
    """
    from feedsmith.sources.kafka import publish_stream

    lines = stream_lines(spark, directory, ARTICLE_GLOB, max_files).where(~header_line(header))
    messages = article_messages(lines, topic, None, max_lag_seconds, seed)
    return publish_stream(messages, topic, brokers, username, password, checkpoint_dir, processing_time)


def batch_ingest_counts(lines: DataFrame, header: str | None = ARTICLE_HEADER) -> DataFrame:
    """Per file of a micro-batch: lines read, header lines, accepted and rejected.

    With ``header`` None no line is taken for a header; a header then fails
    the grammar and counts as rejected.
    """
    line = F.col("line")
    flagged = lines.select("source_file", header_line(header).alias("_head"), is_record(line).alias("_ok"))
    head = F.col("_head")
    ok = F.col("_ok")
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(head).alias("headers"),
        F.count_if(~head & ok).alias("accepted"),
        F.count_if(~head & ~ok).alias("rejected"),
    )


def ingest_report_stream_job(
    spark: SparkSession,
    directory: str,
    report_dir: str,
    checkpoint_dir: str,
    max_files: int = 1,
    available_now: bool = True,
):
    """Per micro-batch and file: lines, headers, accepted, rejected, in a Parquet table.

    Each batch's rows are written to ``report_dir/batch_id=<id>`` with
    overwrite, so a retried batch replaces its own rows and never doubles them.
    """
    lines = stream_lines(spark, directory, ARTICLE_GLOB, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_ingest_counts(batch)
        counts.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, None, available_now)


#: Patterns that deal the files of ``ARTICLE_GLOB`` out to streams, by the last character before ``.csv``.
FEED_SHARES = (*(f"articles*[{digits}].csv" for digits in ("01", "23", "45", "67", "89")), "{articles,articles*[!0-9]}.csv")

LAG_REPORT_SCHEMA = (
    "source_file string, batch_time timestamp_ntz, messages bigint, "
    "min_lag_seconds double, max_lag_seconds double, mean_lag_seconds double"
)


def feed_lag_stream_job(
    spark: SparkSession,
    directory: str,
    sink_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    topic: str = DEFAULT_TOPIC,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    max_files: int = 1,
    header: str | None = ARTICLE_HEADER,
    available_now: bool = True,
):
    """The streaming feed with a report, per micro-batch and file, of how far retrieval times lie back.

    The files are dealt out by name to the streams of ``FEED_SHARES``, which run side
    by side, each with at most ``max_files`` new files per batch. A batch takes its
    own time as the reference and appends its messages, with that time, to its
    share's Parquet sink ``sink_dir/share=<k>``. One more stream follows the sinks
    and reports on whole batches, many at once. All keep their progress under
    ``checkpoint_dir``, so no message or row is lost or doubled. Returns the queries.
    """
    value = message_json(MESSAGE_FIELDS).alias("value")

    def feed(glob: str):
        lines = stream_lines(spark, directory, glob, max_files, header=header)
        records = parse_records(lines, max_lag_seconds=max_lag_seconds, seed=seed)
        return records.select(F.lit(topic).alias("topic"), value, "source_file", "retrieved", as_of_column(None).alias("batch_time")).writeStream.format("parquet")

    def write_report(sent: DataFrame, batch_id: int) -> None:
        us, seconds = micros_between(retrieved_time(), F.col("batch_time")), F.lit(1_000_000.0)
        report = sent.groupBy("source_file", "batch_time").agg(
            F.count(F.lit(1)).alias("messages"),
            (F.min(us) / seconds).alias("min_lag_seconds"),
            (F.max(us) / seconds).alias("max_lag_seconds"),
            (F.avg(us) / seconds).alias("mean_lag_seconds"),
        )
        report.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")

    sinks = [f"{sink_dir}/share={k}" for k in range(len(FEED_SHARES))]
    feeds = [feed(glob).option("checkpointLocation", f"{checkpoint_dir}/feed-{k}") for k, glob in enumerate(FEED_SHARES)]
    queries = _run_all(list(zip(feeds, sinks)), available_now)
    sent = [spark.readStream.schema("source_file string, retrieved string, batch_time timestamp_ntz").parquet(sink) for sink in sinks]
    reports = reduce(DataFrame.union, sent).writeStream.foreachBatch(write_report).option("checkpointLocation", f"{checkpoint_dir}/report")
    return [*queries, _run(reports, None, available_now)]


def read_lag_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The rows that :func:`feed_lag_stream_job` reported so far."""
    return spark.read.schema(LAG_REPORT_SCHEMA).option("recursiveFileLookup", True).parquet(report_dir)
