"""Streaming jobs over the article topic.

The source is the topic itself (``read_kafka_stream``) or a folder of
records with the consumer's columns (``read_record_folder_stream``); both
give ``partition``, ``offset``, ``timestamp`` and ``value``.

Micro-batches write with ``foreachBatch`` into folders named by batch id,
with overwrite: a batch replayed after a failure replaces its own output,
so every record lands exactly once however often the job stops and
restarts. Replayed reads are recognised by their (partition, offset) pair,
whatever the order in which records arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from feedsmith.operators.articles import MESSAGE_FIELDS
from feedsmith.plans.topic import (
    WINDOW_MINUTES,
    decoded,
    decoded_messages,
    retrieved_time,
)
from feedsmith.session import batch_versions, folder_exists

# Offsets written before are remembered in one folder for each so many.
OFFSETS_IN_FOLDER = 1_000_000

# Columns of a stored topic record (the consumer's view of the topic).
RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestamp_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


def read_record_folder_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """Topic records landing as Parquet files in ``folder``, a bounded number per step."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    username: str,
    password: str,
    max_offsets: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The topic over SASL_SSL / SCRAM-SHA-256, with the folder source's columns.

    Needs the ``spark-sql-kafka-0-10`` package on the cluster.
    """
    from feedsmith.sources.kafka import kafka_options

    reader = spark.readStream.format("kafka").option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    for k, v in kafka_options(brokers, username, password).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("timestampType").alias("timestamp_type"),
        "key",
        "value",
    )


def _offset_range() -> Column:
    return F.floor(F.col("offset") / OFFSETS_IN_FOLDER).alias("offset_range")


def fresh_records(spark: SparkSession, batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Records of a batch that no earlier batch has remembered in ``seen``, once each.

    Only the folders that hold the batch's offsets are listed and read, so a batch
    costs the same however many came before it.
    """
    rows = batch.dropDuplicates(["partition", "offset"])
    # One row for each million offsets.
    ranges = [r[0] for r in batch.select(_offset_range()).distinct().collect()]
    folders = [path for path in (f"{seen}/offset_range={n}" for n in ranges) if folder_exists(spark, path)]
    if not folders:
        return rows
    earlier = spark.read.schema("partition int, offset bigint, batch_id bigint").option("basePath", seen).parquet(*folders)
    return rows.join(earlier.where(F.col("batch_id") < batch_id), ["partition", "offset"], "left_anti")


def remember_records(records: DataFrame, seen: str, batch_id: int) -> None:
    """Add a batch's ``partition`` and ``offset`` pairs to ``seen``; a batch that runs again replaces its own."""
    pairs = records.select("partition", "offset", _offset_range(), F.lit(batch_id).alias("batch_id"))
    writer = pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("offset_range", "batch_id").parquet(seen)


def stream_to_table_job(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Decode the topic into a table, exactly once per (partition, offset).

    ``out_dir/records/batch_id=<n>/outcome=decoded`` holds partition,
    offset, timestamp and the ten members; ``outcome=quarantine`` holds
    null or undecodable values with partition, offset and the raw value.
    Read the table with ``read_decoded_table``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_records(spark, batch, f"{out_dir}/seen", batch_id)
        d = decoded(fresh)
        ok = F.col("decodable")
        out = d.select(
            "partition",
            "offset",
            "timestamp",
            F.when(~ok, F.col("value")).alias("value"),
            *[F.when(ok, F.col(m)).alias(m) for m in MESSAGE_FIELDS],
            F.when(ok, F.lit("decoded")).otherwise(F.lit("quarantine")).alias("outcome"),
        )
        target = f"{out_dir}/records/batch_id={batch_id}"
        out.write.mode("overwrite").partitionBy("outcome").parquet(target)
        written = spark.read.schema("partition int, offset bigint").parquet(target)
        remember_records(written, f"{out_dir}/seen", batch_id)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_decoded_table(spark: SparkSession, out_dir: str, outcome: str = "decoded") -> DataFrame:
    """The table ``stream_to_table_job`` maintains (or its quarantine)."""
    return spark.read.parquet(f"{out_dir}/records").where(F.col("outcome") == outcome)


def window_counts_job(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    minutes: int = WINDOW_MINUTES,
    available_now: bool = True,
):
    """Per micro-batch, counts of fresh decodable records per window and publication.

    Each batch writes its partial counts under its batch id; the result is
    their sum (``read_window_counts``), so no record is ever dropped for
    arriving late and none is counted twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_records(spark, batch, f"{out_dir}/seen", batch_id)
        d = decoded_messages(fresh)
        w = F.window("timestamp", f"{minutes} minutes")
        counts = (
            d.groupBy(w.start.alias("window_start"), "publication")
            .agg(F.count(F.lit(1)).alias("messages"))
        )
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        remember_records(fresh, f"{out_dir}/seen", batch_id)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out_dir}/counts")
        .groupBy("window_start", "publication")
        .agg(F.sum("messages").alias("messages"))
    )


_LATEST_ORDER = ("_r", "timestamp", "partition", "offset")


def latest_by_id_job(
    spark: SparkSession,
    records: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Keep a per-id table of the latest retrieved message, upserted every micro-batch.

    Merge on read: batch ``n`` writes only its own per-id winners to
    ``table_root/delta/batch_id=<n>`` (overwrite, so a replay rebuilds the
    same delta), so a batch costs what the batch holds. Every ``compact_every``
    batches, and at the end of a run over what is available, the table is rewritten. ``read_latest_table`` merges the base and the deltas
    with one map-side ``max`` per id; ``compact_latest_table`` folds the
    deltas into a new base.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        d = decoded_messages(batch)
        ranked = d.select(
            "partition", "offset", "timestamp", retrieved_time().alias("_r"), *MESSAGE_FIELDS
        )
        _winners(ranked).write.mode("overwrite").parquet(f"{table_root}/delta/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_latest_table(spark, table_root)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        compact_latest_table(spark, table_root)
    return query


def _winners(ranked: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in _LATEST_ORDER], *[F.col(m) for m in MESSAGE_FIELDS])
    return (
        ranked.where(F.col("id") != "")
        .groupBy(F.col("id").alias("_key"))
        .agg(F.max(order).alias("b"))
        .select("b.*")
    )


def _merged_latest(spark: SparkSession, table_root: str) -> tuple[DataFrame | None, int | None]:
    bases = batch_versions(spark, f"{table_root}/base")
    base_id = bases[-1] if bases else None
    deltas = [v for v in batch_versions(spark, f"{table_root}/delta") if base_id is None or v > base_id]
    parts = [spark.read.parquet(f"{table_root}/base/batch_id={base_id}")] if base_id is not None else []
    parts += [spark.read.parquet(f"{table_root}/delta/batch_id={v}") for v in deltas]
    if not parts:
        return None, None
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    last = max(deltas) if deltas else base_id
    return _winners(union), last


def read_latest_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current per-id table: the latest base merged with the newer deltas."""
    merged, _ = _merged_latest(spark, table_root)
    if merged is None:
        return spark.createDataFrame([], ", ".join(f"{m} string" for m in MESSAGE_FIELDS))
    return merged.select(*MESSAGE_FIELDS)


def compact_latest_table(spark: SparkSession, table_root: str) -> None:
    """Fold all deltas into a new base named after the last delta it includes."""
    merged, last = _merged_latest(spark, table_root)
    if merged is not None and last not in batch_versions(spark, f"{table_root}/base"):
        merged.write.mode("overwrite").parquet(f"{table_root}/base/batch_id={last}")


def watermarked_counts_job(
    spark: SparkSession,
    records: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    minutes: int = WINDOW_MINUTES,
    delay: str = "30 minutes",
    available_now: bool = True,
):
    """Counts per publication in windows of retrieval time, emitted when final.

    A native streaming aggregation: the watermark trails the latest
    retrieval time by ``delay``; a window is written once the watermark
    passes its end and its state is dropped. A record is ignored as late
    once its window ended before the previous micro-batch's watermark. The
    sink is append-only Parquet.
    """
    # Event time must be a zoned timestamp; the zone-less text is read in the
    # session zone and the window bounds are turned back into zone-less time.
    d = decoded_messages(records).select(
        retrieved_time().cast("timestamp").alias("retrieved_at"), "publication"
    )
    counts = (
        d.where(F.col("retrieved_at").isNotNull())
        .withWatermark("retrieved_at", delay)
        .groupBy(F.window("retrieved_at", f"{minutes} minutes").alias("w"), "publication")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "publication",
            "messages",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(sink_dir)
    if available_now:
        query.awaitTermination()
    return query
