"""Folders of text files as ``(source_file, line_no, line)`` tables.

A text file carries no row index, so line numbers are rebuilt from the scan
itself: ``monotonically_increasing_id`` taken straight off the file scan is
increasing within each input split, and the number of lines in every earlier
split of the same file gives the split's offset. One small aggregate (one row
per input split) is computed, checkpointed and joined back; the lines
themselves are never shuffled unless the split table is too large to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.functions.text import glob_prefix, glob_to_regex, strip_terminator
from feedsmith.session import materialize

ARTICLE_GLOB = "articles*.csv"

# Spark cuts files by this many splits at least; by default it asks for the cores of the moment.
SPLITS_CONF = "spark.sql.files.minPartitionNum"

# The split table is broadcast only up to this many rows (one row per input
# split, about 100 bytes each); beyond it the lines are joined by shuffle.
SPLIT_BROADCAST_ROWS = 200_000


def file_name(c):
    """A scanned file's name as written: ``_metadata.file_name`` is percent-encoded.

    ``+`` is protected first: it is literal in a path, not an encoded space.
    """
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_raw_lines(spark: SparkSession, directory: str, glob: str) -> DataFrame:
    """Physical lines of matching files, split at ``\\n`` only, without ``\\r``."""
    return (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .text(directory)
        .select(
            file_name(F.col("_metadata.file_name")).alias("source_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            strip_terminator(F.col("value")).alias("line"),
        )
    )


def scan_lines(spark: SparkSession, directory: str, glob: str = ARTICLE_GLOB) -> DataFrame:
    """Every line of every file in ``directory`` whose name matches ``glob``.

    Returns ``source_file`` (name only), ``line_no`` (1-based, without gaps,
    however many splits a file is read in) and ``line`` without its ``\\n`` or
    ``\\r\\n`` terminator. Blank lines and headers are kept; zero-byte files
    and a glob without matches give no rows. The folder is scanned twice, and
    both scans must cut the files alike. The number of splits is therefore
    fixed for the session unless it is set already. If files or settings
    change in between all the same, the job fails and loses no line.
    """
    if spark.conf.get(SPLITS_CONF, None) is None:
        spark.conf.set(SPLITS_CONF, str(spark.sparkContext.defaultParallelism))
    raw = read_raw_lines(spark, directory, glob)
    per_split = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_split.select(
        "_path",
        "_block",
        "_first",
        "_lines",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
    )
    offsets = materialize(offsets, "line-split-offsets")
    if offsets.count() <= SPLIT_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_path", "_block"], "left")
    place = F.col("_row") - F.col("_first")
    known = F.coalesce((place >= 0) & (place < F.col("_lines")), F.lit(False))
    changed = F.raise_error(F.concat(F.lit("files or input splits changed during the scan of "), F.col("_path")))
    line_no = F.when(known, place + F.col("_before") + 1).otherwise(changed.cast("bigint"))
    return numbered.select("source_file", line_no.alias("line_no"), "line")


def lines_from_table(lines: DataFrame, glob: str = ARTICLE_GLOB, name_col: str = "source_file") -> DataFrame:
    """A stored line table restricted to files matching ``glob``, terminators removed.

    The table has the shape ``scan_lines`` returns, so every job downstream of
    the scan runs the same on a folder and on its stored lines. The glob's
    literal prefix is also given as a ``startswith`` filter, which Parquet
    scans push down to skip row groups by their min/max statistics.
    """
    name = F.col(name_col)
    prefix = glob_prefix(glob)
    wanted = name.rlike(glob_to_regex(glob))
    if prefix:
        wanted = name.startswith(prefix) & wanted
    return lines.where(wanted).select(
        name_col, "line_no", strip_terminator(F.col("line")).alias("line")
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, whatever it holds; later lines keep their numbers."""
    return lines.where(F.col("line_no") > 1)


def _ranked_by_sort(lines: DataFrame) -> DataFrame:
    """Rank 1..n by (source_file, line_no) with a distributed sort.

    Spark range-partitions on the order, the sorted partitions are written
    once, and each row's rank is its place in its partition plus the sizes
    of all earlier partitions (one small row per partition, broadcast).
    """
    ordered = lines.repartitionByRange("source_file", "line_no").sortWithinPartitions(
        "source_file", "line_no"
    )
    ordered = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "source-order",
    )
    per_part = ordered.groupBy("_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("_rank"),
        *lines.columns,
    )


def in_source_order(lines: DataFrame) -> DataFrame:
    """Lines numbered 1..n by file name (compared as text) and then line number.

    ``(source_file, line_no)`` pairs are unique. One row per file is
    aggregated first: line count, first and last line number. A file's offset is the number of lines
    in files with smaller names. Where a file's line numbers run without gaps
    (always, for a folder scan) a line's position is its offset
    plus ``line_no - first + 1``: no sort and no shuffle of the lines
    themselves. Lines of any other file are ranked by a distributed sort of
    those files only.
    """
    stats = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("line_no").alias("_lo"),
        F.max("line_no").alias("_hi"),
    )
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(
        stats.select(
            "source_file",
            "_lo",
            (F.col("_n") == F.col("_hi") - F.col("_lo") + 1).alias("_dense"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        ),
        "source-order-files",
    )
    n_files, sparse_files = files.agg(F.count(F.lit(1)), F.count_if(~F.col("_dense"))).first()
    if n_files <= SPLIT_BROADCAST_ROWS:
        files = F.broadcast(files)
    keyed = lines.join(files, "source_file")
    dense = keyed.where("_dense").select(
        (F.col("_offset") + F.col("line_no") - F.col("_lo") + 1).alias("position"), *lines.columns
    )
    if sparse_files == 0:
        return dense
    rest = keyed.where(~F.col("_dense"))
    sparse_ranked = _ranked_by_sort(rest.select(*lines.columns, "_offset"))
    first_rank = sparse_ranked.groupBy("source_file").agg(F.min("_rank").alias("_first_rank"))
    sparse = sparse_ranked.join(first_rank, "source_file").select(
        (F.col("_offset") + F.col("_rank") - F.col("_first_rank") + 1).alias("position"), *lines.columns
    )
    return dense.unionByName(sparse)
