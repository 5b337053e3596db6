"""Delimited text files: reading with a header and custom separator, writing CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Read-back marker for an unquoted empty cell. Spark's CSV writer writes null
# as an empty cell and "" as a quoted empty cell; reading with this (unused)
# marker as nullValue keeps the two apart.
_NULL_MARKER = "\u0000null\u0000"

# For type inference Spark lists each file again, by default in a task of its own.
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ";",
    schema: StructType | str | None = None,
    header: bool = True,
    **options,
) -> DataFrame:
    """Delimited files with a header; types inferred unless ``schema`` is given.

    Inference costs an extra pass over the input; an explicit schema reads it
    once and matches columns by position. Cells keep their spaces, ``"``
    quotes a cell holding the separator, an empty cell is null, short rows
    get nulls and cells past the schema are ignored.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    tasks = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(min(int(tasks), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return reader.option("inferSchema", True).csv(path)
    finally:
        spark.conf.set(LISTING_CONF, tasks)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    mode: str = "errorifexists",
    single_file: bool = False,
    header: bool = True,
) -> None:
    """Write CSV with a header; ``mode`` is Spark's save mode (``overwrite`` replaces ``path``).

    ``single_file`` shuffles the rows into one partition so exactly one part
    file is written; the upstream scan and transforms keep their parallelism
    (``coalesce(1)`` would run them in one task too). Cells keep their outer
    spaces.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_written(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read back a folder ``write_delimited`` wrote, keeping "" apart from null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", _NULL_MARKER)
        .csv(path)
    )
