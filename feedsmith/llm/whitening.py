"""Whitened principal components of embeddings, with MLlib's distributed block matrices.

Whitening turns a cloud of vectors into one without correlations and with variance 1
in every direction. The directions are fitted on each distinct vector once, so that
copies don't bend them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.session import materialize
from feedsmith.tables import read_table

#: Entries are rounded down to multiples of 1 / STEPS and counted in these.
STEPS = 256

#: Rows of the matrix in one block.
BLOCK_ROWS = 1024

_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whitened_components(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and each of its first components.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Left out are
    vectors that are null or empty, or that hold null or non-finite entries, and those without the
    table's most frequent length (of equally frequent ones, the longest). Repeated rows each have a result.

    ``n`` distinct vectors make the fit. ``deviation`` is the squared distance of ``n``
    times the vector from the fit's sum, an exact number. ``whitened`` is the vector's
    place on the component, in standard deviations; it is null where the fit doesn't vary, as
    in a table of fewer distinct vectors than components. ``explained`` is the component's
    share of the variance (null if there is none). ``identity_error`` tells how far the covariance
    of the whitened fit is from the identity.
    """
    spark = embeddings.sparkSession
    rows = _counted(embeddings)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not lengths:
        return spark.createDataFrame([], _RESULT)
    size = lengths[0]["size"]
    rows = rows.where(F.size("x") == size)

    fit = _numbered(rows.select("x").distinct(), "distinct-vectors")
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(size))).first()
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = fit.select("index", array_to_vector(F.zip_with("x", mean, lambda entry, middle: entry - middle)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(BLOCK_ROWS, size).cache()

    covariance = _scatter(blocks) / n
    total = float(np.trace(covariance))
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    rank = int((values > size * np.finfo(float).eps * max(values[0], 0)).sum())
    shares = [float(v) / total if total > 0 else None for v in values]
    error = None
    if rank:
        matrix = directions[:, :rank] / np.sqrt(values[:rank])
        whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(size, rank, matrix.ravel("F")))], 1), size, rank)
        projected = blocks.multiply(whitening)
        error = float(np.abs(_scatter(projected) / n - np.eye(rank)).max())
        places = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
        places = spark.createDataFrame(places, "index long, places array<double>")
        known = materialize(fit.join(places, "index").select(*_key("x"), "places"), "whitened-vectors")
    else:
        known = fit.select(*_key("x"), F.lit(None).cast("array<double>").alias("places"))

    each = F.array(*(F.struct(F.lit(k + 1).alias("component"), F.lit(share).cast("double").alias("explained")) for k, share in enumerate(shares)))
    return (
        rows.select("vec_id", _deviation(n, sums).alias("deviation"), *_key("x")).join(known, ["key", "more"])
        .select("vec_id", "deviation", "places", F.explode(each).alias("c"))
        .select(
            "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", F.get("places", F.col("c.component") - 1).alias("whitened"),
            "c.explained", F.lit(error).cast("double").alias("identity_error"),
        )
    )


def _counted(embeddings: DataFrame) -> DataFrame:
    """Usable vectors with their entries as whole steps."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return materialize(embeddings.where((F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x")), "vectors")


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with an ``index`` from 0 without gaps, in the order of its stored files."""
    stored = materialize(df, name).withColumns({"file": F.col("_metadata.file_path"), "at": F.col("_metadata.row_index")})
    files = stored.groupBy("file").agg(F.count("*").alias("rows"))  # one row per task
    before = files.select("file", (F.sum("rows").over(Window.orderBy("file")) - F.col("rows")).alias("before"))
    return stored.join(before, "file").withColumn("index", F.col("before") + F.col("at")).select(*df.columns, "index")


def _key(vector: str) -> list[Column]:
    """128 bits that stand for a vector."""
    return [F.xxhash64(vector).alias("key"), F.xxhash64(F.lit("more"), F.reverse(vector)).alias("more")]


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself; small, as it is as wide as the vectors are long.

    All products belong to one block of the result. So they are computed and summed in
    many parts first, which Python's ``multiply`` has no parameter for.
    """
    session = SparkSession.getActiveSession()
    parts = min(-(-blocks.numRows() // blocks.rowsPerBlock), int(session.conf.get("spark.sql.shuffle.partitions")))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _deviation(n: int, sums: list[int]) -> Column:
    """Sum of (n x - S)^2 over the entries, from three sums that fit in 64 bits."""
    whole = T.DecimalType(38, 0)
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda total, entry: total + entry * entry)
    products = F.aggregate(
        F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in sums)), lambda entry, s: entry * s), F.lit(0).cast("long"), lambda total, entry: total + entry
    )
    fixed = F.lit(str(sum(s * s for s in sums))).cast(whole)
    return (F.lit(str(n * n)).cast(whole) * squares.cast(whole) - F.lit(str(2 * n)).cast(whole) * products.cast(whole) + fixed).cast(whole)


def whitened_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First four components of the ``embeddings`` table; ``deviation`` as a long, null beyond its range."""
    found = whitened_components(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
