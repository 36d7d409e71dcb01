"""Whitening of embeddings with distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.llm.vectors import is_finite, on_grid

# Numbers in one block of a distributed matrix (2 MB).
BLOCK_NUMBERS = 2 ** 18
WHITENED = ("{id} {type}, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    The number of splits, which Python's ``multiply`` leaves at 1, keeps the
    products of different row blocks in different tasks; they are added up after.
    """
    splits = max(1, -(-blocks.numRows() // blocks.rowsPerBlock))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _numbered(fit: DataFrame) -> DataFrame:
    """Add ``index`` from 0 without gaps: the place in the stored part plus the rows of the parts before it."""
    placed = stored(fit.withColumn("part", F.spark_partition_id())
                    .withColumn("place", F.monotonically_increasing_id().bitwiseAND(2 ** 33 - 1)), "fit")
    before, offsets = 0, []
    for part, n in placed.groupBy("part").count().orderBy("part").collect():
        offsets.append((part, before))
        before += n
    offsets = fit.sparkSession.createDataFrame(offsets, "part int, before long")
    return placed.join(F.broadcast(offsets), "part").withColumn("index", F.col("place") + F.col("before"))


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 16, steps: int = 64,
           offset: int = 0) -> DataFrame:
    """Project every vector on the main components of the data, scaled to unit variance.

    A component c of a vector becomes x = floor(steps * c) + offset, which makes
    sums exact. Mean and covariance (divisor n) are those of the distinct vectors,
    so copies don't shift them. Their centred rows form a distributed block matrix;
    it is multiplied with itself for the scatter matrix, and with the whitening matrix
    for the projections. The driver holds matrices of dims * dims numbers and one
    entry per block of about 262,144 numbers.

    Returns one row per stored row and component (from 1, by falling variance): id,
    ``component``, ``n`` (distinct vectors), ``deviation`` (sum of (n * x - sum of x) ** 2
    over the dimensions, null where it exceeds a long), ``whitened``, ``explained`` (share
    of the total variance) and ``identity_error`` (largest difference between the
    covariance of the whitened vectors and the identity).

    Vectors that are null, empty or hold null, NaN or infinite components give no row,
    and neither do those of another length than most have. Repeated rows return each
    time. A component without variance has null in ``whitened`` and doesn't count for
    the error; if no component has any, ``explained`` is null.
    """
    spark, id_type = df.sparkSession, df.schema[id_col].dataType.simpleString()
    good = df.where(is_finite(F.col(vector_col)))
    length = good.groupBy(F.size(vector_col).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if length is None:
        return spark.createDataFrame([], WHITENED.format(id=f"`{id_col}`", type=id_type))
    dims = length["dims"]
    x = on_grid(F.col(vector_col), steps, offset)
    rows = stored(good.where(F.size(vector_col) == dims).select(F.col(id_col).alias("id"), x.alias("x"))
                  .withColumn("same", F.unhex(F.sha2(F.array_join("x", ","), 256))), "grid")
    fit = _numbered(rows.groupBy("same").agg(F.first("x").alias("x")))
    sums = [r["sum"] for r in fit.select(F.posexplode("x").alias("dimension", "x")).groupBy("dimension")
            .agg(F.sum("x").alias("sum")).orderBy("dimension").collect()]
    n = fit.count()

    means, totals = F.lit([s / n for s in sums]), F.lit(sums)
    centred = fit.select("index", array_to_vector(F.zip_with("x", means, lambda a, m: a - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, dims)
    blocks = matrix.toBlockMatrix(max(1, BLOCK_NUMBERS // dims), dims).persist(StorageLevel.DISK_ONLY)
    variances, directions = np.linalg.eigh(_scatter(blocks) / n)
    order = np.argsort(-variances)[:components]
    total, variances, directions = variances.sum(), variances[order], directions[:, order]
    varied = variances > max(total, 0) * dims * np.finfo(float).eps
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1)), 0.0)
    width = len(order)
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(dims, width, scaled.ravel("F")))], 1),
                            dims, width)
    projected = blocks.multiply(whitening).persist(StorageLevel.DISK_ONLY)
    difference = np.abs(_scatter(projected) / n - np.eye(width))[np.ix_(varied, varied)]
    error = float(difference.max()) if varied.any() else 0.0

    whitened = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    square = F.zip_with("x", totals, lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(n)), s))
    deviation = F.aggregate(square, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))
    found = stored(fit.select("index", "same", deviation.alias("deviation"))
                   .join(whitened.select("index", vector_to_array("vector").alias("values")), "index").drop("index"), "whitened")
    shares = F.lit([float(v / total) if total > 0 else None for v in variances]).cast("array<double>")
    known = F.lit([bool(v) for v in varied])
    return (rows.select("id", "same").join(found, "same")
            .select("id", "deviation", F.posexplode("values").alias("place", "value"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", F.when(known[F.col("place")], F.col("value")).alias("whitened"),
                    shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))
