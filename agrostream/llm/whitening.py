"""Whitening of embedding vectors: components without correlation, each of variance one.

The centred vectors form a distributed matrix of row blocks. Multiplied by its own
transpose it gives the scatter matrix, which has one row and column for each dimension
and is small enough for one machine to find its eigenvectors. Multiplying the blocks by
the whitening matrix projects all rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import materialise

BLOCK_ROWS = 1024
#: Row blocks whose products one task adds up.
BLOCKS_PER_TASK = 64
#: A component with less than this share of the variance is rounding noise.
LEAST_SHARE = 1e-12


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a table of their own, with numbers from 0 without gaps in ``index``."""
    stored = materialise(rows.withColumn("_id", F.monotonically_increasing_id()), name)
    # The id's upper bits name the task that wrote the row, the lower 33 its place there.
    task = F.shiftright("_id", 33)
    sizes = sorted(stored.groupBy(task.alias("task")).count().collect())
    starts = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(t, s) for (t, _), s in zip(sizes, starts)], "task long, start long")
    placed = stored.withColumn("task", task).join(F.broadcast(offsets), "task")
    return placed.withColumn("index", F.col("start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("task", "start", "_id")


def scatter(rows: BlockMatrix, n_rows: int) -> np.ndarray:
    """The product of a tall matrix's transpose and itself."""
    tasks = math.ceil(n_rows / BLOCK_ROWS / BLOCKS_PER_TASK)
    # The Python method has no argument for the number of tasks that share the sum.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _numbers(values) -> Column:
    return F.expr(f"array({', '.join(values)})")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 4) -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    ``vector_col`` holds arrays of whole numbers, all of one length. Each distinct vector counts
    once for the mean and the covariance; ``n`` is their number. ``deviation`` is the sum over
    dimensions of ``(n * x - sum of x) ** 2``, exact, or null beyond 64 bits. ``explained`` is the
    component's share of the variance, and ``identity_error`` how far the covariance of the whitened
    vectors is from the identity matrix. Components are numbered from 1 by falling variance.

    Null vectors and vectors that hold a null take no part. Equal vectors get equal results,
    as often as they come. There are fewer components if the vectors have fewer dimensions or vary in fewer
    directions, and none, so no rows, if all are equal or the table is empty.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(
        "x is not null and size(x) > 0 and not exists(x, v -> v is null)")
    distinct = numbered(rows.select("x").distinct(), "vectors")
    totals = distinct.select("index", F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v"), F.count("v")).orderBy("at").collect()
    result = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, sums = (totals[0][2], [t[1] for t in totals]) if totals else (0, [])
    if len({t[2] for t in totals}) > 1:
        raise ValueError("the vectors are not all of one length")

    means = _numbers(f"{s}L / {n}L" for s in sums) if sums else None
    empty = vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    if n < 2:
        return empty
    centred = distinct.select("index", array_to_vector(F.zip_with("x", means, lambda v, m: v - m)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums))
    covariance = scatter(blocks, n) / n
    variances, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * trace]
    if not strongest:
        return empty
    whitening = directions[:, strongest] / np.sqrt(variances[strongest])
    matrix = Matrices.dense(*whitening.shape, whitening.ravel(order="F"))
    projected = blocks.multiply(BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), matrix)], 1), len(sums), len(strongest)))
    error = float(np.abs(scatter(projected, n) / n - np.eye(len(strongest))).max())

    # As a table of rows that stays in the JVM, which the matrix's own ``rows`` does not.
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = MLUtils.convertVectorColumnsToML(found, "vector").select("index", vector_to_array("vector").alias("whitened"))
    dot = lambda other: F.aggregate(F.zip_with("x", other, lambda a, b: a * b), F.lit(0).cast("long"), lambda s, v: s + v)
    exact = lambda factor, c: F.lit(Decimal(factor)) * c.cast("decimal(19,0)")
    deviation = exact(n * n, dot("x")) - exact(2 * n, dot(_numbers(f"{s}L" for s in sums))) + F.lit(Decimal(sum(s * s for s in sums)))
    found = materialise(distinct.join(found, "index").select("x", "whitened", deviation.try_cast("long").alias("deviation")), "whitened")

    shares = _numbers(f"{float(variances[i]) / trace!r}D" for i in strongest)
    per_row = rows.join(found, "x").select("id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("at", "c"))
    return per_row.select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                          "c.whitened", F.col("c")["explained"].alias("explained"), F.lit(error).alias("identity_error"))
