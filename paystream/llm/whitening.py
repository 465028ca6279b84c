"""Whitened embeddings through distributed block matrices.

The centred rows are indexed into a block matrix that is spread over the
cluster.  Its transpose times itself gives the scatter matrix, as small as the
vectors are wide; the eigenvectors of that one are found locally.  The block
matrix times the whitening matrix then projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored

ROWS_PER_BLOCK, COLUMNS_PER_BLOCK = 4_096, 1_024
#: Directions with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What a whitening was fitted to and what it gave.

    ``rows``: the input's columns but for the vector, ``x`` (the integers that
    were whitened) and ``whitened`` (an array, one value per component).
    ``sums`` has the sum of every dimension over the ``n`` rows, ``variances``
    the eigenvalue of every component, largest first, ``trace`` the variance of
    all dimensions together.
    """

    rows: DataFrame
    n: int
    sums: list[int]
    variances: np.ndarray
    trace: float
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there, with finite entries only."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & (F.size(vector) > 0)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, written and read back, with ``index`` from 0 without gaps."""
    rows = stored(df.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    counts = dict(rows.groupBy(part.alias("part")).count().collect())  # one number for each file that was written
    starts, at = [], 0
    for p in sorted(counts):
        starts.append((p, at))
        at += counts[p]
    first = df.sparkSession.createDataFrame(starts, "part bigint, first bigint")
    return rows.join(F.broadcast(first), part == F.col("part")).withColumn(
        "index", F.col("first") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_place", "part", "first")


def block_matrix(rows: DataFrame, vector: Column, n: int, width: int, rows_per_block: int = ROWS_PER_BLOCK) -> BlockMatrix:
    """Rows with an ``index`` and an array column as a block matrix."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(rows_per_block, COLUMNS_PER_BLOCK)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``; its rows are spread over ``tasks``, whose sums are then added."""
    java = matrix._java_matrix_wrapper
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", java._java_model, tasks)
    return BlockMatrix(product, COLUMNS_PER_BLOCK, COLUMNS_PER_BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32, scale: int = 64,
           offset: int = 1_000_000) -> Whitening | None:
    """Projects vectors on their main directions, each with variance 1.

    An entry c counts as the integer ``floor(scale * c) + offset``, so sums are
    exact in any order of the rows.  Vectors that are null, empty or hold null
    or non-finite entries are dropped, as are those shorter or longer than most.
    Directions without variance are left out, so there can be fewer than
    ``components``.  Repeated rows count each.  Columns named ``x``,
    ``whitened`` or ``index`` must not be among those of ``vectors``.  Without
    usable vectors there is no result.
    """
    spark = vectors.sparkSession
    entry = F.col(column)
    cast = vectors.where(usable(entry)).withColumn(
        "x", F.transform(entry, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset)).drop(column)
    rows = numbered(cast, "vectors")
    sizes = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").collect()
    if not sizes:
        return None
    width, n = sizes[0].width, sizes[0]["count"]
    if len(sizes) > 1:
        rows = numbered(rows.where(F.size("x") == width).drop("index"), "vectors")
    by_place = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    sums = [int(r.total) for r in by_place.orderBy("pos").collect()]

    means = F.array(*[F.lit(s / n) for s in sums])
    matrix = block_matrix(rows, F.zip_with("x", means, lambda x, mean: x - mean), n, width)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values, directions = np.linalg.eigh(scatter(matrix, tasks) / n)
    order = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * values.max()]
    if not order:
        return Whitening(rows.withColumn("whitened", F.array().cast("array<double>")).drop("index"), n, sums, np.zeros(0), 0.0, 0.0)

    weights = (directions[:, order] / np.sqrt(values[order])).tolist()
    # The right factor's rows are cut like the left one's columns.
    whitening = block_matrix(spark.createDataFrame(list(enumerate(weights)), "index bigint, weights array<double>"),
                             F.col("weights"), width, len(order), COLUMNS_PER_BLOCK)
    projected = matrix.multiply(whitening)
    error = float(np.abs(scatter(projected, tasks) / n - np.eye(len(order))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("of"), vector_to_array("vector").alias("whitened"))
    whole = rows.join(found, F.col("index") == F.col("of")).drop("index", "of")
    return Whitening(whole, n, sums, values[order], float(values.sum()), error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` on its 32 main directions, one row for each vector and direction."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fit = whiten(table)
    if fit is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(s).cast("bigint") for s in fit.sums])
    gaps = F.zip_with("x", sums, lambda x, s: x * F.lit(fit.n) - s)
    squares = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap * gap)
    shares = F.array(*[F.lit(float(v / fit.trace)) for v in fit.variances])
    each = fit.rows.select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return each.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("k")).alias("explained"),
                       F.lit(fit.identity_error).alias("identity_error"))
