"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the directions in which the vectors vary most. They are
found without forming the covariance matrix: every step multiplies it with a
few columns in one distributed pass over the centred vectors
(:mod:`eventlens.llm.eigenpairs`), so the memory needed grows with the length
of a vector and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.eigenpairs import largest_eigenpairs
from eventlens.llm.matrices import from_bytes, matrix, to_bytes, total, usable

COLUMNS = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _whiten(vectors: DataFrame, width: int, count: int) -> DataFrame:
    """Whiten vectors that all have ``width`` components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([to_bytes(matrix(batch["vector"], width).astype("<i4"))], names=["numbers"])

    packed = stored(vectors.select("vector").mapInArrow(pack, "numbers binary"), "whitening-vectors")

    def over_all(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return total(packed, lambda batch: part(from_bytes(batch["numbers"], "<i4").astype(np.int64)))

    n, *sums = map(int, over_all(lambda x: np.append(len(x), x.sum(axis=0))))
    # The mean as a whole number and a small rest, so that centring loses no digits.
    whole = np.array([round(s / n) for s in sums])
    left = [s - n * int(w) for s, w in zip(sums, whole)]
    rest = np.array([x / n for x in left])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ columns)

        return over_all(part) / n

    variance = float(over_all(lambda x: (centred(x) ** 2).sum(keepdims=True)).item()) / n
    values, directions = largest_eigenpairs(product, width, count)
    varying = values > width * np.finfo(float).eps * values[0]
    values, directions = values[varying], directions[:, varying]
    scaled = directions / np.sqrt(values)

    middle = over_all(lambda x: (centred(x) @ scaled).sum(axis=0)) / n

    def squares(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ scaled - middle
        return x.T @ x

    error = float(np.abs(over_all(squares) / n - np.eye(len(values))).max(initial=0))

    @F.arrow_udf("struct<squares:bigint,products:bigint,whitened:array<double>>")
    def projected(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            x = matrix(column, width)
            off = x - whole
            found = centred(x) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.StructArray.from_arrays(
                [pa.array((off**2).sum(axis=1)), pa.array(off @ np.array(left)), pa.ListArray.from_arrays(ends, found.ravel())],
                names=["squares", "products", "whitened"],
            )

    # The sum of (n x - sums) squared, written out so that it stays a whole number.
    rows = F.lit(n).cast("decimal(19,0)")
    deviation = rows * (rows * F.col("found.squares") - 2 * F.col("found.products")) + F.lit(sum(x * x for x in left)).cast("decimal(38,0)")
    explained = F.array(*(F.lit(float(v / variance)) for v in values)) if len(values) else F.array().cast("array<double>")
    return (
        vectors.select("vec_id", projected("vector").alias("found"))
        .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("found.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Whitened components of every vector, one row for each.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). For each vector
    and each of the ``count`` directions of largest variance, returns
    ``component`` (from 1, by falling variance), the ``whitened`` value, the
    share ``explained`` of the whole variance, ``n`` (number of vectors),
    ``deviation`` (squared distance from the mean times ``n`` squared, exact)
    and ``identity_error``, the largest difference between the covariance of
    the result and the identity matrix.

    Vectors that are null, empty or hold nulls or numbers beyond
    ``matrices.LARGEST`` take no part; repeated rows count each time. Vectors
    of another length are whitened among themselves. Directions in which all
    vectors agree have no component, so a single vector has none.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").filter(usable(F.col("vector")))
    result = vectors.sparkSession.createDataFrame([], COLUMNS)
    for (width,) in given.select(F.size("vector")).distinct().collect():
        result = result.union(_whiten(given.filter(F.size("vector") == width), width, count))
    return result
