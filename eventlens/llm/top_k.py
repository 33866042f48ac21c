"""Exact top-k search by inner product, without sorting the scores.

Every query vector is scored against every candidate, in blocks small enough
for one matrix product. No list of scores is kept: each pass only counts scores
in equal ranges, first over all possible scores and then within the range that
holds a query's k-th best, until that range is a single score. A last pass
keeps the rows that reach it, and ties are broken by the smaller id.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

#: Ranges that one pass divides a range of scores into.
RANGES = 256
#: Query vectors in a block.
QUERY_BLOCK = 512
#: Candidate vectors in a block.
CANDIDATE_BLOCK = 4096
#: Parts that the candidate blocks are dealt over; the queries are sent to each.
PARTS = 32
#: Stands for the score of a vector with itself, and for "no lowest score".
OWN = -(2**63)


def scaled(embedding: Column, scale: int = 64) -> Column:
    """Vector components as whole numbers, rounded down; null if the vector has null or non-finite ones."""
    numbers = embedding.cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale)))


def blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack rows (``vec_id``, ``vector``, ``low``) into blocks of at most ``size`` vectors of one length.

    A block holds its ids in rising order.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = defaultdict(list)

        def block(rows: list[tuple]) -> pa.RecordBatch:
            ids, vectors, lows = zip(*sorted(rows, key=lambda row: row[0]))
            matrix = np.array(vectors, dtype=np.float64).reshape(len(rows), -1)
            norm = float(np.sqrt((matrix**2).sum(axis=1)).max())
            values = (matrix.shape[1], np.array(ids).tobytes(), matrix.tobytes(), np.array(lows).tobytes(), norm)
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=fields)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("vec_id", "vector", "low"))):
                rows = waiting[len(row[1])]
                rows.append(row)
                if len(rows) == size:
                    yield block(rows)
                    rows.clear()
        yield from (block(rows) for rows in waiting.values() if rows)

    fields = [f"{name}_{part}" for part in ("width", "ids", "vectors", "low", "norm")]
    kinds = ("long", "binary", "binary", "binary", "double")
    return vectors.select("vec_id", "vector", "low").mapInArrow(pack, ", ".join(map(" ".join, zip(fields, kinds))))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each pair of blocks: query ids, their low ends, candidate ids and the scores.

    The score of a vector with itself is the lowest number there is.
    """
    for row in (r for batch in batches for r in batch.to_pylist()):
        queries, low, others = (np.frombuffer(row[c], dtype=np.int64) for c in ("query_ids", "query_low", "other_ids"))
        left, right = (np.frombuffer(row[c]).reshape(len(n), -1) for c, n in (("query_vectors", queries), ("other_vectors", others)))
        scores = np.rint(left @ right.T).astype(np.int64)
        scores[queries[:, None] == others] = OWN
        yield queries, low[:, None], others, scores


def _range_counts(pairs: DataFrame, width: int, step: int, k: int) -> DataFrame:
    """How many scores of each query lie in each range of ``step`` scores, up to ``width`` above its low end.

    A pair of blocks leaves out ranges below its own k-th best score, which the
    overall k-th best cannot be in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, _, scores in _scored(batches):
            offset = np.where(scores == OWN, -1, scores - low)
            inside = (offset >= 0) & (offset < width)
            place = offset // step + np.arange(len(queries))[:, None] * RANGES
            counts = np.bincount(place[inside], minlength=len(queries) * RANGES).reshape(-1, RANGES)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, at = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query]), pa.array(at), pa.array(counts[query, at])], names=["vec_id", "place", "scores"]
            )

    return pairs.mapInArrow(count, "vec_id long, place long, scores long").groupBy("vec_id", "place").agg(F.sum("scores").alias("scores"))


def _reaching(pairs: DataFrame, k: int) -> DataFrame:
    """Scores above the low end of their query, and the first ``k`` of each pair of blocks that equal it."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, others, scores in _scored(batches):
            equal = (scores == low) & (scores != OWN)
            query, other = np.nonzero((scores > low) | (equal & (np.cumsum(equal, axis=1) <= k)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query]), pa.array(others[other]), pa.array(scores[query, other])], names=["query_id", "vec_id", "score"]
            )

    return pairs.mapInArrow(reach, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); rows for which
    ``is_query`` holds are queries, and every other vector of the same length
    is a candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores are ranked by the smaller id. Null vectors and rows
    without an id take no part; of rows sharing an id the smallest vector does.
    """
    usable = vectors.filter("vec_id is not null and vector is not null and size(vector) > 0")
    usable = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("low", F.lit(OWN)), "top-k-vectors")
    part = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(PARTS)).cast("int")
    others = stored(blocks(usable, CANDIDATE_BLOCK, "other").withColumn("part", part), "top-k-candidates")
    queries = usable.filter(is_query)

    def pairs() -> DataFrame:
        """Every block of queries with every block of candidates: few rows, each one matrix product."""
        sent = blocks(queries, QUERY_BLOCK, "query").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        return sent.join(others, "part").filter("query_width = other_width")

    most = others.agg(F.max("other_norm")).first()[0] or 0.0
    bound = math.ceil(most * most) + 1  # no inner product is larger than the product of the norms
    step = 2 * bound + 1
    places = queries.select("vec_id", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))
    while step > 1:
        width, step = step, -(-step // RANGES)
        queries = queries.drop("low").join(places, "vec_id")
        down = Window.partitionBy("vec_id").orderBy(F.desc("place"))
        counts = _range_counts(pairs(), width, step, k).join(places, "vec_id").withColumn("so_far", F.sum("scores").over(down))
        reached = counts.filter((F.col("so_far") >= F.col("missing")) & (F.col("so_far") - F.col("scores") < F.col("missing")))
        places = stored(
            reached.select(
                "vec_id",
                (F.col("low") + F.col("place") * step).alias("low"),
                (F.col("missing") - F.col("so_far") + F.col("scores")).alias("missing"),
            ),
            "top-k-ranges",
        )
        queries = queries.drop("low", "missing")
    # A query with fewer than k candidates has no k-th best and keeps them all.
    queries = usable.filter(is_query).drop("low").join(places, "vec_id", "left").withColumn("low", F.coalesce("low", F.lit(OWN)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = _reaching(pairs(), k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
