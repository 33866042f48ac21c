"""Event-sequence detection per key, in ``(time, tiebreak)`` order.

Patterns here are time-bounded: a match never spans more than ``reach`` of
event time. That lets the work be partitioned by ``(key, time bucket)``
instead of by key alone, so a key holding a large share of the rows is
spread over its buckets. Rows in the first ``reach`` of a bucket are copied
into the previous bucket as context; within a bucket partition, the rows
after a home row are then exactly its true successors up to ``reach`` past
the bucket end, which is all a time-bounded pattern can use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_context(rows: DataFrame, ts: str, reach: int, bucket: int) -> DataFrame:
    """Home rows tagged with their bucket, plus context copies for the previous bucket."""
    if reach > bucket:
        raise ValueError("the bucket must be at least as wide as the pattern's reach")
    b = F.floor(F.col(ts) / bucket).cast("bigint")
    home = rows.withColumn("_b", b).withColumn("_home", F.lit(True))
    ctx = (
        rows.withColumn("_b", b)
        .where(F.col(ts) - F.col("_b") * bucket < reach)
        .withColumn("_b", F.col("_b") - 1)
        .withColumn("_home", F.lit(False))
    )
    return home.unionByName(ctx)


def next_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    fields: Sequence[str],
    n: int,
    reach: int,
    bucket: int,
) -> DataFrame:
    """Add ``_next1`` .. ``_next<n>``: structs of ``fields`` of the following rows.

    Exact for every successor less than ``reach`` after the row; later ones
    may come back null.
    """
    staged = with_context(rows, ts, reach, bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    payload = F.struct(*[F.col(f) for f in fields])
    cols = [F.lead(payload, i).over(w).alias(f"_next{i}") for i in range(1, n + 1)]
    return staged.select("*", *cols).where("_home").drop("_b", "_home")


def first_later(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    flag: str,
    fields: Sequence[str],
    reach: int,
    bucket: int,
    name: str,
) -> DataFrame:
    """Add ``name``: the first later row of the key whose ``flag`` is true.

    Computed as the last flagged row among the preceding rows in reverse
    order, a running aggregate; exact when that row is less than ``reach``
    after the current one.
    """
    staged = with_context(rows, ts, reach, bucket)
    rev = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c).desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    payload = F.when(F.col(flag), F.struct(*[F.col(f) for f in fields]))
    return staged.select("*", F.last(payload, ignorenulls=True).over(rev).alias(name)).where("_home").drop(
        "_b", "_home"
    )


def order_key(row: Column, ts: str, tie: str) -> Column:
    """The ``(time, tiebreak)`` position of a row struct, for comparisons."""
    return F.struct(row[ts].alias("t"), row[tie].alias("k"))
