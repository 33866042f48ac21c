"""Running counts and running maxima in a given order, without one big task.

A running aggregate partitioned only by a hot key (or by nothing, for a
global order) would put that key's rows into one task. These scans cut the
order into buckets (for example hours of event time or ranges of arrival
sequence): a window inside each bucket gives the local part, and a small
table with one row per bucket gives what all earlier buckets contribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "n",
) -> DataFrame:
    """1-based position of each row within its key in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for example the
    hour of the first order column). Rows equal in ``order`` take adjacent
    positions in some order.
    """
    staged = rows.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(local))
    sizes = staged.groupBy(*keys, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = staged.join(offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    name: str = "max_before",
) -> DataFrame:
    """The largest ``value`` among rows strictly earlier in ``order`` (unique), null if none."""
    staged = rows.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local", F.max(value).over(local))
    tops = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*keys, "_bucket", F.max("_top").over(before).alias("_earlier"))
    joined = staged.join(offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(name, F.greatest("_earlier", "_local")).drop("_bucket", "_local", "_earlier")


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Running sum of ``value`` per key in ``order``, by bucket plus offsets.

    ``bucket`` must not decrease along ``order``. With ``inclusive`` false the
    current row is left out.
    """
    staged = rows.withColumn("_bucket", bucket).withColumn("_val", value)
    upto = 0 if inclusive else -1
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    staged = staged.withColumn("_local", F.coalesce(F.sum("_val").over(local), F.lit(0)))
    sizes = staged.groupBy(*keys, "_bucket").agg(F.sum("_val").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = staged.join(offsets, [*keys, "_bucket"], "inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_bucket", "_local", "_offset", "_val")


def neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
    following: int = 0,
    preceding: int = 0,
) -> DataFrame:
    """Add ``_next1..`` and ``_prev1..``: structs of ``fields`` of the rows that
    follow or precede each row of its key in ``order``, whatever the gap.

    Rows are numbered inside ``(key, bucket)``; a small table with one row
    per non-empty bucket keeps its first and last rows, and the heads of the
    next buckets (or the tails of the earlier ones) fill in the neighbours
    that lie across a bucket edge. Also adds ``_first_of_key``.
    """
    payload = F.struct(*[F.col(f) for f in fields])
    staged = rows.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    size = Window.partitionBy(key, "_bucket")
    staged = staged.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.count("*").over(size).alias("_size"),
        *[F.lead(payload, i).over(w).alias(f"_ln{i}") for i in range(1, following + 1)],
        *[F.lag(payload, i).over(w).alias(f"_lp{i}") for i in range(1, preceding + 1)],
    )
    edge_n = max(following, preceding, 1)
    edges = staged.where((F.col("_pos") <= edge_n) | (F.col("_pos") > F.col("_size") - edge_n)).groupBy(key, "_bucket").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos").alias("p"), payload.alias("v")))).alias("_edge"),
        F.first("_size").alias("_bsize"),
    )
    heads = F.transform(F.filter("_edge", lambda e: e["p"] <= edge_n), lambda e: e["v"])
    tails = F.transform(F.filter("_edge", lambda e: e["p"] > F.col("_bsize") - edge_n), lambda e: e["v"])
    per_bucket = edges.select(key, "_bucket", heads.alias("_heads"), tails.alias("_tails"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    later = [F.lead("_heads", i).over(wb) for i in range(1, edge_n + 1)]
    earlier = [F.lag("_tails", i).over(wb) for i in range(edge_n, 0, -1)]
    empty = F.array().cast(f"array<{payload_type(staged, fields)}>")
    cont = per_bucket.select(
        key,
        "_bucket",
        F.slice(F.flatten(F.array(*[F.coalesce(x, empty) for x in later])), 1, edge_n).alias("_after"),
        F.flatten(F.array(*[F.coalesce(x, empty) for x in earlier])).alias("_before"),
        F.lag("_bucket").over(wb).isNull().alias("_first_bucket"),
    )
    joined = staged.join(cont, [key, "_bucket"], "inner")
    cols = []
    for i in range(1, following + 1):
        across = F.get(F.col("_after"), F.col("_pos") + i - F.col("_size") - 1)
        cols.append(F.when(F.col("_pos") + i <= F.col("_size"), F.col(f"_ln{i}")).otherwise(across).alias(f"_next{i}"))
    for i in range(1, preceding + 1):
        across = F.get(F.col("_before"), F.size("_before") - (i - F.col("_pos") + 1))
        cols.append(F.when(F.col("_pos") > i, F.col(f"_lp{i}")).otherwise(across).alias(f"_prev{i}"))
    first = (F.col("_first_bucket") & (F.col("_pos") == 1)).alias("_first_of_key")
    drop = ["_bucket", "_pos", "_size", "_after", "_before", "_first_bucket"]
    drop += [f"_ln{i}" for i in range(1, following + 1)] + [f"_lp{i}" for i in range(1, preceding + 1)]
    return joined.select("*", *cols, first).drop(*drop)


def payload_type(df: DataFrame, fields: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"{n}:{types[n]}" for n in fields) + ">"
