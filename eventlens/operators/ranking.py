"""1-based positions in one global order, computed in parallel.

``row_number()`` over an unpartitioned window sorts everything in one task.
Here the rows are range-partitioned on the order (Spark samples the data to
pick the bounds) and sorted within each partition; a row's position is its
index inside its partition plus the sizes of all earlier partitions, taken
from a table with one row per partition. The numbered rows are written once, as
a second pass over the same rows could draw other bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import stored

_LOCAL_BITS = 33


def global_positions(rows: DataFrame, order: Sequence[Column], name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``.

    Rows equal in every order column take adjacent positions in some order.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    ids = stored(ids, "positions")
    sizes = ids.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = ids.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_id", "_part", "_local", "_offset"
    )


def positions_within(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` among the rows with equal ``groups`` (not null).

    The rows are placed in one global order, so a large group is spread over tasks.
    """
    placed = global_positions(rows, [*[F.col(g) for g in groups], *order], "_place")
    first = stored(placed.groupBy(*groups).agg(F.min("_place").alias("_first")), "group-starts")
    return placed.join(first, list(groups)).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def exact_quantiles(values: DataFrame, group: str, value: str, permilles: Sequence[int]) -> DataFrame:
    """Per group and permille, the smallest value that at least this share of the group's values do not exceed.

    Returns ``group``, ``permille``, ``value`` and ``size``, the number of
    values in the group. Null groups and values are left out. Equal values are
    counted before anything is sent or written, and the counts are added up
    along the order in two steps, so that no task holds a whole group.
    """
    usable = values.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = stored(usable.groupBy(group, value).agg(F.count("*").alias("_count")), "quantile-counts")
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(counts.repartitionByRange(n, group, value).withColumn("_part", F.spark_partition_id()), "quantile-parts")
    parts = ranged.groupBy(group, "_part").agg(F.sum("_count").alias("_rows"))
    along = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_before")
    parts = parts.select(group, "_part", "_rows", before, F.sum("_rows").over(Window.partitionBy(group)).alias("size"))
    wanted = parts.withColumn("permille", F.explode(F.array(*[F.lit(p) for p in permilles])))
    wanted = wanted.withColumn("_place", F.expr("greatest((size * permille + 999) div 1000, 1) - _before"))
    wanted = stored(wanted.where("_place between 1 and _rows").select(group, "_part", "permille", "size", "_place"), "quantile-places")
    upto = F.sum("_count").over(Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumn("_upto", upto).join(wanted, [group, "_part"])
    return placed.where("_place > _upto - _count and _place <= _upto").select(group, "permille", value, "size")
