"""Unbroken spells of rows: visits, incidents and other sessions.

A row belongs to the spell of the row before it while the time between them is
within a limit, which may differ from row to row. Spells have no greatest
length, so a key cannot simply be cut at fixed times. Here each key's rows are
cut into blocks of time, spells are found inside each block, and a table with
one row per block that has rows tells which spells go on across an edge. No
task holds all rows of a busy key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spell_starts(rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: Column, block: int, name: str = "started") -> DataFrame:
    """Add ``name``: the time at which the row's spell began.

    ``order`` names the time column (a long) and any columns that break ties.
    A row starts a spell if it is its key's first, or more than ``limit`` after
    the row before it. ``limit`` and ``block``, the length of a block, are in
    the unit of time; ``limit`` is not negative. Null keys form keys of their
    own. ``rows`` are read twice, so store them first if they are costly.
    """
    time = order[0]
    staged = rows.withColumn("_limit", limit).withColumn("_block", F.floor(F.col(time) / block))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    breaks = F.when(F.col(time) - F.lag(time).over(inside) > F.col("_limit"), F.col(time))
    so_far = F.max("_break").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    staged = staged.withColumn("_break", breaks).withColumn("_within", so_far)

    first = F.min_by(F.struct(F.col(time).alias("at"), F.col("_limit").alias("limit")), F.struct(*order))
    edges = staged.groupBy(*keys, "_block").agg(first.alias("_first"), F.max(time).alias("_last"), F.max("_break").alias("_inner"))
    along = Window.partitionBy(*keys).orderBy("_block")
    gap = F.col("_first.at") - F.lag("_last").over(along)
    edges = edges.withColumn("_new", F.when(gap <= F.col("_first.limit"), None).otherwise(F.col("_first.at")))
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    running = F.last(F.coalesce("_inner", "_new"), ignorenulls=True).over(before)
    edges = edges.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_block").alias("_edge_block"),
        F.coalesce("_new", running).alias("_carried"),
    )

    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    # There is one edge for each block, so a task can look them up without sorting the rows again.
    joined = staged.join(edges.hint("shuffle_hash"), reduce(Column.__and__, same, F.col("_block") == F.col("_edge_block")))
    return joined.withColumn(name, F.coalesce("_within", "_carried")).select(*rows.columns, name)
