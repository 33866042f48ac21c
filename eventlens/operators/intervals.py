"""Joining events to validity intervals (rule versions, config versions).

An interval table is small by nature (one row per rule or config change), so
the join broadcasts it, but only after counting it: above ``max_broadcast``
rows it switches to an equi-join on time buckets, where each interval is
copied into the buckets it overlaps and each event looks only at its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST = 100_000
DAY_MS = 86_400_000


def _in_interval(ts: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (ts >= lo)) & (hi.isNull() | (ts < hi))


def interval_join(
    events: DataFrame,
    ts_ms: str,
    intervals: DataFrame,
    from_ms: str,
    to_ms: str,
    how: str = "inner",
    max_broadcast: int = DEFAULT_MAX_BROADCAST,
    bucket_ms: int = DAY_MS,
    salts: int = 64,
) -> DataFrame:
    """Rows of ``events`` paired with every interval ``[from, to)`` holding ``ts``.

    ``ts_ms``, ``from_ms`` and ``to_ms`` are epoch-millisecond long columns; a
    null bound is open. ``how`` is ``inner`` or ``left``.

    Each interval is copied into the time buckets it overlaps, and each event
    looks only at the intervals of its own bucket: an equi-join on the bucket
    plus the range condition. Bucket numbers are clamped to the span of the
    finite interval bounds, so open intervals and events far outside that
    span land in the first or last bucket; nothing needs a pass over the
    events. The copied interval table is broadcast when its row count is
    within ``max_broadcast``; else both sides are shuffled on the bucket and a
    salt, so that no bucket of events is one task.
    """
    bounds = intervals.select(
        F.least(F.min(from_ms), F.min(to_ms)).alias("lo"), F.greatest(F.max(from_ms), F.max(to_ms)).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        lo_b = hi_b = 0
    else:
        lo_b, hi_b = bounds["lo"] // bucket_ms - 1, bounds["hi"] // bucket_ms + 1

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(lo_b)), F.lit(hi_b)).cast("bigint")

    first = clamp(F.coalesce(F.floor(F.col(from_ms) / bucket_ms), F.lit(lo_b)))
    last = clamp(F.coalesce(F.floor((F.col(to_ms) - 1) / bucket_ms), F.lit(hi_b)))
    spread = intervals.where(first <= last).withColumn("_bucket", F.explode(F.sequence(first, last)))
    keyed = events.withColumn("_bucket", clamp(F.floor(F.col(ts_ms) / bucket_ms)))
    if spread.count() <= max_broadcast:
        cond = (keyed["_bucket"] == spread["_bucket"]) & _in_interval(keyed[ts_ms], spread[from_ms], spread[to_ms])
        return keyed.join(F.broadcast(spread), cond, how).drop(keyed["_bucket"]).drop(spread["_bucket"])
    # Too many copies to broadcast: shuffle both sides, with each bucket's
    # events split over `salts` tasks by a hash of the row and the interval
    # copies repeated for every salt, so one busy bucket is not one task.
    keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(salts)))
    spread = spread.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    cond = (
        (keyed["_bucket"] == spread["_bucket"])
        & (keyed["_salt"] == spread["_salt"])
        & _in_interval(keyed[ts_ms], spread[from_ms], spread[to_ms])
    )
    joined = keyed.join(spread, cond, how)
    return joined.drop(keyed["_bucket"]).drop(spread["_bucket"]).drop(keyed["_salt"]).drop(spread["_salt"])
