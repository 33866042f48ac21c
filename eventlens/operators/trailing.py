"""Trailing-window aggregates per key, with ties broken by arrival.

The frame of a row ``p`` at event time ``t`` holds the rows of the same key
with event time in ``[t - W, t]``, and among rows at time ``t`` exactly those
whose arrival sequence is not after ``p``'s.

Spark's bounded range frames recompute the aggregate over the whole frame for
every row (cost rows x frame size), and a frame partitioned only by key puts a
hot key, or a rule with no key at all, into one task. This module instead cuts
event time into blocks of width ``W`` per key:

* every row is *home* in block ``b = floor(t / W)`` and is copied once, as
  *context*, into block ``b + 1``. Neighbouring blocks of short windows are sent
  to the same task, so most rows travel once and are copied there;
* the frame of a home row is then the prefix of its own block up to it (a
  running aggregate in ``(t, seq)`` order) plus the suffix of the previous
  block from ``t - W`` (a running aggregate over the context rows in
  descending time order, read at ``t - W``).

Both are running aggregates over ``rowsBetween(unboundedPreceding, 0)``,
which Spark evaluates incrementally, so the work is linear; one hash exchange
on ``(key, block)`` feeds both sorts, and hot keys are spread over their
blocks. ``W = 0`` uses blocks one millisecond wide, which leaves only the
equal-time prefix. Wide windows are cut into ``k`` sub-blocks of width
``W / k``; the ``k - 1`` whole blocks inside a frame then come from one
totals row per block that travels with the same exchange.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOME, _CONTEXT, _MIDDLE = 1, 0, 2


def _q(name: str) -> str:
    return f"`{name}`"


def block_of(t: str, width: str) -> Column:
    """Exact ``floor(t / width)`` on longs, for any sign of ``t``."""
    return F.expr(f"({_q(t)} - pmod({_q(t)}, {width})) div {width}")


MAX_SUB_BLOCKS = 32
# Windows wider than this are cut into sub-blocks, so that one block of a hot
# key never spans more than about this much event time.
DEFAULT_MAX_BLOCK_MS = 6 * 3_600_000
# Session setting (minutes) that overrides the block cap, to size blocks to
# the density of the hottest keys on a cluster.
MAX_BLOCK_SETTING = "eventlens.trailing.maxBlockMinutes"


def _sub_blocks(window_ms: Column, max_block_ms: int) -> Column:
    """How many sub-blocks a window is cut into: a power of two up to 32.

    The count is also capped by the largest power of two dividing the window,
    so the window always splits into whole sub-blocks of equal width.
    """
    ratio = window_ms.cast("double") / F.lit(float(max_block_ms))
    k = F.pow(F.lit(2.0), F.ceil(F.log2(ratio)))
    # W & -W is the largest power of two dividing W, so W / k stays exact for
    # any window length, not only whole minutes.
    lowest_bit = window_ms.bitwiseAND(-window_ms)
    return (
        F.when(window_ms <= F.lit(max_block_ms), F.lit(1))
        .otherwise(F.least(F.lit(MAX_SUB_BLOCKS), k.cast("bigint"), lowest_bit))
        .cast("bigint")
    )


def trailing_stats(
    rows: DataFrame,
    keys: Sequence[str],
    t: str,
    seq: str,
    window_ms: str,
    value: str,
    max_block_ms: int | None = DEFAULT_MAX_BLOCK_MS,
) -> DataFrame:
    """Add frame statistics ``f_sum, f_cnt, f_min, f_max`` of ``value``.

    ``keys`` partition the rows (nulls form their own group), ``t`` and ``seq``
    are long event time (ms) and unique arrival order, ``window_ms`` a long
    column holding ``W`` (constant within a key), ``value`` a decimal column
    whose nulls are skipped. ``f_cnt`` counts the non-null values.

    A window wider than ``max_block_ms`` (or the ``eventlens.trailing.
    maxBlockMinutes`` session setting) is cut into ``k`` sub-blocks of
    width ``W / k``: the frame is then the prefix of the row's block, the
    suffix of the block ``k`` back (from ``t - W``), and the ``k - 1`` whole
    blocks in between, whose totals come from a small per-block table.
    """
    setting = rows.sparkSession.conf.get(MAX_BLOCK_SETTING, None)
    if setting:
        max_block_ms = int(float(setting) * 60_000)
    if max_block_ms is None:
        k = span = F.lit(1).cast("bigint")
    else:
        k = _sub_blocks(F.col(window_ms), max_block_ms)
        span = F.greatest(F.expr(f"{max_block_ms}L div _width"), F.lit(1).cast("bigint"))
    staged = rows.withColumn("_k", k).withColumn("_width", F.expr(f"greatest({_q(window_ms)} div `_k`, cast(1 as bigint))"))
    base = staged.withColumn("_span", F.when(F.col("_k") > 1, 1).otherwise(span)).withColumn("_b0", block_of(t, "`_width`"))
    payload = [c for c in rows.columns if c not in {*keys, t, seq, window_ms, value}]
    shared = [*dict.fromkeys([*keys, t, seq, window_ms, value])]
    packed = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None).cast("boolean")  # null in copies

    # A row is sent once for each span it is needed in, and copied into the next block only there.
    home_part = block_of("_b0", "`_span`")
    next_part = F.expr("(`_b0` + `_k` - pmod(`_b0` + `_k`, `_span`)) div `_span`")
    sent = base.select("*", home_part.alias("_home_part"), F.explode(F.array_distinct(F.array(home_part, next_part))).alias("_part"))
    sent = sent.select(*shared, "_k", "_b0", "_span", "_part", F.when(F.col("_part").eqNullSafe(F.col("_home_part")), packed).alias("_row"))
    if max_block_ms is not None:
        # The k - 1 whole blocks between a row's block and the block k back:
        # their totals, one row per (key, block) that has rows, travel with the
        # same exchange. Blocks are numbered in steps of 32 / k, so that one
        # frame length suits every k.
        wide = base.where("_k > 1 and _b0 is not null")
        totals = wide.groupBy(*keys, "_b0", "_k").agg(
            F.sum(value).alias("_t_sum"), F.count(value).alias("_t_cnt"),
            F.min(value).alias("_t_min"), F.max(value).alias("_t_max"),
        )
        between = (
            Window.partitionBy(*keys)
            .orderBy(F.expr(f"_b0 * ({MAX_SUB_BLOCKS}L div _k)"))
            .rangeBetween(1 - MAX_SUB_BLOCKS, -1)
        )
        middle = totals.select(
            *keys, "_k", "_b0", F.lit(1).cast("bigint").alias("_span"), F.col("_b0").alias("_part"),
            F.struct(
                F.sum("_t_sum").over(between).alias("sum"), F.sum("_t_cnt").over(between).alias("cnt"),
                F.min("_t_min").over(between).alias("min"), F.max("_t_max").over(between).alias("max"),
            ).alias("_middle"),
        ).where("_middle.cnt > 0")
        sent = sent.unionByName(middle, allowMissingColumns=True)
    else:
        sent = sent.withColumn("_middle", F.lit(None).cast("struct<sum:decimal(38,8),cnt:bigint,min:decimal(38,8),max:decimal(38,8)>"))

    def role(number: int, block: str, at: Column) -> Column:
        return F.struct(F.lit(number).alias("_role"), F.expr(block).alias("_b"), at.cast("bigint").alias("_o1"))

    home, context = role(_HOME, "_b0", F.col(t) - F.col(window_ms)), role(_CONTEXT, "_b0 + _k", F.col(t))
    roles = F.when(F.col("_middle").isNotNull(), F.array(role(_MIDDLE, "_b0", F.lit(None)))).otherwise(F.array(home, context))
    # With an explicit count, small partitions are not merged: their rows double in the task.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = (
        sent.repartition(parts, *keys, "_part")
        .select("*", F.explode(roles).alias("_as"))
        .select("*", "_as.*")
        .where(F.expr("(_b - pmod(_b, _span)) div _span <=> _part"))
    )
    both = both.select(
        *shared, F.when(F.col("_role") == _HOME, F.col("_row")).alias("_row"), "_part", "_b", "_role", "_o1", "_middle"
    )

    part = [*keys, "_part", "_b"]
    before = (
        Window.partitionBy(*part)
        .orderBy(F.col("_o1").desc(), F.col("_role").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The totals of the blocks between have no time and come first.
    upto = (
        Window.partitionBy(*part)
        .orderBy(F.col(t).asc(), F.col(seq).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cv = F.when(F.col("_role") == _CONTEXT, F.col(value))
    hv = F.when(F.col("_role") == _HOME, F.col(value))
    staged = both.select(
        "*",
        F.sum(cv).over(before).alias("_s_sum"),
        F.count(cv).over(before).alias("_s_cnt"),
        F.min(cv).over(before).alias("_s_min"),
        F.max(cv).over(before).alias("_s_max"),
    )
    staged = staged.select(
        *[c for c in staged.columns if c != "_middle"],
        F.sum(hv).over(upto).alias("_p_sum"),
        F.count(hv).over(upto).alias("_p_cnt"),
        F.min(hv).over(upto).alias("_p_min"),
        F.max(hv).over(upto).alias("_p_max"),
        F.first("_middle", ignorenulls=True).over(upto).alias("_middle"),
    )
    homes = staged.where(F.col("_role") == _HOME)

    sums = [F.col("_s_sum"), F.col("_p_sum"), F.col("_middle.sum")]
    total = F.when(sums[0].isNull() & sums[1].isNull() & sums[2].isNull(), F.lit(None)).otherwise(
        F.coalesce(sums[0], F.lit(0)) + F.coalesce(sums[1], F.lit(0)) + F.coalesce(sums[2], F.lit(0))
    )
    out = homes.select(
        *[F.col(f"_row.{_q(c)}").alias(c) if c in payload else F.col(c) for c in rows.columns],
        total.alias("f_sum"),
        (F.col("_s_cnt") + F.col("_p_cnt") + F.coalesce(F.col("_middle.cnt"), F.lit(0))).alias("f_cnt"),
        F.least(F.col("_s_min"), F.col("_p_min"), F.col("_middle.min")).alias("f_min"),
        F.greatest(F.col("_s_max"), F.col("_p_max"), F.col("_middle.max")).alias("f_max"),
    )
    return out


def with_window(rows: DataFrame, minutes: int, name: str = "_w_ms") -> DataFrame:
    """Attach a constant window length, in milliseconds, for ``trailing_stats``."""
    return rows.withColumn(name, F.lit(int(minutes) * 60_000).cast("bigint"))


# ---------------------------------------------------------------------------
# Count with reset: a recurrence, evaluated per key in (t, seq) order.
# ---------------------------------------------------------------------------

OPERATORS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
}


def _limits(texts: pd.Series) -> list[Decimal | None]:
    """Limits from their text, which few different rules have."""
    known = {text: Decimal(text) for text in texts.dropna().unique()}
    return [known.get(text) for text in texts.tolist()]


def _reset_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run the count-with-reset recurrence over key-sorted batches.

    Batches of one partition arrive in ``(_pk, _t, _seq)`` order; the history
    of the current key is carried from batch to batch, so a key never has to
    fit in one batch, and only rows within the window are held.
    """
    current = None
    history: deque = deque()
    for pdf in batches:
        if pdf.empty:
            continue
        pks = pdf["_pk"].tolist()
        ts = pdf["_t"].tolist()
        ws = pdf["_w_ms"].tolist()
        ops = pdf["_op"].tolist()
        limits = _limits(pdf["_limit"])
        aggs = pdf["_agg"].tolist()
        judges = pdf["_judge"].tolist()
        values, fired = [], []
        for i in range(len(pks)):
            if pks[i] != current:
                current = pks[i]
                history.clear()
            lo = ts[i] - ws[i]
            while history and history[0] < lo:
                history.popleft()
            history.append(ts[i])
            n = len(history)
            v = n if aggs[i] == "SUM" else 1
            hit = False
            if judges[i] and limits[i] is not None and ops[i] in OPERATORS:
                hit = bool(OPERATORS[ops[i]](v, limits[i]))
            if hit:
                history.clear()
            values.append(v)
            fired.append(hit)
        out = pdf.drop(columns=["_pk", "_t", "_w_ms", "_op", "_limit", "_agg", "_judge"])
        out["r_value"] = values
        out["r_fired"] = fired
        yield out


def _reset_batches_by_arrival(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The count-with-reset recurrence when rows are judged in arrival order.

    Batches arrive in ``(_pk, _seq)`` order. A row counts the rows of its key
    that arrived since the last firing with event time in ``[t - W, t]``; the
    times are kept sorted so late rows are counted where they belong.
    """
    import bisect

    current = None
    history: list = []
    for pdf in batches:
        if pdf.empty:
            continue
        pks = pdf["_pk"].tolist()
        ts = pdf["_t"].tolist()
        ws = pdf["_w_ms"].tolist()
        ops = pdf["_op"].tolist()
        limits = _limits(pdf["_limit"])
        aggs = pdf["_agg"].tolist()
        judges = pdf["_judge"].tolist()
        values, fired = [], []
        for i in range(len(pks)):
            if pks[i] != current:
                current = pks[i]
                history.clear()
            bisect.insort(history, ts[i])
            n = bisect.bisect_right(history, ts[i]) - bisect.bisect_left(history, ts[i] - ws[i])
            v = n if aggs[i] == "SUM" else 1
            hit = False
            if judges[i] and limits[i] is not None and ops[i] in OPERATORS:
                hit = bool(OPERATORS[ops[i]](v, limits[i]))
            if hit:
                history.clear()
            values.append(v)
            fired.append(hit)
        out = pdf.drop(columns=["_pk", "_t", "_w_ms", "_op", "_limit", "_agg", "_judge"])
        out["r_value"] = values
        out["r_fired"] = fired
        yield out


def count_with_reset(
    rows: DataFrame,
    keys: Sequence[str],
    t: str,
    seq: str,
    window_ms: str,
    op: str,
    limit: str,
    agg: str,
    judge: str,
    carry: Sequence[str],
    num_partitions: int | None = None,
    arrival_order: bool = False,
) -> DataFrame:
    """Evaluate a counting rule whose firing erases the key's history.

    For each row in ``(t, seq)`` order per key: drop history before
    ``t - W``, add the row, take the count (``SUM``; other aggregates of the
    constant 1 give 1), and when ``judge`` is true and ``count op limit``
    holds, fire and empty the history, the firing row included. With
    ``arrival_order`` rows are taken in ``seq`` order instead and count the
    rows since the last firing whose time lies in ``[t - W, t]``.
    Returns ``carry`` columns plus ``r_value decimal(38,8)`` and
    ``r_fired boolean`` for every row.

    The rows are hash-partitioned on the key and sorted within partitions;
    the recurrence then streams through each partition in Arrow batches.
    """
    names = [f"_key{i}" for i in range(max(len(keys), 1))]
    staged = rows.select(
        *[c.alias(n) for c, n in zip([F.col(k) for k in keys] or [F.lit(0)], names)],
        F.col(t).cast("bigint").alias("_t"),
        F.col(seq).alias("_seq"),
        F.col(window_ms).cast("bigint").alias("_w_ms"),
        F.col(op).alias("_op"),
        F.col(limit).cast("decimal(38,8)").cast("string").alias("_limit"),
        F.col(agg).alias("_agg"),
        F.col(judge).alias("_judge"),
        *[c for c in carry if c != seq],
    )
    # Without an explicit count, adaptive execution may merge small partitions.
    spread = staged.repartition(num_partitions, *names) if num_partitions else staged.repartition(*names)
    ordered = spread.sortWithinPartitions(*names, *(["_seq"] if arrival_order else ["_t", "_seq"]))
    # Equal keys are neighbours after the sort, so a hash tells where the next key begins.
    pk = F.xxhash64(*names, *[F.isnull(n) for n in names]).alias("_pk")
    ordered = ordered.select(pk, *[c for c in staged.columns if c not in names])
    out_fields = [f for f in ordered.schema.fields if f.name not in ("_pk", "_t", "_w_ms", "_op", "_limit", "_agg", "_judge")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema += ", r_value bigint, r_fired boolean"
    res = ordered.mapInPandas(_reset_batches_by_arrival if arrival_order else _reset_batches, schema)
    return res.withColumnRenamed("_seq", seq).withColumn("r_value", F.col("r_value").cast("decimal(38,8)"))


# ---------------------------------------------------------------------------
# Arrival-order frames: a row sees only rows that arrived before it.
# ---------------------------------------------------------------------------


class TimeTree:
    """Segment tree over time ranks holding sum, count, min and max."""

    def __init__(self, n: int):
        size = 1
        while size < max(n, 1):
            size *= 2
        self.size = size
        self.sum = [0] * (2 * size)
        self.cnt = [0] * (2 * size)
        self.min = [None] * (2 * size)
        self.max = [None] * (2 * size)

    def add(self, i: int, v):
        i += self.size
        if v is None:
            return
        s, c, mn, mx = self.sum, self.cnt, self.min, self.max
        s[i] += v
        c[i] += 1
        mn[i] = v if mn[i] is None or v < mn[i] else mn[i]
        mx[i] = v if mx[i] is None or v > mx[i] else mx[i]
        i //= 2
        while i:
            a, b = 2 * i, 2 * i + 1
            s[i] = s[a] + s[b]
            c[i] = c[a] + c[b]
            ma, mb = mn[a], mn[b]
            mn[i] = mb if ma is None else (ma if mb is None or ma <= mb else mb)
            xa, xb = mx[a], mx[b]
            mx[i] = xb if xa is None else (xa if xb is None or xa >= xb else xb)
            i //= 2

    def query(self, lo: int, hi: int):
        """Aggregates over ranks ``lo..hi`` inclusive."""
        s = c = 0
        mn = mx = None
        lo += self.size
        hi += self.size + 1
        while lo < hi:
            if lo & 1:
                s += self.sum[lo]
                c += self.cnt[lo]
                m = self.min[lo]
                if m is not None and (mn is None or m < mn):
                    mn = m
                m = self.max[lo]
                if m is not None and (mx is None or m > mx):
                    mx = m
                lo += 1
            if hi & 1:
                hi -= 1
                s += self.sum[hi]
                c += self.cnt[hi]
                m = self.min[hi]
                if m is not None and (mn is None or m < mn):
                    mn = m
                m = self.max[hi]
                if m is not None and (mx is None or m > mx):
                    mx = m
            lo //= 2
            hi //= 2
        return s, c, mn, mx


def _sweep(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sweep whole (key, block) groups, sorted by ``(_g, _seq)``, in one pass.

    Per group the distinct event times are ranked once with numpy; rows are
    then added to a segment tree over those ranks in arrival order, and each
    home row queries the ranks of ``[t - W, t]``.
    """
    n = len(pdf)
    g = pdf["_g"].to_numpy()
    t = pdf["_t"].to_numpy(dtype=np.int64)
    w = pdf["_w_ms"].to_numpy(dtype=np.int64)
    home = (pdf["_role"].to_numpy() == _HOME)
    scale = Decimal(10) ** 8
    vals = [None if v is None or (isinstance(v, float) and v != v) else int(Decimal(v) * scale) for v in pdf["_v"].tolist()]
    cut = np.flatnonzero(np.r_[True, g[1:] != g[:-1], True])
    out_s: list = [None] * n
    out_c = np.zeros(n, dtype=np.int64)
    out_mn: list = [None] * n
    out_mx: list = [None] * n
    for k in range(len(cut) - 1):
        a, b = cut[k], cut[k + 1]
        tt = t[a:b]
        times = np.unique(tt)
        rank = np.searchsorted(times, tt).tolist()
        low = np.searchsorted(times, tt - w[a:b], side="left").tolist()
        tree = TimeTree(len(times))
        for j in range(b - a):
            i = a + j
            tree.add(rank[j], vals[i])
            if home[i]:
                s_, c_, mn, mx = tree.query(low[j], rank[j])
                out_c[i] = c_
                if c_:
                    out_s[i] = Decimal(s_) / scale
                    out_mn[i] = Decimal(mn) / scale
                    out_mx[i] = Decimal(mx) / scale
    keep = np.flatnonzero(home)
    res = pdf.iloc[keep].drop(columns=["_g", "_t", "_role", "_w_ms", "_v", "_b"]).reset_index(drop=True)
    res["f_sum"] = [out_s[i] for i in keep]
    res["f_cnt"] = out_c[keep]
    res["f_min"] = [out_mn[i] for i in keep]
    res["f_max"] = [out_mx[i] for i in keep]
    return res


def _arrival_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut group-sorted batches into whole groups and sweep them.

    A group may straddle batches; its rows are held back until the next group
    starts, so at most one group is buffered across batches.
    """
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        g = pdf["_g"].to_numpy()
        last = g[-1]
        split = int(np.searchsorted(g == last, True)) if (g == last).all() else int(np.flatnonzero(g != last)[-1]) + 1
        done, pending = pdf.iloc[:split], pdf.iloc[split:]
        if len(done):
            yield _sweep(done.reset_index(drop=True))
    if pending is not None and len(pending):
        yield _sweep(pending.reset_index(drop=True))


def arrival_stats(
    rows: DataFrame,
    keys: Sequence[str],
    t: str,
    seq: str,
    window_ms: str,
    value: str,
    carry: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Frame statistics when a row sees only earlier arrivals.

    The frame of ``p`` holds rows of its key with ``seq <= p.seq`` and event
    time in ``[t - W, t]``; late rows are judged against what had arrived, and
    rows arriving later never revise them. Rows are spread over
    ``(key, block of W)`` groups with one context copy into the next block, as
    in ``trailing_stats``; each group is then swept in arrival order with a
    segment tree over event times. The groups are hash-partitioned and
    sorted, and each partition streams through one ``mapInPandas`` task.
    Returns ``carry`` plus ``f_sum, f_cnt, f_min, f_max``.
    """
    base = rows.select(
        *keys,
        F.col(t).cast("bigint").alias("_t"),
        F.col(seq).alias("_seq"),
        F.col(window_ms).cast("bigint").alias("_w_ms"),
        F.col(value).cast("decimal(38,8)").alias("_v"),
        *[c for c in carry if c not in (seq,) and c not in keys],
    ).withColumn("_b", block_of("_t", "greatest(`_w_ms`, cast(1 as bigint))"))
    home = base.withColumn("_role", F.lit(_HOME))
    context = base.select(
        *keys, "_t", "_seq", "_w_ms", "_v", (F.col("_b") + 1).alias("_b"), F.lit(_CONTEXT).alias("_role")
    )
    both = home.unionByName(context, allowMissingColumns=True)
    both = both.withColumn("_g", F.to_json(F.struct(*[F.col(k) for k in keys], F.col("_b"))))
    spread = both.repartition(num_partitions, "_g") if num_partitions else both.repartition("_g")
    ordered = spread.sortWithinPartitions("_g", "_seq")
    out_fields = [f for f in ordered.schema.fields if f.name not in ("_g", "_t", "_role", "_w_ms", "_v", "_b")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema += ", f_sum decimal(38,8), f_cnt bigint, f_min decimal(38,8), f_max decimal(38,8)"
    res = ordered.mapInPandas(_arrival_batches, schema)
    return res.withColumnRenamed("_seq", seq)
