"""Property tests: trailing frames, arrival-order frames and count with reset
against direct Python definitions, on small random inputs with many ties,
shuffled arrival, null keys and null values."""

from collections import deque
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.trailing import arrival_stats, count_with_reset, trailing_stats

DDL = "k long, t long, s long, v decimal(24,4), w long"
MINUTE = 60_000

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 2)),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(-5, 9)),
    ),
    min_size=1,
    max_size=25,
)


def _frame(data, i, arrival):
    k, t, s, _v, w = data[i]
    out = []
    for k2, t2, s2, v2, _ in data:
        if k2 != k or not (t - w <= t2 <= t):
            continue
        if arrival and s2 > s:
            continue
        if not arrival and t2 == t and s2 > s:
            continue
        out.append(v2)
    return [x for x in out if x is not None]


def _build(spark, raw, order, minutes):
    data = []
    for seq, idx in enumerate(order):
        k, t, v = raw[idx]
        data.append((k, t * MINUTE, seq, None if v is None else Decimal(v), minutes * MINUTE))
    return data, spark.createDataFrame(data, DDL)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(raw=rows_strategy, data=st.data(), minutes=st.sampled_from([0, 1, 3, 10]), block=st.sampled_from([None, 1]))
def test_event_time_frames(spark, raw, data, minutes, block):
    order = data.draw(st.permutations(list(range(len(raw)))))
    rows, df = _build(spark, raw, order, minutes)
    got = {r.s: r for r in trailing_stats(df, ["k"], "t", "s", "w", "v", max_block_ms=None if block is None else block * MINUTE).collect()}
    for i, (_, _, s, _, _) in enumerate(rows):
        vals = _frame(rows, i, arrival=False)
        r = got[s]
        assert r.f_cnt == len(vals)
        assert (r.f_sum is None and not vals) or r.f_sum == sum(vals)
        assert r.f_min == (min(vals) if vals else None)
        assert r.f_max == (max(vals) if vals else None)


@SETTINGS
@given(raw=rows_strategy, data=st.data(), minutes=st.sampled_from([0, 2, 10]))
def test_arrival_frames(spark, raw, data, minutes):
    order = data.draw(st.permutations(list(range(len(raw)))))
    rows, df = _build(spark, raw, order, minutes)
    got = {r.s: r for r in arrival_stats(df, ["k"], "t", "s", "w", "v", carry=["s"]).collect()}
    for i, (_, _, s, _, _) in enumerate(rows):
        vals = _frame(rows, i, arrival=True)
        r = got[s]
        assert r.f_cnt == len(vals)
        assert (r.f_sum is None and not vals) or r.f_sum == sum(vals)
        assert r.f_min == (min(vals) if vals else None)


@SETTINGS
@given(raw=rows_strategy, data=st.data(), minutes=st.sampled_from([1, 5]), limit=st.integers(1, 4))
def test_count_with_reset(spark, raw, data, minutes, limit):
    order = data.draw(st.permutations(list(range(len(raw)))))
    rows, df = _build(spark, raw, order, minutes)
    df = df.select(
        "*", F.lit(">=").alias("op"), F.lit(limit).cast("decimal(18,4)").alias("lim"), F.lit("SUM").alias("agg"), F.lit(True).alias("j")
    )
    got = {r.s for r in count_with_reset(df, ["k"], "t", "s", "w", "op", "lim", "agg", "j", carry=["s"]).where("r_fired").collect()}
    want = set()
    by_key: dict = {}
    for k, t, s, _v, w in sorted(rows, key=lambda r: (r[1], r[2])):
        h = by_key.setdefault(k, deque())
        while h and h[0] < t - w:
            h.popleft()
        h.append(t)
        if len(h) >= limit:
            want.add(s)
            h.clear()
    assert got == want


@SETTINGS
@given(
    raw=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30)), min_size=1, max_size=30),
    width=st.sampled_from([1, 3, 100]),
)
def test_neighbours_across_buckets(spark, raw, width):
    from eventlens.operators.scans import neighbours

    rows = [(k, t, i) for i, (k, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    out = neighbours(df, "k", ["t", "id"], F.floor(F.col("t") / width), ["id"], following=2, preceding=1).collect()
    got = {r.id: (r._next1 and r._next1.id, r._next2 and r._next2.id, r._prev1 and r._prev1.id, r._first_of_key) for r in out}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            nxt = [x[2] for x in seq[i + 1:i + 3]] + [None, None]
            want[r[2]] = (nxt[0], nxt[1], seq[i - 1][2] if i else None, i == 0)
    assert got == want
