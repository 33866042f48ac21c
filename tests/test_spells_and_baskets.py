"""Spells and item pairs against plain Python, with small blocks and pieces."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from eventlens.operators.spells import spell_starts
from test_trailing import sent_rows


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    raw=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(-20, 60), st.integers(0, 9)), min_size=1, max_size=40),
    block=st.sampled_from([1, 4, 1000]),
)
def test_spells_cross_blocks_and_limits_differ_by_row(spark, raw, block):
    rows = [(key, at, seq, limit) for seq, (key, at, limit) in enumerate(raw)]
    want, last = {}, {}
    for key, at, seq, limit in sorted(rows, key=lambda r: (r[1], r[2])):
        before, started = last.get(key, (None, None))
        want[seq] = started if before is not None and at - before <= limit else at
        last[key] = (at, want[seq])
    df = spark.createDataFrame(rows, "key long, at long, seq long, most long")
    got = spell_starts(df, ["key"], ["at", "seq"], df["most"], block).collect()
    assert len(got) == len(rows) and {r.seq: r.started for r in got} == want


def test_rows_are_not_sent_again_after_the_edges_are_known(spark):
    rows = spark.range(10_000).selectExpr("id % 50 AS key", "id AS at", "20L AS most")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for edges too large to broadcast
    try:
        assert sent_rows(spell_starts(rows, ["key"], ["at"], rows["most"], 5_000)) <= 3.2 * 10_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
