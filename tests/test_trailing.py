"""Trailing frames with sub-blocks against DuckDB, including null keys."""

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens.operators.trailing import trailing_stats, with_window

FRAME = (
    "q.k IS NOT DISTINCT FROM p.k AND q.t BETWEEN p.t - p.w AND p.t AND (q.t < p.t OR q.s <= p.s)"
)


@pytest.mark.parametrize("max_block_ms", [None, 60_000, 7 * 60_000])
def test_sub_blocked_frames(spark, sf001, max_block_ms):
    src = (
        spark.read.parquet(f"{sf001}/payments.parquet")
        .select(
            F.col("beneficiary_id").alias("k"),
            F.col("event_time").alias("t"),
            F.col("arrival_seq").alias("s"),
            F.col("payment_amount").cast("decimal(24,4)").alias("v"),
            F.when(F.col("payment_type") == "CSH", F.lit(30 * 60_000)).otherwise(F.lit(4 * 60 * 60_000)).cast("bigint").alias("w"),
        )
    )
    got = trailing_stats(src, ["k", "w"], "t", "s", "w", "v", max_block_ms=max_block_ms).toPandas()
    con = duckdb.connect()
    pdf = src.toPandas()
    pdf["v"] = pdf["v"].astype(float)
    con.register("p_src", pdf)
    want = con.execute(
        "SELECT s, (SELECT sum(q.v) FROM p_src q WHERE " + FRAME + " AND q.w = p.w) AS f_sum, "
        "(SELECT count(q.v) FROM p_src q WHERE " + FRAME + " AND q.w = p.w) AS f_cnt, "
        "(SELECT min(q.v) FROM p_src q WHERE " + FRAME + " AND q.w = p.w) AS f_min, "
        "(SELECT max(q.v) FROM p_src q WHERE " + FRAME + " AND q.w = p.w) AS f_max FROM p_src p"
    ).df()
    g = got.set_index("s").sort_index()
    w = want.set_index("s").sort_index()
    assert len(g) == len(w)
    for c in ("f_sum", "f_min", "f_max"):
        a = [None if x is None or x != x else round(float(x), 4) for x in g[c]]
        b = [None if x is None or x != x else round(float(x), 4) for x in w[c]]
        assert a == b, c
    assert [int(x) for x in g["f_cnt"]] == [int(x) for x in w["f_cnt"]]


def sent_rows(df):
    """How many rows all exchanges of ``df`` send."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        nodes, total = [df._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            sent = node.metrics().get("shuffleRecordsWritten")
            total += sent.get().value() if sent.isDefined() else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return total
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("minutes, most", [(4320, 5), (60, 1.5)])
def test_rare_keys_send_few_rows(spark, minutes, most):
    """However many blocks a window is cut into, and hardly any row twice for a short one."""
    rows = spark.range(2_000).selectExpr(
        "id % 200 AS k", "id", "id div 200 * 86400000 + id % 200 * 400000 AS t", "CAST(1 AS decimal(18,4)) AS v"
    )
    found = trailing_stats(with_window(rows, minutes), ["k"], "t", "id", "_w_ms", "v")
    assert found.agg(F.sum("f_cnt")).first()[0] == (2_000 if minutes == 60 else 200 * (1 + 2 + 3 + 7 * 4))
    assert sent_rows(found) <= most * 2_000
