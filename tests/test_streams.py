"""Streaming jobs against their batch definitions."""

import json

import pandas as pd
from pyspark.sql import functions as F

import rule_model
from eventlens.plans import ingest as I
from eventlens.plans import outputs as OUT
from eventlens.plans import payments as P
from eventlens.plans import text as X
from eventlens.plans import trips as T
from eventlens.streaming import trips as ST


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_long_rides_job_equals_decided_overdue_rides(spark, sf0001):
    r = T.ride_event_time(T.rides(spark, sf0001))
    top = r.agg(F.max("event_time")).first()[0]
    decided = T.overdue_rides(spark, sf0001).where(
        F.col("start_time") + F.expr("INTERVAL 120 MINUTES") < F.lit(top) - F.expr("INTERVAL 2 HOURS")
    )
    assert _rows(ST.long_rides_job(spark, sf0001)) == _rows(decided)


def test_ride_fare_join_job_one_row_per_ride(spark, sf0001):
    got = ST.ride_fare_join_job(spark, sf0001)
    pairs = T.ride_fare_join(spark, sf0001)
    assert got.count() == pairs.select("ride_id").distinct().count() == got.select("ride_id").distinct().count()
    allowed = set(_rows(pairs))
    assert all(r in allowed for r in _rows(got))


def test_message_stream_source_delivers_each_message_once(spark, sf0001):
    assert _rows(I.message_stream_source(spark, sf0001)) == _rows(I.read_table(spark, sf0001, "payment_messages"))


def test_config_tagging_job_equals_as_of(spark, sf0001):
    assert _rows(X.config_tagging_job(spark, sf0001)) == _rows(X.config_asof_enrich(spark, sf0001))


def test_stream_word_count_final_counts(spark, sf0001):
    lines = X.text_lines(spark, sf0001).toPandas()
    want = {}
    import re

    for r in lines.itertuples():
        if r.line is None:
            continue
        toks = re.split(r"[ \t\n\r\f\x0b]", r.line)
        while toks and toks[-1] == "":
            toks.pop()
        if r.line != "" and not toks:
            continue
        sec = int(pd.Timestamp(r.received_at).value // 1_000_000_000)
        for end in (sec + 1, sec + 2, sec + 3):
            for tok in toks if r.line != "" else [""]:
                want[(end, tok)] = want.get((end, tok), 0) + 1
    got = {
        (int(pd.Timestamp(r.window_end).value // 1_000_000_000), r.word): r["count"]
        for r in X.stream_word_count(spark, sf0001).collect()
    }
    assert got == want


def test_alert_feed_publishes_once(spark, sf0001):
    feed = OUT.message_stream_sink(spark, sf0001)
    assert feed.count() == P.rule_alerts(spark, sf0001).count()
    assert feed.select("rule_id", "arrival_seq").distinct().count() == feed.count()


def test_route_counts_equal_queries(spark, sf0001):
    counts = dict(OUT.route_outputs(spark, sf0001).collect())
    assert counts["alerts"] == P.rule_alerts(spark, sf0001).count()
    assert counts["trace"] == P.rule_trace(spark, sf0001).count()
    assert counts["latency"] == P.latency_average(spark, sf0001).count()
    assert counts["rules"] == P.rules_export(spark, sf0001).count()


def test_ride_count_stream_final_counts(spark, sf0001):
    final = dict(T.ride_count_job(spark, sf0001).groupBy("driver_id").agg(F.max("rides")).collect())
    assert dict(ST.ride_count_stream(spark, sf0001).collect()) == final
