"""Interval joins: the broadcast and the salted shuffle forms agree."""

from pyspark.sql import functions as F

from eventlens.operators import rules as R
from eventlens.operators.intervals import interval_join
from eventlens.plans import payments as P


def test_salted_shuffle_equals_broadcast(spark, sf001):
    pays = P.payments(spark, sf001).select("arrival_seq", "event_time")
    side = R._rule_side(R.rule_versions(P.rule_log(spark, sf001)), True)
    cols = ["arrival_seq", "rule_seq"]
    small = interval_join(pays, "event_time", side, "_from_ms", "_to_ms").select(*cols)
    salted = interval_join(pays, "event_time", side, "_from_ms", "_to_ms", max_broadcast=0, salts=8).select(*cols)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, salted.collect()))
    left = interval_join(pays, "event_time", side, "_from_ms", "_to_ms", how="left", max_broadcast=0, salts=8)
    assert left.select("arrival_seq").distinct().count() == pays.count()
    assert left.where(F.col("rule_seq").isNull()).count() + small.select("arrival_seq").distinct().count() == pays.count()
