"""Incidents, calibration values and key loads against the plain-Python rule model."""

from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import rule_model
from eventlens.operators.ranking import exact_quantiles
from eventlens.plans import payments as P
from test_trailing import sent_rows

ALERT_DDL = "rule_id int, key string, event_time long, arrival_seq long, window_minutes int, value decimal(38,8)"


@pytest.fixture(scope="module")
def model(spark, sf0001):
    rules = P._all_stored_rules(spark, sf0001).toPandas()
    rules["valid_to"] = None
    rules["grouping_key_names"] = [list(n) for n in rules.grouping_key_names]
    return rules.assign(rule_state="ACTIVE"), P.payments(spark, sf0001).toPandas()


def test_incidents_cross_days_and_follow_each_alerts_window(spark):
    hour = 3_600_000
    rows = [  # rule, key, time, arrival, window in minutes: made up for this test
        *[(1, "{}", i * 5 * hour, i, 300, Decimal(i % 7)) for i in range(12)],
        (1, "{}", 61 * hour, 90, 300, Decimal(-1)),
        (2, "{}", 0, 1, 60, Decimal(3)), (2, "{}", 2 * hour, 2, 60, Decimal(4)), (2, "{}", 4 * hour, 3, 120, Decimal(5)),
        (2, "{a=1}", 0, 5, 0, Decimal(9)), (2, "{a=1}", 0, 4, 0, Decimal(8)), (2, "{a=1}", 1, 6, 0, Decimal(7)),
    ]
    got = {tuple(r)[:6] + (int(r.max_value),) for r in P.incidents(spark.createDataFrame(rows, ALERT_DDL)).collect()}
    assert got == {
        (1, 0, "{}", 0, 55 * hour, 12, 6), (1, 90, "{}", 61 * hour, 61 * hour, 1, -1),
        (2, 1, "{}", 0, 0, 1, 3), (2, 2, "{}", 2 * hour, 4 * hour, 2, 5),
        (2, 4, "{a=1}", 0, 0, 2, 9), (2, 6, "{a=1}", 1, 1, 1, 7),
    }


def test_every_alert_is_in_one_incident(spark, sf0001):
    versions = {r.seq: r.window_minutes for r in P.R.rule_versions(P.rule_log(spark, sf0001)).collect()}
    times = {r.arrival_seq: r.event_time for r in P.payments(spark, sf0001).collect()}
    groups = defaultdict(list)
    for r in P.rule_lifecycle_alerts(spark, sf0001).collect():
        groups[r.rule_id, r.key].append((times[r.arrival_seq], r.arrival_seq, versions[r.rule_seq] * 60_000, r.value))
    want = set()
    for (rule, key), alerts in groups.items():
        spells = []
        for alert in sorted(alerts):
            if spells and alert[0] - spells[-1][-1][0] <= alert[2]:
                spells[-1].append(alert)
            else:
                spells.append([alert])
        want |= {(rule, s[0][1], key, s[0][0], s[-1][0], len(s), max(a[3] for a in s)) for s in spells}
    assert want and {tuple(r) for r in P.alert_incidents(spark, sf0001).collect()} == want


def test_calibration_values_are_observed_and_exact(spark, sf0001, model):
    rules, payments = model
    usable = rules.dropna(subset=["aggregate_field_name", "aggregator_function_type", "window_minutes"])
    open_limit = usable.assign(limit=Decimal(-(10**14)), limit_operator_type=">")
    open_limit["aggregate_field_name"] = open_limit.aggregate_field_name.replace("COUNT_WITH_RESET_FLINK", "COUNT_FLINK")
    values = defaultdict(list)
    for rule, _, value in rule_model.alerts(payments, open_limit, [], bounded=False):
        values[rule].append(value)
    want = {
        (rule, p, sorted(v)[-(-len(v) * p // 1000) - 1], len(v)) for rule, v in values.items() for p in P.CALIBRATION_PERMILLES
    }
    assert want and {tuple(r) for r in P.rule_calibration(spark, sf0001).collect()} == want


def test_quantiles_with_ties_nulls_and_small_groups(spark):
    rows = [(1, 5), (1, 5), (1, None), (1, 9), (2, 7), (None, 1)]
    got = exact_quantiles(spark.createDataFrame(rows, "g int, v int"), "g", "v", [1, 667, 1000]).collect()
    assert {tuple(r) for r in got} == {(1, 1, 5, 3), (1, 667, 9, 3), (1, 1000, 9, 3), (2, 1, 7, 1), (2, 667, 7, 1), (2, 1000, 7, 1)}


def test_key_loads(spark, sf0001, model):
    rules, payments = model
    whole = rules.dropna(subset=["aggregate_field_name", "aggregator_function_type", "window_minutes", "limit", "limit_operator_type"])
    fired = rule_model.alerts(payments, whole, [], bounded=False) | rule_model.reset_alerts(payments, whole, [], bounded=False)
    fired = {(rule, seq) for rule, seq, _ in fired}
    loads, alerts = Counter(), Counter()
    for rule in rules.itertuples():
        for p in payments.to_dict("records"):
            names = {n: None if pd.isna(p[n]) else int(p[n]) if isinstance(p[n], float) else p[n] for n in rule.grouping_key_names}
            at = (int(rule.rule_id), pd.Timestamp(p["event_time"], unit="ms").date(), rule_model._key_text(names, names))
            loads[at] += 1
            alerts[at] += (int(rule.rule_id), p["arrival_seq"]) in fired
    days = defaultdict(list)
    for at, n in loads.items():
        days[at[:2]].append((-n, -alerts[at], at[2]))
    want = {(*day, key, -n, -a, i) for day, keys in days.items() for i, (n, a, key) in enumerate(sorted(keys), 1)}
    got = P.key_hotspots(spark, sf0001).collect()
    assert {(r.rule_id, r.day, r.key, r.evaluations, r.alerts, r.position) for r in got} == want
    assert all(abs(r.share - r.evaluations / -sum(n for n, _, _ in days[r.rule_id, r.day])) < 1e-12 for r in got)


def test_quantiles_send_equal_values_once(spark):
    values = spark.range(0, 50_000, 1, 2).select(F.lit(1).alias("g"), (F.col("id") % 10).alias("v"))
    found = exact_quantiles(values, "g", "v", [1, 500, 501, 1000])
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 50_000), (1, 500, 4, 50_000), (1, 501, 5, 50_000), (1, 1000, 9, 50_000)]
    assert sent_rows(found) <= 100
