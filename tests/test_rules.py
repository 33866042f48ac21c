import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import rule_model
from eventlens.operators import rules as R
from eventlens.plans import payments as P
from eventlens.sources.rules import parse_rule_feed

PAYMENT_DDL = (
    "arrival_seq bigint, transaction_id bigint, event_time bigint, payee_id bigint, beneficiary_id bigint, "
    "payment_amount decimal(18,4), payment_type string, ingestion_ts bigint, total_fare decimal(18,4)"
)
FEED_DDL = "seq bigint, effective_at timestamp, line string"
T0 = 1356998400000  # 2013-01-01 00:00:00 UTC
MIN = 60_000


def _log(spark, data_dir):
    return P.rule_log(spark, data_dir)


def _model_inputs(spark, data_dir):
    log = _log(spark, data_dir).toPandas()
    pays = P.payments(spark, data_dir).toPandas()
    vs = rule_model.versions(log)
    clears = sorted(
        rule_model._ms(x)
        for x in log[(log.rule_state == "CONTROL") & (log.control_type == "CLEAR_STATE_ALL")]["effective_at"]
    )
    return pays, vs, clears


def _as_set(df):
    return {(int(r.rule_id), int(r.arrival_seq), Decimal(r.value).quantize(Decimal("1e-8"))) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_versions_match_replay(spark, which, request):
    d = request.getfixturevalue(which)
    log = _log(spark, d).toPandas()
    model = rule_model.versions(log)
    got = P.rule_versions(spark, d).toPandas()
    want = {(int(r.seq), int(r.valid_from), None if pd.isna(r.valid_to) else int(r.valid_to)) for r in model.itertuples()}
    have = {
        (int(r.seq), rule_model._ms(r.valid_from), None if pd.isna(r.valid_to) else rule_model._ms(r.valid_to))
        for r in got.itertuples()
    }
    assert have == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_current_rule_alerts_match_model(spark, which, request):
    d = request.getfixturevalue(which)
    pays, vs, _ = _model_inputs(spark, d)
    current = vs[vs["valid_to"].isna() & (vs["rule_state"] == "ACTIVE")]
    want = rule_model.alerts(pays, current, [], bounded=False) | rule_model.reset_alerts(pays, current, [], bounded=False)
    assert _as_set(P.rule_alerts(spark, d)) == want


def test_lifecycle_alerts_match_model(spark, sf0001):
    pays, vs, clears = _model_inputs(spark, sf0001)
    want = rule_model.alerts(pays, vs, clears, bounded=True) | rule_model.reset_alerts(pays, vs, clears, bounded=True)
    assert _as_set(P.rule_lifecycle_alerts(spark, sf0001)) == want


def test_arrival_order_lifecycle_matches_model(spark, sf0001):
    pays, vs, clears = _model_inputs(spark, sf0001)
    want = rule_model.alerts(pays, vs[vs.aggregate_field_name != "COUNT_WITH_RESET_FLINK"], clears, bounded=True, arrival=True)
    ev = R.lifecycle_evaluations(P.payments(spark, sf0001), _log(spark, sf0001), order="arrival")
    normal = [int(x) for x in vs[vs.aggregate_field_name != "COUNT_WITH_RESET_FLINK"].seq]
    assert _as_set(ev.where("fired").where(F.col("rule_seq").isin(*normal))) == want


# --- small hand-built cases -------------------------------------------------


def _pay(spark, rows):
    """rows: (seq, minute offset or ms, type, amount); ids equal seq."""
    data = [
        (s, s, T0 + int(t), 1001, 7, None if a is None else Decimal(str(a)), ty, T0 + int(t), Decimal("1"))
        for s, t, ty, a in rows
    ]
    return spark.createDataFrame(data, PAYMENT_DDL)


def _rules(spark, lines):
    feed = spark.createDataFrame(
        [(i + 1, pd.Timestamp(T0 - 86_400_000 + i * 1000, unit="ms").to_pydatetime(), ln) for i, ln in enumerate(lines)], FEED_DDL
    )
    log, rejects = parse_rule_feed(feed)
    assert rejects.count() == 0, rejects.collect()
    return log


def _fired(spark, payments, lines, order="event_time"):
    log = _rules(spark, lines)
    if order == "arrival":
        ev = R.lifecycle_evaluations(payments, log, order="arrival")
    else:
        ev = R.current_rule_evaluations(payments, log)
    return sorted((int(r.arrival_seq), Decimal(r.value)) for r in ev.where("fired").collect())


def _rule(agg="SUM", op="GREATER", limit=20, minutes=20, field="payment_amount"):
    return (
        '{"ruleId": 1, "ruleState": "ACTIVE", "groupingKeyNames": ["payment_type"], '
        f'"aggregateFieldName": "{field}", "aggregatorFunctionType": "{agg}", '
        f'"limitOperatorType": "{op}", "limit": {limit}, "windowMinutes": {minutes}}}'
    )


def test_simple_keys_are_independent(spark):
    p = _pay(spark, [(1, 0, "CSH", 22), (2, 1000, "CRD", 19), (3, 2000, "CRD", 2)])
    assert _fired(spark, p, [_rule()]) == [(1, Decimal(22)), (3, Decimal(21))]


def test_equal_times_only_the_second_fires(spark):
    p = _pay(spark, [(1, 0, "CSH", 19), (2, 0, "CSH", 2)])
    assert _fired(spark, p, [_rule()]) == [(2, Decimal(21))]


def test_disorder_by_event_time_and_by_arrival(spark):
    # Arrivals at 00:01, 00:02, 00:06, then 00:03 (the fourth arrival is late).
    p = _pay(spark, [(1, 1 * MIN, "CSH", 3), (2, 2 * MIN, "CSH", 3), (3, 6 * MIN, "CSH", 3), (4, 3 * MIN, "CSH", 5)])
    rule = _rule(limit=10, minutes=4)
    assert _fired(spark, p, [rule]) == [(3, Decimal(11)), (4, Decimal(11))]
    assert _fired(spark, p, [rule], order="arrival") == [(4, Decimal(11))]


def test_lower_bound_is_inclusive(spark):
    p = _pay(spark, [(1, 0, "CSH", 19), (2, 20 * MIN, "CSH", 2)])
    assert _fired(spark, p, [_rule()]) == [(2, Decimal(21))]


def test_count_and_count_with_reset(spark):
    p = _pay(spark, [(i, (i - 1) * MIN, "CSH", 1) for i in range(1, 6)])
    assert _fired(spark, p, [_rule(op="GREATER_EQUAL", limit=2, field="COUNT_FLINK")]) == [
        (2, Decimal(2)), (3, Decimal(3)), (4, Decimal(4)), (5, Decimal(5))
    ]
    assert _fired(spark, p, [_rule(op="GREATER_EQUAL", limit=2, field="COUNT_WITH_RESET_FLINK")]) == [
        (2, Decimal(2)), (4, Decimal(2))
    ]


def test_mean_and_negative_maximum(spark):
    p = _pay(spark, [(1, 0, "CSH", 1), (2, MIN, "CSH", 1), (3, 2 * MIN, "CSH", 2)])
    got = _fired(spark, p, [_rule(agg="AVG", op="GREATER", limit=1)])
    assert got == [(3, Decimal("1.33333333"))]
    p = _pay(spark, [(1, 0, "CSH", -5), (2, MIN, "CSH", -2)])
    assert _fired(spark, p, [_rule(agg="MAX", op="LESS", limit=0)]) == [(1, Decimal(-5)), (2, Decimal(-2))]


def test_pause_keeps_history_and_clear_forgets_it(spark):
    p = _pay(spark, [(1, 0, "CSH", 22), (2, 2 * MIN, "CSH", 1)])
    feed = spark.createDataFrame(
        [
            (1, pd.Timestamp(T0 - MIN, unit="ms").to_pydatetime(), _rule(op="GREATER").replace("ACTIVE", "PAUSE")),
            (2, pd.Timestamp(T0 + MIN, unit="ms").to_pydatetime(), _rule(op="GREATER")),
        ],
        FEED_DDL,
    )
    log, _ = parse_rule_feed(feed)
    ev = R.lifecycle_evaluations(p, log).where("fired").collect()
    assert [(r.arrival_seq, Decimal(r.value)) for r in ev] == [(2, Decimal(23))]

    p = _pay(spark, [(1, 0, "CSH", 19), (2, 2 * MIN, "CSH", 2)])
    feed = spark.createDataFrame(
        [
            (1, pd.Timestamp(T0 - MIN, unit="ms").to_pydatetime(), _rule(op="GREATER")),
            (2, pd.Timestamp(T0 + MIN, unit="ms").to_pydatetime(), '{"ruleState": "CONTROL", "controlType": "CLEAR_STATE_ALL"}'),
        ],
        FEED_DDL,
    )
    log, _ = parse_rule_feed(feed)
    assert R.lifecycle_evaluations(p, log).where("fired").count() == 0


def test_rule_messages_must_be_one_json_object(spark):
    """Lines made up for the test: one good message, the rest with broken syntax."""
    good = (
        '{"ruleId": 1, "ruleState": "ACTIVE", "groupingKeyNames": ["payee_id"], "aggregateFieldName": "payment_amount", '
        '"aggregatorFunctionType": "SUM", "limitOperatorType": "GREATER", "limit": "5", "windowMinutes": 10}'
    )
    lines = [good, good + " ", good.replace('"', "'"), good + " and more", good + good, good + "," + good, good[:-1]]
    feed = spark.createDataFrame(list(enumerate(lines)), "seq long, line string").selectExpr("seq", "timestamp '2026-03-01' AS effective_at", "line")
    rules, rejects = parse_rule_feed(feed)
    assert sorted(r["seq"] for r in rules.collect()) == [0, 1]
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == dict.fromkeys(range(2, 7), "bad json")


def test_rules_with_absent_fields_are_stored_and_never_fire(spark):
    whole = {
        "aggregateFieldName": "payment_amount", "aggregatorFunctionType": "SUM", "limitOperatorType": "GREATER",
        "limit": -1, "windowMinutes": 4,
    }
    rules = [whole] + [{k: v for k, v in whole.items() if k != left_out} for left_out in whole]
    lines = [json.dumps({"ruleId": i, "ruleState": "ACTIVE", "groupingKeyNames": ["payee_id"], **r}) for i, r in enumerate(rules)]
    log = _rules(spark, lines)
    assert R.rule_versions(log).count() == len(rules)
    payments = _pay(spark, [(1, 0, "CSH", 10), (2, 1, "CSH", 10)])
    for judged in (R.lifecycle_evaluations(payments, log), R.lifecycle_evaluations(payments, log, order="arrival")):
        found = {(r.rule_id, r.arrival_seq, r.fired) for r in judged.collect()}
        assert found == {(i, seq, i == 0) for i in range(len(rules)) for seq in (1, 2)}
