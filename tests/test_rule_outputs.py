"""Rule outputs (exports, rules in force, fan-out, reset alerts, JSON messages)
against the plain-Python rule model."""

import json
from collections import deque
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

import rule_model
from eventlens.plans import payments as P


@pytest.fixture(scope="module")
def model(spark, sf001):
    log = P.rule_log(spark, sf001).toPandas()
    return log, rule_model.versions(log), P.payments(spark, sf001).toPandas()


def _open(x):
    return x is None or (isinstance(x, float) and np.isnan(x))


def test_rules_export(spark, sf001, model):
    log, vs, _ = model
    exports = log[(log.rule_state == "CONTROL") & (log.control_type == "EXPORT_RULES_CURRENT")]
    want = set()
    for e in exports.itertuples():
        e_pos = (rule_model._ms(e.effective_at), e.seq)
        for v in vs.itertuples():
            before = (v.valid_from, v.seq) < e_pos
            closed_before = not _open(v.closed_seq) and (v.valid_to, v.closed_seq) < e_pos
            if before and not closed_before:
                want.add((e.seq, v.rule_id, v.seq, v.rule_state))
    got = {tuple(r) for r in P.rules_export(spark, sf001).collect()}
    assert got == want


def _in_force(vs, t):
    return vs[(vs.valid_from <= t) & (vs.valid_to.isna() | (t < vs.valid_to.fillna(0)))]


def test_rules_in_force_and_fanout(spark, sf001, model):
    _, vs, pays = model
    got = {r.arrival_seq: (r.n_active, r.n_paused) for r in P.rules_in_force(spark, sf001).collect()}
    fan = {}
    for r in P.rule_fanout(spark, sf001).collect():
        fan.setdefault(r.arrival_seq, set()).add((r.rule_id, r.rule_seq, r.key))
    sample = pays.iloc[:: max(1, len(pays) // 400)]
    for p in sample.itertuples():
        live = _in_force(vs, p.event_time)
        assert got[p.arrival_seq] == ((live.rule_state == "ACTIVE").sum(), (live.rule_state == "PAUSE").sum())
        want = set()
        for v in live.itertuples():
            names = list(v.grouping_key_names)
            parts = []
            for n in names:
                x = getattr(p, n)
                if isinstance(x, float) and not np.isnan(x) and n != "payment_amount" and n != "total_fare":
                    x = int(x)
                parts.append(f"{n}=" + ("null" if x is None or (isinstance(x, float) and np.isnan(x)) else str(x)))
            want.add((int(v.rule_id), int(v.seq), "{" + ";".join(parts) + "}"))
        assert fan.get(p.arrival_seq, set()) == want


def test_trailing_count_reset(spark, sf001, model):
    _, _, pays = model
    want = set()
    for _, g in pays.sort_values(["event_time", "arrival_seq"]).groupby("payee_id"):
        h = deque()
        for r in g.itertuples():
            while h and h[0] < r.event_time - 20 * 60_000:
                h.popleft()
            h.append(r.event_time)
            if len(h) >= 3:
                want.add((r.arrival_seq, r.payee_id, len(h)))
                h.clear()
    assert {tuple(r) for r in P.trailing_count_reset(spark, sf001).collect()} == want


def test_json_export_messages(spark, sf001):
    alerts = {(r.rule_id, r.arrival_seq): r for r in P.rule_alerts(spark, sf001).collect()}
    msgs = P.json_export(spark, sf001).collect()
    assert len(msgs) == len(alerts)
    for m in msgs:
        v = json.loads(m.value)
        a = alerts[(m.rule_id, m.arrival_seq)]
        assert v["ruleId"] == a.rule_id and v["key"] == a.key
        assert Decimal(str(v["triggeringValue"])) == a.value
        assert v["violatedRule"]["ruleId"] == a.rule_id
        assert v["triggeringEvent"]["transactionId"] == a.transaction_id
        assert v["violatedRule"]["limitOperatorType"] in ("EQUAL", "NOT_EQUAL", "GREATER_EQUAL", "LESS_EQUAL", "GREATER", "LESS")


def test_versions_replayed_over_odd_log(spark, odd):
    log = P.rule_log(spark, odd).toPandas()
    vs = rule_model.versions(log)
    got = P.rule_versions(spark, odd).toPandas()
    assert len(got) == len(vs)
    assert set(got.seq) == set(vs.seq)
    assert pd.Series(got.rule_state).isin(["ACTIVE", "PAUSE"]).all()
