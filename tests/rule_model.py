"""A plain-Python model of rule versions and rule alerts, for tests.

It replays the rule log message by message and judges each payment by
filtering the payments directly, with none of the partitioning tricks the
Spark jobs use, so the two can be compared on small tables.
"""

from __future__ import annotations

from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

OPS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
}
COUNTS = ("COUNT_FLINK", "COUNT_WITH_RESET_FLINK")


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def versions(log: pd.DataFrame) -> pd.DataFrame:
    """Replay the log in (effective_at, seq) order into versions with chains."""
    log = log.sort_values(["effective_at", "seq"])
    open_: dict[int, dict] = {}
    out: list[dict] = []
    for m in log.to_dict("records"):
        state = m["rule_state"]
        at = _ms(m["effective_at"])
        if state == "CONTROL":
            if m["control_type"] == "DELETE_RULES_ALL":
                for v in open_.values():
                    v["valid_to"], v["closed_seq"] = at, m["seq"]
                open_.clear()
            continue
        rid = m["rule_id"]
        if rid in open_:
            open_[rid]["valid_to"], open_[rid]["closed_seq"] = at, m["seq"]
            del open_[rid]
        if state in ("ACTIVE", "PAUSE"):
            v = dict(m)
            v["valid_from"], v["valid_to"], v["closed_seq"] = at, None, None
            v["grouping_key_names"] = list(m["grouping_key_names"])
            out.append(v)
            open_[rid] = v
    by_rule: dict[int, list[dict]] = {}
    for v in out:
        by_rule.setdefault(v["rule_id"], []).append(v)
    for vs in by_rule.values():
        chain = -1
        prev = None
        for v in vs:
            same = prev is not None and prev["closed_seq"] == v["seq"] and (
                prev["grouping_key_names"] == v["grouping_key_names"]
                and prev["aggregate_field_name"] == v["aggregate_field_name"]
                and prev["window_minutes"] == v["window_minutes"]
            )
            if not same:
                chain += 1
                start = v["valid_from"]
            v["chain_no"], v["chain_start"] = chain, start
            prev = v
    return pd.DataFrame(out)


def _measure(p: pd.DataFrame, field: str) -> list:
    if field in COUNTS:
        return [Decimal(1)] * len(p)
    return [None if (x is None or (isinstance(x, float) and np.isnan(x))) else Decimal(x) for x in p[field]]


def _key_text(row, names) -> str:
    parts = []
    for n in names:
        v = row[n]
        parts.append(f"{n}=" + ("null" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)))
    return "{" + ";".join(parts) + "}"


def _value(agg: str, vals: list) -> tuple:
    vals = [v for v in vals if v is not None]
    if not vals:
        return None, 0, None
    s = sum(vals)
    if agg == "SUM":
        return s, len(vals), s
    if agg == "MIN":
        return min(vals), len(vals), s
    if agg == "MAX":
        return max(vals), len(vals), s
    return (s / len(vals)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP), len(vals), s


def alerts(
    payments: pd.DataFrame,
    vs: pd.DataFrame,
    clears: list[int],
    bounded: bool,
    arrival: bool = False,
    seq: str = "arrival_seq",
) -> set[tuple]:
    """(rule_id, seq, value) for every firing."""
    p = payments.reset_index(drop=True)
    t = p["event_time"].to_numpy()
    s = p[seq].to_numpy()
    fired = set()
    for v in vs.to_dict("records"):
        names = list(v["grouping_key_names"])
        keys = [tuple(None if (x is None or (isinstance(x, float) and np.isnan(x))) else x for x in r) for r in p[names].itertuples(index=False, name=None)] if names else [()] * len(p)
        w = int(v["window_minutes"]) * 60_000
        lo_chain = v["chain_start"] if bounded else None
        hi = v["valid_to"] if bounded else None
        lo = v["valid_from"] if bounded else None
        meas = _measure(p, v["aggregate_field_name"])
        limit = Decimal(v["limit"])
        op = OPS[v["limit_operator_type"]]
        epoch = np.searchsorted(np.array(clears, dtype=np.int64), t, side="right") if (bounded and clears) else np.zeros(len(p), dtype=np.int64)
        in_chain = np.ones(len(p), dtype=bool)
        if bounded:
            in_chain = t >= lo_chain
            chain_rows = vs[(vs["rule_id"] == v["rule_id"]) & (vs["chain_no"] == v["chain_no"])]
            ends = chain_rows["valid_to"].tolist()
            chain_end = None if any(e is None or (isinstance(e, float) and np.isnan(e)) for e in ends) else max(ends)
            if chain_end is not None:
                in_chain &= t < chain_end
        judge_mask = np.ones(len(p), dtype=bool)
        if bounded:
            judge_mask = (t >= lo) & ((t < hi) if hi is not None and not (isinstance(hi, float) and np.isnan(hi)) else True)
        if v["rule_state"] != "ACTIVE":
            continue
        groups: dict = {}
        for i in range(len(p)):
            if in_chain[i]:
                groups.setdefault((keys[i], epoch[i]), []).append(i)
        if v["aggregate_field_name"] == "COUNT_WITH_RESET_FLINK":
            continue
        for idx in groups.values():
            idx = np.array(idx)
            for i in idx:
                if not judge_mask[i]:
                    continue
                if arrival:
                    m = (t[idx] >= t[i] - w) & (t[idx] <= t[i]) & (s[idx] <= s[i])
                else:
                    m = (t[idx] >= t[i] - w) & ((t[idx] < t[i]) | ((t[idx] == t[i]) & (s[idx] <= s[i])))
                val, cnt, tot = _value(v["aggregator_function_type"], [meas[j] for j in idx[m]])
                if cnt == 0:
                    continue
                ok = op(tot, limit * cnt) if v["aggregator_function_type"] == "AVG" else op(val, limit)
                if ok:
                    fired.add((int(v["rule_id"]), int(s[i]), Decimal(val).quantize(Decimal("1e-8"))))
    return fired


def reset_alerts(payments: pd.DataFrame, vs: pd.DataFrame, clears: list[int], bounded: bool) -> set[tuple]:
    """Firings of counting rules that erase history, by sequential replay."""
    p = payments.sort_values(["event_time", "arrival_seq"]).reset_index(drop=True)
    fired = set()
    for rid, chain in vs[vs["aggregate_field_name"] == "COUNT_WITH_RESET_FLINK"].groupby(["rule_id", "chain_no"]).groups.items():
        chain_vs = vs.loc[chain].sort_values("valid_from").to_dict("records")
        names = list(chain_vs[0]["grouping_key_names"])
        w = int(chain_vs[0]["window_minutes"]) * 60_000
        hist: dict = {}
        for row in p.to_dict("records"):
            t = row["event_time"]
            if bounded:
                cur = [v for v in chain_vs if v["valid_from"] <= t and (v["valid_to"] is None or (isinstance(v["valid_to"], float) and np.isnan(v["valid_to"])) or t < v["valid_to"])]
                if not cur:
                    continue
                v = cur[0]
                ep = int(np.searchsorted(np.array(clears, dtype=np.int64), t, side="right")) if clears else 0
            else:
                v = chain_vs[-1]
                ep = 0
            k = (tuple(None if (x is None or (isinstance(x, float) and np.isnan(x))) else x for x in (row[n] for n in names)), ep)
            h = hist.setdefault(k, deque())
            while h and h[0] < t - w:
                h.popleft()
            h.append(t)
            n = len(h)
            val = Decimal(n) if v["aggregator_function_type"] == "SUM" else Decimal(1)
            if v["rule_state"] == "ACTIVE" and OPS[v["limit_operator_type"]](val, Decimal(v["limit"])):
                fired.add((int(rid[0]), int(row["arrival_seq"]), val.quantize(Decimal("1e-8"))))
                h.clear()
    return fired


def reset_alerts_by_arrival(payments: pd.DataFrame, vs: pd.DataFrame) -> set[tuple]:
    """Current counting rules that erase history, judged in arrival order.

    A payment counts the payments of its key that arrived since the last
    firing with event time in ``[t - W, t]``.
    """
    import bisect

    p = payments.sort_values("arrival_seq").reset_index(drop=True)
    fired = set()
    for v in vs[vs["aggregate_field_name"] == "COUNT_WITH_RESET_FLINK"].to_dict("records"):
        names = list(v["grouping_key_names"])
        w = int(v["window_minutes"]) * 60_000
        hist: dict = {}
        for row in p.to_dict("records"):
            t = row["event_time"]
            k = tuple(None if (x is None or (isinstance(x, float) and np.isnan(x))) else x for x in (row[n] for n in names))
            h = hist.setdefault(k, [])
            bisect.insort(h, t)
            n = bisect.bisect_right(h, t) - bisect.bisect_left(h, t - w)
            val = Decimal(n) if v["aggregator_function_type"] == "SUM" else Decimal(1)
            if OPS[v["limit_operator_type"]](val, Decimal(v["limit"])):
                fired.add((int(v["rule_id"]), int(row["arrival_seq"]), val.quantize(Decimal("1e-8"))))
                h.clear()
    return fired
