"""Sequence jobs against plain-Python scans of each user's or source's rows."""

import pytest
from eventlens.plans import signals as S


def _by_key(pdf, key, order):
    for k, g in pdf.sort_values([key, *order]).groupby(key, sort=False):
        yield k, g.to_dict("records")


def _begin(r, age):
    return r["event_type"] == "fail" and r["event_time"] > 1558430826 and age.get(r["line_no"]) is not None and age[r["line_no"]] >= 12


@pytest.fixture(scope="module", params=["sf001", "odd"])
def sigs(request, spark):
    d = request.getfixturevalue(request.param)
    return d, S.signals(spark, d).toPandas()


def test_runs(spark, sigs):
    d, pdf = sigs
    want = set()
    for src, rows in _by_key(pdf, "source_id", ["event_time", "signal_id"]):
        i = 0
        while i < len(rows):
            if i + 1 < len(rows) and rows[i + 1]["name"] == "a":
                j = i + 1
                while j + 1 < len(rows) and rows[j + 1]["name"] == "a":
                    j += 1
                want.add((src, rows[i]["signal_id"], rows[i]["name"], rows[j]["signal_id"], j - i))
                i = j + 1
            else:
                i += 1
    got = {(r.source_id, r.start_signal_id, r.start_name, r.last_signal_id, r.n_a) for r in S.sequence_runs(spark, d).collect()}
    assert got == want


def test_pattern_switch(spark, sigs):
    d, pdf = sigs
    want = set()
    for src, rows in _by_key(pdf, "source_id", ["event_time", "signal_id"]):
        version = 0
        versions = []
        for r in rows:
            versions.append(version)
            if r["name"] == "change":
                version += 1
        for i, r in enumerate(rows):
            v = versions[i]
            pat = ["a", "b"] if v % 2 == 0 else ["e", "f", "g"]
            seg = rows[i:i + len(pat)]
            if len(seg) == len(pat) and [x["name"] for x in seg] == pat and all(versions[i + k] == v for k in range(len(pat))):
                want.add((src, v, "".join(pat), r["signal_id"], seg[-1]["signal_id"]))
    got = {(r.source_id, r.version, r.pattern, r.first_signal_id, r.last_signal_id) for r in S.pattern_switch_job(spark, d).collect()}
    assert got == want
