"""Trailing frames from one sort, against a plain definition."""

import random

import pytest
from eventlens.plans import payments as P

HOUR = 3_600_000


def test_rules_are_judged_after_one_sort(spark, sf0001):
    plan = P.rule_lifecycle_alerts(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    judged = plan[: plan.index("Generate")]
    assert "Window" not in judged and judged.count("Sort ") <= 2, plan
