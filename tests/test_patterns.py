"""Patterns given as steps against direct definitions, on small random logs."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.patterns import EVERY, FIRST, Pattern, Step, find_patterns

DAY = 86_400


def kinds_ok(pattern, kinds):
    """Whether consecutive rows with these event types, from first to last, are a match."""
    inner = kinds[1:-1]
    if pattern == "break_in":
        fails = len(kinds) - 1 - (kinds[-2] == "logout") if len(kinds) > 1 else 0
        return kinds[-1] == "success" and 3 <= fails <= 10 and all(k == "fail" for k in kinds[:fails])
    if pattern == "every_retry":
        return len(kinds) > 1 and kinds[0] == kinds[-1] == "fail"
    return len(kinds) > 2 and kinds[0] == kinds[-1] == "success" and "success" not in inner and "logout" not in inner


def plain_matches(rows):
    """All (pattern, first, last, user) by trying every pair of rows of a user."""
    out = set()
    for user in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0]))
        for i in range(len(own)):
            for j in range(i, len(own)):
                for name, within in (("break_in", DAY), ("every_retry", 10), ("second_login", DAY)):
                    if own[j][3] - own[i][3] < within and kinds_ok(name, [r[2] for r in own[i : j + 1]]):
                        out.add((name, own[i][0], own[j][0], user))
    return out


@pytest.fixture(scope="module")
def log(spark):
    draw = random.Random(8)  # made up for the test
    times = sorted(draw.randrange(4 * DAY) // draw.choice([1, 900]) * draw.choice([1, 900]) for _ in range(300))
    times += [DAY - 3 + draw.randrange(9) for _ in range(60)] + [2 * DAY - 5 + draw.randrange(9) for _ in range(60)]
    kinds = ["fail"] * 6 + ["success"] * 2 + ["logout", "Success"]
    return [(i, draw.randrange(4), draw.choice(kinds), t) for i, t in enumerate(times)]


def found(spark, rows, patterns):
    table = spark.createDataFrame(rows, "line_no long, user_id long, event_type string, event_time long")
    matches = find_patterns(table, patterns, "user_id", "event_time", "line_no").collect()
    assert len(matches) == len(set(matches))
    return set(map(tuple, matches))


@pytest.mark.parametrize(
    "steps, matches",
    [
        ([("a", {}), ("b", {"least": 0}), ("c", {})], {("ac", 0, 1), ("abc", 0, 2)}),
        ([("a", {}), ("c", {"after": FIRST})], {("ac", 0, 1), ("abc", 0, 2), ("abbc", 0, 3), ("axcc", 0, 2)}),
        ([("a", {}), ("c", {"after": EVERY})], {("ac", 0, 1), ("abc", 0, 2), ("abbc", 0, 3), ("axcc", 0, 2), ("axcc", 0, 3)}),
        ([("a", {}), ("c", {"after": FIRST, "unless": "b"})], {("ac", 0, 1), ("axcc", 0, 2)}),
        ([("a", {}), ("c", {"after": FIRST, "apart": True})], {("abc", 0, 2), ("abbc", 0, 3), ("axcc", 0, 2)}),
        ([("a", {}), ("b", {"least": 2, "most": 3}), ("c", {})], {("abbc", 0, 3)}),
        ([("a", {}), ("b", {"least": 0, "most": 2})], {(w, 0, 0) for w in ("ac", "abc", "abbc", "axcc")} | {("abc", 0, 1), ("abbc", 0, 1), ("abbc", 0, 2)}),
    ],
)
def test_steps(spark, steps, matches):
    words = ["ac", "abc", "abbc", "axcc"]
    rows = [(10 * user + i, user, kind, i) for user, word in enumerate(words) for i, kind in enumerate(word)]
    kind = F.col("event_type")
    built = [Step(kind == k, **{n: kind == v if n == "unless" else v for n, v in more.items()}) for k, more in steps]
    assert {(words[user], a % 10, b % 10) for _, a, b, user in found(spark, rows, [Pattern("p", 100, built)])} == matches
