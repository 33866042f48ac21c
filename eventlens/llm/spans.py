"""Places where patterns match in a text column, with Spark's own functions only.

Spark returns what a pattern matched but not where. Cutting the text at the
same matches gives the stretches between them, and the lengths of both add up
to positions in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string,before:string>>"
#: Characters before a match that are kept as its context.
CONTEXT = 40


def add_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add an array column of matches for each named pattern.

    Matches are leftmost and do not overlap. Each has ``start``, ``end``
    (exclusive), its ``text`` and the characters just ``before`` it, which can
    be part of an earlier match. Patterns are Java regular expressions and must
    not match the empty string.
    """
    df = df.withColumns({name: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for name, p in patterns.items()})
    return df.withColumns({name: _placed(F.col(text), F.col(name), p) for name, p in patterns.items()})


def _placed(text: Column, found: Column, pattern: str) -> Column:
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        before = F.right(F.concat(state["last"], piece["gap"]), F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("text"), before.alias("before"))
        last = F.right(F.concat(before, piece["match"]), F.lit(CONTEXT))
        return F.struct(end.alias("at"), last.alias("last"), F.array_append(state["spans"], span).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(none)


def labelled(kinds: dict[str, Column]) -> Column:
    """Spans of all kinds in one array, by start and then in the order of ``kinds``."""

    def keyed(order: int, kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    arrays = [keyed(order, kind, spans) for order, (kind, spans) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*arrays))


def written(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
