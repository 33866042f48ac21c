"""Column expressions for rules that name payment fields as data.

A rule stores its grouping keys and its measure as column *names*. These
helpers turn such names, given either as Python lists or as array columns,
into key values, key text and measures, all as JVM-side expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment columns a rule may name as a grouping key.
PAYMENT_KEY_FIELDS = (
    "arrival_seq",
    "transaction_id",
    "event_time",
    "payee_id",
    "beneficiary_id",
    "payment_amount",
    "payment_type",
    "ingestion_ts",
    "total_fare",
)

# Pseudo-fields: one per event; the second also resets history on firing.
COUNT_FIELD = "COUNT_FLINK"
COUNT_WITH_RESET_FIELD = "COUNT_WITH_RESET_FLINK"
COUNT_FIELDS = (COUNT_FIELD, COUNT_WITH_RESET_FIELD)

# Measures are exact decimals wide enough for any integer payment column.
MEASURE_TYPE = "decimal(24,4)"


def value_text(col: Column) -> Column:
    """Plain text of a value: integers as digits, decimals with their scale."""
    return col.cast("string")


def key_text(names: Sequence[str]) -> Column:
    """``{a=1;b=2}`` from a fixed list of column names; nulls print as null."""
    if not names:
        return F.lit("{}")
    parts = [
        F.concat(F.lit(f"{n}="), F.coalesce(value_text(F.col(n)), F.lit("null")))
        for n in names
    ]
    return F.concat(F.lit("{"), F.concat_ws(";", *parts), F.lit("}"))


def _field_map(fields: Sequence[str], cast: str | None = None) -> Column:
    pairs = []
    for n in fields:
        v = F.col(n) if cast is None else F.col(n).cast(cast)
        pairs += [F.lit(n), v if cast else value_text(v)]
    return F.create_map(*pairs)


def key_values_for(names_col: Column, fields: Sequence[str] = PAYMENT_KEY_FIELDS) -> Column:
    """The key values, as text with nulls kept, for names held in an array column.

    Used as the partitioning key: unlike key text it is unambiguous when a
    value contains ``;`` or ``=``.
    """
    m = _field_map(fields)
    return F.transform(names_col, lambda n: F.element_at(m, n))


def key_text_for(names_col: Column, fields: Sequence[str] = PAYMENT_KEY_FIELDS) -> Column:
    """Key text ``{name=value;...}`` for names held in an array column."""
    m = _field_map(fields)
    pairs = F.transform(
        names_col,
        lambda n: F.concat(n, F.lit("="), F.coalesce(F.element_at(m, n), F.lit("null"))),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ";"), F.lit("}"))


def measure_for(field_col: Column, fields: Sequence[str] = PAYMENT_KEY_FIELDS) -> Column:
    """The decimal measure a rule names; counting pseudo-fields give 1 per event.

    A column that is not a number (such as the payment type) gives no measure.
    """
    branches = [(field_col.isin(*COUNT_FIELDS), F.lit(1).cast(MEASURE_TYPE))]
    branches += [(field_col == F.lit(n), F.col(n).try_cast(MEASURE_TYPE)) for n in fields]
    return reduce(lambda acc, b: acc.when(*b), branches[1:], F.when(*branches[0]))


def compare(value: Column, op: Column, limit: Column) -> Column:
    """``value op limit`` for an operator symbol held per row.

    Decimal comparison is numeric, so scale never matters (5 equals 5.0000).
    A null value or an unknown operator gives false.
    """
    res = (
        F.when(op == "=", value == limit)
        .when(op == "!=", value != limit)
        .when(op == ">", value > limit)
        .when(op == ">=", value >= limit)
        .when(op == "<", value < limit)
        .when(op == "<=", value <= limit)
    )
    return F.coalesce(res, F.lit(False))
