"""Parsing delimited text lines into typed rows, setting bad lines aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SURROUNDING_SPACE = r"^\s+|\s+\z"


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, SURROUNDING_SPACE, "")


def split_fields(line: Column, sep: str, drop_trailing_empty: bool = False) -> Column:
    """Fields of ``line`` split at every ``sep`` (a literal character)."""
    quoted = "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    if drop_trailing_empty:
        line = F.regexp_replace(line, rf"(?:{quoted})+\z", "")
    return F.split(line, quoted, -1)


def typed_or_reject(
    rows: DataFrame,
    checks: list[tuple[Column, str]],
    columns: list[Column],
    reject_columns: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Rows passing every check become ``columns``; others keep
    ``reject_columns`` plus the first failing check's ``reason``."""
    reason = None
    for bad, why in checks:
        reason = F.when(bad, F.lit(why)) if reason is None else reason.when(bad, F.lit(why))
    staged = rows.withColumn("_reason", reason if reason is not None else F.lit(None).cast("string"))
    good = staged.where(F.col("_reason").isNull()).select(*columns)
    bad = staged.where(F.col("_reason").isNotNull()).select(*reject_columns, F.col("_reason").alias("reason"))
    return good, bad
