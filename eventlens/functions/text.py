"""Splitting text into tokens, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Single white-space characters: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def tokens(line: Column, separator_class: str = SPACE) -> Column:
    """Tokens split at every single separator character.

    Adjacent separators give empty tokens; trailing empty tokens are dropped,
    leading and inner ones kept. The empty line gives one empty token, a line
    of separators gives none, and a null line gives none.
    """
    sep = separator_class if separator_class != SPACE else " "
    trailing = rf"(?:{sep})+\z"
    stripped = F.regexp_replace(line, trailing, "")
    parts = F.split(stripped, sep, -1)
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(parts)
    )
