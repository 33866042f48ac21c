"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.session import stored

__all__ = ["columns", "held_out", "stored", "unit_hash", "utf8"]


def columns(names: Iterable[str]) -> list[Column]:
    """Columns of these names, whatever characters the names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def utf8(values: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string array; null becomes empty."""
    return [v or b"" for v in values.cast(pa.large_binary()).to_pylist()]


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fixed quarter kept for measuring models.

    Rows without an id are not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def unit_hash(*parts: Column) -> Column:
    """A reproducible number in (0, 1) from the hash of ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")
    return (bits + 0.5) / F.lit(float(1 << 53))
