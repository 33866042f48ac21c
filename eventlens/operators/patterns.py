"""Patterns of rows per key, given as lists of steps.

A pattern is a name, a time limit and steps; a step has a condition, how often it
repeats and what may lie before it. Conditions are columns. The rows of a key are
dealt over time blocks, each with the rows that a match starting there can still
reach, so a busy key is many tasks. Within a block the rows are read once, in
order, together with the matches that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, FIRST, EVERY = "next", "first", "every"


@dataclass(frozen=True)
class Step:
    """One step of a pattern.

    ``least`` to ``most`` directly consecutive rows meet ``condition``; with
    ``least`` 0 the step may be left out. ``after`` says where it starts: in the
    ``next`` row after the step before it, in the ``first`` later row that meets
    the condition, or in ``every`` later row that does. No row before it may meet
    ``unless``, and with ``apart`` the very next row must not meet the condition.
    """

    condition: Column
    least: int = 1
    most: int = 1
    after: str = NEXT
    unless: Column | None = None
    apart: bool = False


@dataclass(frozen=True)
class Pattern:
    """Steps whose last row comes less than ``within`` time units after the first."""

    name: str
    within: int
    steps: Sequence[Step]


class _Matcher:
    """Open matches of one pattern, fed with the rows of a block in order."""

    def __init__(self, pattern: Pattern, first_flag: int):
        self.name, self.within = pattern.name, pattern.within
        self.steps = [(s.least, s.most, s.after, s.apart) for s in pattern.steps]
        #: Steps after which nothing more is needed.
        self.last = {i for i in range(len(self.steps)) if all(s[0] == 0 for s in self.steps[i + 1 :])}
        self.flag = first_flag
        self.open: set[tuple] = set()

    def following(self, step: int) -> Iterator[int]:
        """Steps that can come after ``step``, as those between may be left out."""
        for later in range(step + 1, len(self.steps)):
            yield later
            if self.steps[later][0] > 0:
                return

    def read(self, row: object, time: int, home: bool, flags: list[bool]) -> set[object]:
        """First rows of the matches that end in this row."""
        now = set()
        for start, began, step, count, targets, adjacent in self.open:
            if time - began >= self.within:
                continue
            if adjacent and count < self.steps[step][1] and flags[self.flag + 2 * step]:
                now.add((start, began, step, count + 1, None, True))
            if count < self.steps[step][0]:
                continue
            waiting = []
            for later in self.following(step) if targets is None else targets:
                _, _, after, apart = self.steps[later]
                meets, blocked = flags[self.flag + 2 * later], flags[self.flag + 2 * later + 1]
                if meets and (adjacent or after != NEXT) and not (apart and adjacent):
                    now.add((start, began, later, 1, None, True))
                ends = blocked or after == NEXT or (meets and (after == FIRST or (apart and adjacent)))
                if not ends:
                    waiting.append(later)
            if waiting:
                now.add((start, began, step, count, tuple(waiting), False))
        if home:
            for first in (0, *self.following(0)) if self.steps[0][0] == 0 else (0,):
                if flags[self.flag + 2 * first]:
                    now.add((row, time, first, 1, None, True))
        self.open = now
        return {start for start, _, step, count, _, adjacent in now if adjacent and step in self.last and count >= self.steps[step][0]}


def find_patterns(rows: DataFrame, patterns: Sequence[Pattern], key: str, time: str, row_id: str) -> DataFrame:
    """Each (``pattern``, first row, last row) joined by a match, with the key.

    The rows of a key are ordered by ``time`` and ``row_id``, both whole numbers.
    Matches may overlap and share rows. Returns ``pattern``, ``begin_id``,
    ``end_id`` and the key.
    """
    conditions: list[Column] = []
    first_flags = []
    for pattern in patterns:
        first_flags.append(len(conditions))
        for step in pattern.steps:
            conditions += [step.condition, F.lit(False) if step.unless is None else step.unless]
    flags = F.array(*(F.coalesce(c, F.lit(False)) for c in conditions))
    width = max(pattern.within for pattern in patterns)
    block = F.floor(F.col(time) / width)
    blocks = F.array(block, block - 1)  # a match that starts in the block before can reach this row
    dealt = rows.select(
        F.col(key).cast("long").alias("key"), F.col(time).cast("long").alias("time"), F.col(row_id).cast("long").alias("row"),
        flags.alias("flags"), F.posexplode(blocks).alias("copy", "block"),
    )
    plain = [Pattern(p.name, p.within, [Step(None, s.least, s.most, s.after, None, s.apart) for s in p.steps]) for p in patterns]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, matchers = None, []
        for batch in batches:
            found = []
            for key_, time_, row, flags_, copy, block_ in zip(*(column.to_pylist() for column in batch.columns)):
                if (key_, block_) != group:
                    group, matchers = (key_, block_), [_Matcher(p, at) for p, at in zip(plain, first_flags)]
                for matcher in matchers:
                    found += [(matcher.name, start, row, key_) for start in matcher.read(row, time_, copy == 0, flags_)]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([f[i] for f in found], type=kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["pattern", "begin_id", "end_id", key])

    ordered = dealt.repartition("key", "block").sortWithinPartitions("key", "block", "time", "row")
    return ordered.mapInArrow(match, f"pattern string, begin_id long, end_id long, `{key}` long")
