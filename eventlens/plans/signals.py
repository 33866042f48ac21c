"""Marker-event patterns per source: runs of one name after any row, and a
pattern that a change marker swaps for another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.scans import neighbours, running_sum
from eventlens.session import use_utc
from eventlens.sources.tables import read_table

RUN_NAME = "a"
MARKER = "change"
# The pattern in force in even and in odd versions (after 0, 2, ... markers).
EVEN_PATTERN = ("a", "b")
ODD_PATTERN = ("e", "f", "g")


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "signals")


BUCKET_MS = 3_600_000


def runs_after_any(
    rows: DataFrame,
    key: str,
    order: list[str],
    run_name: str = RUN_NAME,
    id_col: str = "signal_id",
    bucket: F.Column | None = None,
) -> DataFrame:
    """Row pattern "any row, then one or more rows named ``run_name``", greedy
    and non-overlapping, per ``key`` in ``order``.

    Each maximal run forms one match with the row just before it as the
    start; a run at the very start of a key gives its own first row to the
    start and needs at least two rows. Rows are numbered per ``(key,
    bucket)`` and runs are numbered by a running count across buckets, so a
    key with many rows is spread over its buckets; a run spanning buckets is
    put together by an ordinary aggregate.
    """
    bucket = F.lit(0) if bucket is None else bucket
    pos = F.struct(*[F.col(c) for c in order])
    staged = rows.withColumn("_ord", pos)
    nb = neighbours(staged, key, order, bucket, [id_col, "name"], preceding=1)
    is_run = F.col("name") == run_name
    starts_run = is_run & (F.col("_prev1").isNull() | (F.col("_prev1.name") != run_name))
    nb = nb.withColumn("_is_run", is_run).withColumn("_starts", starts_run.cast("int"))
    numbered = running_sum(nb, [key], [F.col(c) for c in order], bucket, F.col("_starts"), "_run")
    runs = numbered.where("_is_run").groupBy(key, "_run").agg(
        F.min_by(F.struct("_first_of_key", F.col(id_col).alias("id"), "name", "_prev1"), F.col("_ord")).alias("_first"),
        F.max_by(F.col(id_col), F.col("_ord")).alias("_last_id"),
        F.count("*").alias("_len"),
    )
    at_start = F.col("_first._first_of_key")
    return runs.where(~at_start | (F.col("_len") >= 2)).select(
        key,
        F.when(at_start, F.col("_first.id")).otherwise(F.col(f"_first._prev1.{id_col}")).alias("start_id"),
        F.when(at_start, F.col("_first.name")).otherwise(F.col("_first._prev1.name")).alias("start_name"),
        F.col("_last_id").alias("last_id"),
        F.when(at_start, F.col("_len") - 1).otherwise(F.col("_len")).cast("bigint").alias("n_a"),
    )


def sequence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ``a`` signals after any signal, per source."""
    s = signals(spark, data_dir).select("signal_id", "source_id", "name", "event_time")
    bucket = F.floor(F.col("event_time") / BUCKET_MS)
    out = runs_after_any(s, "source_id", ["event_time", "signal_id"], bucket=bucket)
    return out.select(
        "source_id", F.col("start_id").alias("start_signal_id"), "start_name", F.col("last_id").alias("last_signal_id"), "n_a"
    )


def pattern_switch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pattern per source until a change marker swaps it, alternating.

    A row's version is the number of markers before it (a running count by
    hour bucket plus the counts of earlier hours); even versions look for
    ``a, b`` and odd ones for ``e, f, g`` among directly consecutive rows,
    whose successors across hour edges come from a small per-hour table.
    """
    s = signals(spark, data_dir).select("signal_id", "source_id", "name", "event_time")
    order = ["event_time", "signal_id"]
    bucket = F.floor(F.col("event_time") / BUCKET_MS)
    is_marker = (F.col("name") == MARKER).cast("int")
    s = running_sum(s, ["source_id"], [F.col(c) for c in order], bucket, is_marker, "version", inclusive=False)
    s = s.withColumn("version", F.col("version").cast("bigint"))
    longest = max(len(EVEN_PATTERN), len(ODD_PATTERN))
    nxt = neighbours(s, "source_id", order, bucket, ["name", "version", "signal_id"], following=longest - 1)

    def matches(pattern: tuple[str, ...], parity: int) -> F.Column:
        ok = (F.col("name") == pattern[0]) & (F.col("version") % 2 == parity)
        for i, p in enumerate(pattern[1:], start=1):
            ok = ok & F.coalesce((F.col(f"_next{i}.name") == p) & (F.col(f"_next{i}.version") == F.col("version")), F.lit(False))
        last = F.col(f"_next{len(pattern) - 1}.signal_id")
        return F.when(ok, F.struct(F.lit("".join(pattern)).alias("pattern"), last.alias("last")))

    found = nxt.select(
        "source_id",
        "version",
        "signal_id",
        F.coalesce(matches(EVEN_PATTERN, 0), matches(ODD_PATTERN, 1)).alias("_m"),
    ).where(F.col("_m").isNotNull())
    return found.select(
        "source_id", "version", F.col("_m.pattern").alias("pattern"),
        F.col("signal_id").alias("first_signal_id"), F.col("_m.last").alias("last_signal_id"),
    )
