"""Text-line jobs: tokens, word counts (batch and sliding on a stream) and
tagging lines with the configuration in force when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import WHITE_SPACE_CLASS, tokens
from eventlens.operators.intervals import interval_join
from eventlens.operators.scans import neighbours
from eventlens.session import run_dir, use_utc
from eventlens.sources.tables import read_table
from eventlens.streaming.runner import stream_foreach_batch, stream_to_parquet, table_stream
from eventlens.streaming.waiting import wait_until_known

TEXT_DDL = "line_id bigint, received_at timestamp, line string"
CONFIG_DDL = "poll_id bigint, polled_at timestamp, rule string"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each line, with its 0-based position."""
    t = text_lines(spark, data_dir).select("line_id", F.posexplode(tokens(F.col("line"))).alias("pos", "token"))
    return t.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines, case and punctuation kept."""
    t = text_lines(spark, data_dir).select(F.explode(tokens(F.col("line"))).alias("word"))
    return t.groupBy("word").agg(F.count("*").alias("count"))


def stream_word_count(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Sliding 3-second word counts every second over the text stream, by time of receipt.

    Every micro-batch writes the counts of its own lines under its batch id,
    and reading adds them up. Lines count however late they arrive, and no
    count is held in state.
    """
    spark = use_utc(spark)
    src = table_stream(spark, data_dir, "text_lines", TEXT_DDL)
    words = src.select("received_at", F.explode(tokens(F.col("line"), WHITE_SPACE_CLASS)).alias("word"))

    def publish(batch: DataFrame, batch_id: int, root: str) -> None:
        counts = batch.groupBy(F.window("received_at", "3 seconds", "1 second").alias("w"), "word").agg(F.count("*").alias("count"))
        counts.select(F.col("w.end").alias("window_end"), "word", "count").write.mode("overwrite").parquet(
            f"{root}/counts/batch={batch_id}"
        )

    root = stream_foreach_batch(spark, words, "stream_word_count", publish, base=base)
    counts = spark.read.schema("window_end timestamp, word string, count bigint").parquet(f"{root}/counts")
    return counts.groupBy("window_end", "word").agg(F.sum("count").alias("count"))


def config_versions(polls: DataFrame) -> DataFrame:
    """Validity intervals of polled configurations (failed polls skipped).

    A poll is in force from its time until the next usable poll; of polls at
    the same time the larger id wins. The next poll is found per hour of
    polls, with the first poll of the next non-empty hour taken from a small
    per-hour table, so the poll log is never ordered in one task.
    """
    ok = polls.where(F.col("rule").isNotNull()).withColumn("_log", F.lit(0))
    hour = F.floor(F.unix_seconds("polled_at") / 3600)
    nxt = neighbours(ok, "_log", ["polled_at", "poll_id"], hour, ["polled_at"], following=1)
    return nxt.select(
        "poll_id",
        F.col("rule").alias("config"),
        F.unix_micros("polled_at").alias("_from"),
        F.unix_micros(F.col("_next1.polled_at")).alias("_to"),
    )


DAY_US = 86_400_000_000


def tag_with_config(lines: DataFrame, polls: DataFrame) -> DataFrame:
    """Each line with the configuration in force at its receipt time (null before the first)."""
    staged = lines.withColumn("_t", F.unix_micros("received_at"))
    joined = interval_join(staged, "_t", config_versions(polls), "_from", "_to", how="left", bucket_ms=DAY_US)
    return joined.select("line_id", "line", "config")


def config_asof_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_with_config(text_lines(spark, data_dir), read_table(spark, data_dir, "config_polls"))


def config_tagging_job(
    spark: SparkSession, data_dir: str, base: str | None = None, known_until: str | None = None
) -> DataFrame:
    """Tag each streamed text line with the configuration polled before it arrived.

    The polls are a stream too. Lines received after ``known_until`` (now by
    default) wait for polls that may still arrive; a later run on the same
    ``base`` continues with what has been added to either stream.
    """
    spark = use_utc(spark)
    root = base or run_dir(spark, "config_tagging_job")
    polls = stream_to_parquet(spark, table_stream(spark, data_dir, "config_polls", CONFIG_DDL), "polls", base=f"{root}/polls")
    lines = table_stream(spark, data_dir, "text_lines", TEXT_DDL)
    known = wait_until_known(spark, lines, "line_id", F.col("received_at"), f"{root}/waiting", known_until)
    return stream_to_parquet(spark, tag_with_config(known, polls), "config_tagging_job", base=root)


# --- reference SQL (DuckDB) ---------------------------------------------------

_TOKENS = (
    "(SELECT line_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM text_lines WHERE line IS NOT NULL)"
)
TOKENIZE_SQL = (
    "SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM " + _TOKENS
)
WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({TOKENIZE_SQL}) GROUP BY token"
CONFIG_ASOF_SQL = (
    "SELECT l.line_id, l.line, (SELECT arg_max(c.rule, (c.polled_at, c.poll_id)) FROM config_polls c "
    "WHERE c.rule IS NOT NULL AND c.polled_at <= l.received_at) AS config FROM text_lines l"
)

ORACLE_SQL = {
    "tokenize": TOKENIZE_SQL,
    "word_count_job": WORD_COUNT_SQL,
    "config_asof_enrich": CONFIG_ASOF_SQL,
    "config_tagging_job": CONFIG_ASOF_SQL,
}
