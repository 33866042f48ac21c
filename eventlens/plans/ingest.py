"""Payment ingestion jobs: the JSON message feed and comma-separated lines,
in batch and as a stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_dir, use_utc
from eventlens.sources.payments import decode_lines, decode_messages
from eventlens.sources.tables import read_table
from eventlens.streaming.runner import is_dir, stream_to_parquet, table_stream

MESSAGE_DDL = "msg_id bigint, received_at timestamp, value string"


def payment_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded payment messages as typed transactions."""
    good, _ = decode_messages(read_table(use_utc(spark), data_dir, "payment_messages"))
    return good


def payment_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages that could not be decoded, with the reason."""
    _, bad = decode_messages(read_table(use_utc(spark), data_dir, "payment_messages"))
    return bad


def payment_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated transaction lines as typed transactions."""
    good, _ = decode_lines(read_table(use_utc(spark), data_dir, "payment_lines"))
    return good


def payment_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = decode_lines(read_table(use_utc(spark), data_dir, "payment_lines"))
    return bad


def message_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Subscribe to a message feed: a folder of message files, or any
    installed streaming source (for example ``kafka`` with its options)."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "csv", "orc"):
        reader = reader.schema(MESSAGE_DDL)
    return reader.load(path)


def message_stream_source(
    spark: SparkSession, data_dir: str, start: str = "earliest", base: str | None = None
) -> DataFrame:
    """Read the payment message feed as a stream, every message exactly once.

    From ``earliest`` all messages are delivered; from ``latest`` only those added
    after the first run on ``base``, which records the messages it finds as
    consumed. Offsets live in the checkpoint under ``base``, so a later run there
    resumes after the last delivered message.
    """
    spark = use_utc(spark)
    root = base or run_dir(spark, "message_stream_source")
    if start == "latest" and not is_dir(spark, f"{root}/checkpoint"):
        known = table_stream(spark, data_dir, "payment_messages", MESSAGE_DDL).where(F.lit(False))
        return stream_to_parquet(spark, known, "message_stream_source", base=root)
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    feed = table_stream(spark, data_dir, "payment_messages", MESSAGE_DDL)
    return stream_to_parquet(spark, feed, "message_stream_source", base=root)
