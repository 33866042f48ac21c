"""Publishing rule results: one evaluation pass split into several outputs,
and alerts published to a message feed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import rules as R
from eventlens.plans import payments as P
from eventlens.session import run_dir, use_utc
from eventlens.streaming.runner import is_file, run_available

ROUTES = ("alerts", "trace", "latency", "rules")


def write_routes(spark: SparkSession, data_dir: str, root: str, batch_id: int = 0) -> dict[str, str]:
    """Evaluate all rules once and write the four outputs of batch ``batch_id``.

    The evaluation is written first and every route is derived from that
    written table, so the rules are evaluated once. Each route is written
    under its batch id with overwrite, so re-running a batch replaces its
    rows instead of adding them again.
    """
    spark = use_utc(spark)
    pays = P.payments(spark, data_dir)
    log = R.small_table(P.rule_log(spark, data_dir))
    staged_path = f"{root}/evaluations/batch={batch_id}"
    R.current_rule_evaluations(pays, log).write.mode("overwrite").parquet(staged_path)
    ev = spark.read.parquet(staged_path)
    paths = {r: f"{root}/{r}/batch={batch_id}" for r in ROUTES}
    ev.where("fired").select(
        F.col("rule_id").cast("int").alias("rule_id"), "arrival_seq", "transaction_id", "key", "value"
    ).write.mode("overwrite").parquet(paths["alerts"])
    P.trace_lines(ev).write.mode("overwrite").parquet(paths["trace"])
    P.latency_average(spark, data_dir).write.mode("overwrite").parquet(paths["latency"])
    P.rules_export(spark, data_dir).write.mode("overwrite").parquet(paths["rules"])
    return paths


def route_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to each route by one evaluation pass."""
    paths = write_routes(spark, data_dir, run_dir(spark, "route_outputs"))
    counts = [(r, spark.read.parquet(p).count()) for r, p in paths.items()]
    return spark.createDataFrame(counts, "route string, rows bigint")


FEED_DDL = "key string, value string, rule_id int, arrival_seq bigint"


def publish_alerts(spark: SparkSession, data_dir: str, root: str, fmt: str = "json", options: dict | None = None) -> None:
    """Publish each flagship alert as a string message (key: rule id and key text).

    The alert messages are staged as files and a streaming query copies them
    to the feed with a checkpoint, so a restart resumes after the last
    published file and never publishes an alert twice. ``fmt`` is a file
    format or any installed streaming sink such as ``kafka``. Files are
    compressed with gzip unless ``options`` name another ``compression``, as
    messages repeat their rule and field names.
    """
    staged = f"{root}/staged"
    if not is_file(spark, f"{staged}/_SUCCESS"):  # an interrupted write leaves a folder without this mark
        msgs = P.json_export(spark, data_dir).select(
            F.concat_ws("|", F.col("rule_id").cast("string"), F.get_json_object("value", "$.key")).alias("key"),
            "value",
            "rule_id",
            "arrival_seq",
        )
        msgs.write.mode("overwrite").parquet(staged)
    stream = spark.readStream.schema(FEED_DDL).parquet(staged)
    writer = stream.writeStream.format(fmt)
    if fmt != "kafka":
        writer = writer.option("path", f"{root}/feed").option("compression", "gzip")
    writer = writer.options(**(options or {}))
    run_available(writer, f"{root}/checkpoint")


def message_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alerts, publish again from the same checkpoint, and read the feed back."""
    root = run_dir(spark, "message_stream_sink")
    publish_alerts(spark, data_dir, root)
    publish_alerts(spark, data_dir, root)
    feed = spark.read.schema(FEED_DDL).json(f"{root}/feed")
    return feed.select("rule_id", "arrival_seq", "value")
