"""Restarts, late rows, odd strings and strict parsing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ranking import global_positions
from eventlens.plans import outputs, text
from eventlens.session import run_dir
from eventlens.sources.payments import decode_messages
from eventlens.streaming import trips


def test_rides_wait_for_fares_across_restarts(spark, sf0001, tmp_path):
    whole = trips.ride_fare_join_job(spark, sf0001, str(tmp_path / "whole"))
    rides, fares = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("rides", "fares"))
    data = tmp_path / "data"
    rides.write.parquet(str(data / "rides.parquet"))
    late = F.col("ride_id") % 2 == 0
    fares.filter(~late).coalesce(1).write.parquet(str(data / "fares.parquet"))
    trips.ride_fare_join_job(spark, str(data), str(tmp_path / "halves"))
    fares.filter(late).coalesce(1).write.mode("append").parquet(str(data / "fares.parquet"))
    halves = trips.ride_fare_join_job(spark, str(data), str(tmp_path / "halves"))
    ids = [sorted(r[0] for r in df.select("ride_id").collect()) for df in (whole, halves)]
    assert ids[0] == ids[1] and len(set(ids[0])) == len(ids[0])


def test_positions_do_not_depend_on_other_columns(spark):
    rows = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("x"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = global_positions(rows, [F.col("x")], num_partitions=8)
    assert found.filter("position != x + 1").count() == 0 and found.count() == 50_000


def test_interrupted_staging_is_written_again(spark, sf0001):
    root = run_dir(spark, "interrupted")
    spark.range(0).selectExpr("'' AS key", "'' AS value", "1 AS rule_id", "id AS arrival_seq").write.parquet(f"{root}/staged")
    shutil.os.remove(f"{root.removeprefix('file:')}/staged/_SUCCESS")
    outputs.publish_alerts(spark, sf0001, root)
    assert spark.read.schema(outputs.FEED_DDL).json(f"{root}/feed").count() > 0


def test_published_alerts_are_compressed(spark, sf0001):
    root = run_dir(spark, "compressed")
    outputs.publish_alerts(spark, sf0001, root)
    feed = spark.read.schema(outputs.FEED_DDL).json(f"{root}/feed")
    size = sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in feed.inputFiles())
    assert 0 < 3 * size < feed.selectExpr("sum(octet_length(value))").first()[0]


def test_late_lines_are_counted(spark, tmp_path):
    def add(line_id: int, second: int) -> None:
        row = spark.createDataFrame([(line_id, second, "late word")], "line_id long, s long, line string")
        row.select("line_id", F.timestamp_seconds(F.col("s")).alias("received_at"), "line").write.mode("append").parquet(
            str(tmp_path / "data/text_lines.parquet")
        )

    counts = []
    for line_id, second in ((1, 1000), (2, 10)):
        add(line_id, second)
        counts.append(text.stream_word_count(spark, str(tmp_path / "data"), str(tmp_path / "run")).agg(F.sum("count")).first()[0])
    assert counts == [6, 12]


GOOD = '{"transactionId":1,"eventTime":2,"payeeId":3,"paymentAmount":%s}'


@pytest.mark.parametrize(
    "message, amount",
    [
        (GOOD % "12.5", "12.5000"),
        (GOOD % "1.00004999999995", "1.0000"),
        (" " + GOOD % "null" + "\n", None),
        (GOOD % '"12.5"', "rejected"),
        (GOOD.replace('"', "'") % "1", "rejected"),
        (GOOD % "1" + "," + GOOD % "2", "rejected"),
        (GOOD % "1" + " trailing }", "rejected"),
        (GOOD % "1e30", "rejected"),
        ('{"transactionId":1.5,"eventTime":2,"payeeId":3}', "rejected"),
        ("[]", "rejected"),
        (None, "rejected"),
    ],
)
def test_strict_messages(spark, message, amount):
    good, rejects = decode_messages(spark.createDataFrame([(1, message)], "msg_id long, value string"))
    found = [None if r.payment_amount is None else str(r.payment_amount) for r in good.collect()]
    assert (found or ["rejected"]) == [amount] and rejects.count() == (amount == "rejected")
