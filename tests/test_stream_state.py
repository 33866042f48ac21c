"""Streaming jobs over several batches and restarts: state, late rows and feeds that wait for each other."""

import datetime

import pytest
from pyspark.sql import functions as F

from eventlens.operators import rules as R
from eventlens.plans import ingest, text, trips


def add(rows, folder, table, files=1):
    """Add rows to a table folder as so many files, in order."""
    rows.coalesce(files).write.mode("append").parquet(f"{folder}/{table}.parquet")


def alerts(df):
    """Alerts by rule message, as one rule may count anew after firing for a while and not later."""
    return {(r.rule_seq, r.arrival_seq, r.value) for r in df.collect()}


def counting_anew(log):
    return {r[0] for r in log.where("aggregate_field_name = 'COUNT_WITH_RESET_FLINK'").select("seq").collect()}


@pytest.fixture(scope="module")
def payments(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/payments.parquet")
    first = rows.agg(F.min("arrival_seq")).first()[0]
    return rows.withColumn("arrival_seq", F.col("arrival_seq") - first).orderBy("arrival_seq").cache()


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/rule_feed.parquet").cache()


def test_lines_wait_for_the_configuration_of_their_time(spark, sf0001, tmp_path):
    data, base, noon = str(tmp_path / "data"), str(tmp_path / "run"), "2026-03-14 12:00:00"
    lines, polls = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("text_lines", "config_polls"))
    add(lines, data, "text_lines")
    add(polls.where(F.col("polled_at") <= F.lit(noon).cast("timestamp")), data, "config_polls")
    assert text.config_tagging_job(spark, data, base, noon).count() == lines.where(F.col("received_at") <= F.lit(noon).cast("timestamp")).count()
    add(polls.where(F.col("polled_at") > F.lit(noon).cast("timestamp")), data, "config_polls")
    found = text.config_tagging_job(spark, data, base)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, text.config_asof_enrich(spark, sf0001).collect()), key=repr)


def test_best_driver_of_every_hour(spark, sf0001):
    wanted = trips.best_driver_per_hour(trips.hourly_tips(spark, sf0001)).collect()
    assert sorted(trips.hourly_tips_job(spark, sf0001).collect()) == sorted(wanted)


def test_messages_from_the_latest_on(spark, sf0001, tmp_path):
    data, base = str(tmp_path / "data"), str(tmp_path / "run")
    messages = spark.read.parquet(f"{sf0001}/payment_messages.parquet")
    old = F.col("msg_id") % 2 == 0
    add(messages.where(old), data, "payment_messages")
    assert ingest.message_stream_source(spark, data, "latest", base).count() == 0
    add(messages.where(~old), data, "payment_messages")
    found = ingest.message_stream_source(spark, data, "latest", base)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, messages.where(~old).collect()))
