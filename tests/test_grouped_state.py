"""Stream states that hold many keys at a time. All rides and logins here are made up."""

from pyspark.sql import functions as F
from eventlens.streaming import trips

KEYS = 3_000


def add_rides(spark, folder, *rows):
    """Add (ride, whether it starts, minute) in one file."""
    found = spark.createDataFrame(list(rows), "ride_id long, is_start boolean, minute long")
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("minute") * 60)
    made_up = found.select("ride_id", "is_start", at.alias("start_time"), at.alias("end_time"), F.lit(5).cast("long").alias("driver_id"))
    made_up.coalesce(1).write.mode("append").parquet(f"{folder}/rides.parquet")


def states(spark, checkpoint):
    return spark.read.format("statestore").load(checkpoint).count()


def test_a_repeated_start_does_not_open_a_ride_again(spark, tmp_path):
    data, run = str(tmp_path / "data"), str(tmp_path / "run")
    add_rides(spark, data, (1, True, 600), (1, False, 630), (2, True, 600))
    assert trips.long_rides_job(spark, data, run).count() == 0
    add_rides(spark, data, (1, True, 600), (3, False, 1200))
    assert [r.ride_id for r in trips.long_rides_job(spark, data, run).collect()] == [2]


def test_open_rides_share_states(spark, tmp_path):
    data, run = str(tmp_path / "data"), str(tmp_path / "run")
    add_rides(spark, data, *((n, True, 600) for n in range(KEYS)))
    assert trips.long_rides_job(spark, data, run).count() == 0
    assert 0 < states(spark, f"{run}/checkpoint") <= trips.RIDE_GROUPS


def test_rides_without_a_fare_share_states(spark, tmp_path):
    data, run = str(tmp_path / "data"), str(tmp_path / "run")
    add_rides(spark, data, *((n, True, 600) for n in range(KEYS)))
    spark.createDataFrame([(7, "CSH", None, 2.5)], "ride_id long, payment_type string, tip float, total_fare float").write.parquet(f"{data}/fares.parquet")
    assert [(r.ride_id, r.tip, r.total_fare) for r in trips.ride_fare_join_job(spark, data, run).collect()] == [(7, None, 2.5)]
    assert 0 < states(spark, f"{run}/checkpoint") <= trips.RIDE_GROUPS
