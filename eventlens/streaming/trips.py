"""Streaming trip jobs: overdue-ride alerts, ride/fare enrichment and the
best-tipped driver per hour, each resumable from its checkpoint."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.session import run_dir, use_utc
from eventlens.streaming.following import close_stream
from eventlens.streaming.runner import batch_outputs, run_available, stream_foreach_batch, stream_to_parquet, table_stream

RIDE_DDL = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
    "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, taxi_id bigint, driver_id bigint"
)
FARE_DDL = (
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, payment_type string, "
    "tip float, tolls float, total_fare float"
)
OVERDUE_MS = 120 * 60_000
#: Rides are dealt over so many states.
RIDE_GROUPS = 1024


def _group() -> Column:
    return F.pmod(F.xxhash64("ride_id"), F.lit(RIDE_GROUPS))


def _table_stream(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    return table_stream(spark, data_dir, name, ddl)


def _overdue_state(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Remember each ride's START, and END rows that came before it; alert when
    the watermark passes start + 2 h without an END in [start, start + 2 h]."""
    starts, ends = pickle.loads(state.get[0]) if state.exists else (None, None)
    if not state.hasTimedOut:
        rows = pd.concat(list(batches), ignore_index=True)
        new = rows.loc[rows["is_start"], ["ride_id", "start_ms", "driver_id"]].assign(on_time=False)
        starts = pd.concat([starts, new], ignore_index=True).drop_duplicates("ride_id")
        ends = pd.concat([ends, rows.loc[~rows["is_start"], ["ride_id", "end_ms"]]], ignore_index=True)
        both = ends.merge(starts, on="ride_id")
        in_time = both["end_ms"].between(both["start_ms"], both["start_ms"] + OVERDUE_MS)
        starts["on_time"] |= starts["ride_id"].isin(both.loc[in_time, "ride_id"])
        ends = ends[~ends["ride_id"].isin(starts["ride_id"])]
    reached = state.getCurrentWatermarkMs()
    decided = starts["start_ms"] + OVERDUE_MS < reached
    overdue = starts[decided & ~starts["on_time"]]
    # A ride on time stays until then too, so that a repeated START does not open it again.
    starts, ends = starts[~decided], ends[ends["end_ms"] >= reached]
    if len(starts) or len(ends):
        state.update((pickle.dumps((starts, ends)),))
        deadlines = [*(starts["start_ms"] + OVERDUE_MS).nsmallest(1), *ends["end_ms"].nsmallest(1)]
        state.setTimeoutTimestamp(max(int(min(deadlines)), reached + 1))
    elif state.exists:
        state.remove()
    if len(overdue):
        start_time = pd.to_datetime(overdue["start_ms"], unit="ms", utc=True)
        yield overdue[["ride_id", "driver_id"]].assign(start_time=start_time)


def long_rides_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Alert on the ride stream for each START not ended within two hours.

    Event time is the start time of START rows and the end time of END rows,
    with two hours of allowed disorder. The state of each ride is kept until
    start + 2 h, together with those of other rides, as a call for every single
    ride would take most of the time; alerts are emitted on an event-time timeout.
    """
    spark = use_utc(spark)
    src = _table_stream(spark, data_dir, "rides", RIDE_DDL)
    ev = src.select(
        "ride_id",
        "is_start",
        "driver_id",
        F.unix_millis("start_time").alias("start_ms"),
        F.unix_millis("end_time").alias("end_ms"),
        F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")).alias("event_time"),
    ).withWatermark("event_time", "2 hours")
    alerts = ev.withColumn("group", _group()).groupBy("group").applyInPandasWithState(
        _overdue_state,
        "ride_id bigint, driver_id bigint, start_time timestamp",
        "rides binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    root = base or run_dir(spark, "long_rides_job")
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/out")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema("ride_id bigint, driver_id bigint, start_time timestamp").parquet(f"{root}/out")


def _enrich_state(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep each ride's START or the fare that came first; emit the pair once
    both are known, then remember that the ride is done."""
    done, rides, fares = pickle.loads(state.get[0]) if state.exists else (np.empty(0, dtype=np.int64), None, None)
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows[~rows["ride_id"].isin(done)]
    is_fare = rows["_side"] == 1
    rides = pd.concat([rides, rows.loc[~is_fare, ["ride_id", "driver_id", "start_ms"]]]).drop_duplicates("ride_id")
    fares = pd.concat([fares, rows.loc[is_fare, ["ride_id", "payment_type", "tip", "total_fare"]]]).drop_duplicates("ride_id")
    pairs = rides.merge(fares, on="ride_id")
    rides, fares = (waiting[~waiting["ride_id"].isin(pairs["ride_id"])] for waiting in (rides, fares))
    state.update((pickle.dumps((np.append(done, pairs["ride_id"].to_numpy(dtype=np.int64)), rides, fares)),))
    if len(pairs):
        pairs["start_time"] = pd.to_datetime(pairs["start_ms"], unit="ms", utc=True)
        yield pairs[["ride_id", "driver_id", "start_time", "payment_type", "tip", "total_fare"]]


def ride_fare_join_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Join each started ride with one of its fares, once, on streams.

    START rows and fares are read as streams and merged per ride id in keyed
    state, which holds many rides at a time. A ride waits for its fare, and a fare for its ride, without a time
    limit; afterwards only a mark stays, so that repeated rows never produce a
    second pair. For many open rides, choose the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    spark = use_utc(spark)
    r = _table_stream(spark, data_dir, "rides", RIDE_DDL).where(F.col("is_start"))
    f = _table_stream(spark, data_dir, "fares", FARE_DDL)
    rs = r.select(
        "ride_id", "driver_id", "start_time",
        F.lit(None).cast("string").alias("payment_type"), F.lit(None).cast("float").alias("tip"),
        F.lit(None).cast("float").alias("total_fare"), F.lit(0).alias("_side"),
    )
    fs = f.select(
        "ride_id", F.lit(0).cast("bigint").alias("driver_id"), "start_time",
        "payment_type", "tip", "total_fare", F.lit(1).alias("_side"),
    )
    both = rs.unionByName(fs).withColumn("start_ms", F.unix_millis("start_time"))
    schema = "ride_id bigint, driver_id bigint, start_time timestamp, payment_type string, tip float, total_fare float"
    pairs = both.withColumn("group", _group()).groupBy("group").applyInPandasWithState(
        _enrich_state,
        schema,
        "rides binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    root = base or run_dir(spark, "ride_fare_join_job")
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", f"{root}/out")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema(schema).parquet(f"{root}/out")


def best_driver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the driver with the highest tip total, from the whole fare stream.

    Fares come up to three hours after their ride starts. Once the watermark has
    passed an hour, its totals go from the first aggregate to the second, its best
    driver is written, and the hour leaves the state of both.
    """
    spark = use_utc(spark)
    root = run_dir(spark, "hourly_tips_job")
    fares = close_stream(_table_stream(spark, data_dir, "fares", FARE_DDL), "start_time", f"{root}/end")
    totals = (
        fares.withWatermark("start_time", "3 hours")
        .groupBy(F.window("start_time", "1 hour").alias("hour"), "driver_id")
        .agg(F.sum(F.col("tip").cast("decimal(18,2)")).cast("decimal(28,2)").alias("tips"))
    )
    best = F.max(F.when(F.col("tips").isNotNull(), F.struct("tips", (-F.col("driver_id")).alias("minus_id"))))
    winners = totals.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour")).agg(best.alias("best")).where("best IS NOT NULL")
    found = winners.select(F.col("hour.end").alias("window_end"), (-F.col("best.minus_id")).alias("driver_id"), "best.tips")
    return stream_to_parquet(spark, found, "hourly_tips_job", base=root)


def ride_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of started rides per driver on the ride stream.

    The count is kept as streaming state and emitted in update mode after each
    micro-batch; the per-batch updates are kept with their batch id and the
    latest update per driver is its current count.
    """
    from pyspark.sql import Window

    spark = use_utc(spark)
    starts = _table_stream(spark, data_dir, "rides", RIDE_DDL).where(F.col("is_start"))
    counts = starts.groupBy("driver_id").agg(F.count("*").alias("rides"))

    def publish(batch: DataFrame, batch_id: int, root: str) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    root = stream_foreach_batch(spark, counts, "ride_count_stream", publish, output_mode="update")
    updates = batch_outputs(spark, f"{root}/updates", "driver_id bigint, rides bigint")
    latest = Window.partitionBy("driver_id").orderBy(F.col("batch").desc())
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("driver_id", "rides")
