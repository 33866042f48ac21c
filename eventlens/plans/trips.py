"""Taxi trip jobs: ride/fare joins, overdue rides, tips per hour, ride
counts and city-grid analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.operators.scans import running_count
from eventlens.operators.windows import top_n, tumbling_agg
from eventlens.session import use_utc
from eventlens.sources.tables import read_table

OVERDUE_AFTER = "INTERVAL 120 MINUTES"


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "rides")


def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "fares")


def starts(r: DataFrame) -> DataFrame:
    return r.where(F.col("is_start"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride row as a (driver, 1) pair for counting."""
    return rides(spark, data_dir).select(F.col("driver_id").alias("driver"), F.lit(1).cast("bigint").alias("one"))


def geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride rows whose start and end points both lie in the city box."""
    r = rides(spark, data_dir)
    return r.where(geo.in_box(F.col("start_lon"), F.col("start_lat")) & geo.in_box(F.col("end_lon"), F.col("end_lat")))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride starts per grid cell (a density map)."""
    s = starts(rides(spark, data_dir)).select(geo.cell_of(F.col("start_lon"), F.col("start_lat")).alias("cell"))
    return s.where(F.col("cell").isNotNull()).groupBy("cell").agg(F.count("*").alias("starts"))


def grid_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start counts per cell with each cell's centre coordinates."""
    g = grid_cells(spark, data_dir)
    return g.select(
        "cell", "starts", geo.cell_center_lon(F.col("cell")).alias("center_lon"), geo.cell_center_lat(F.col("cell")).alias("center_lat")
    )


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cells each ride's straight path crosses, west to east."""
    s = starts(rides(spark, data_dir)).dropDuplicates(["ride_id"])
    pts = s.select(
        "ride_id",
        geo.cell_x(F.col("start_lon")).alias("x0"),
        geo.cell_y(F.col("start_lat")).alias("y0"),
        geo.cell_x(F.col("end_lon")).alias("x1"),
        geo.cell_y(F.col("end_lat")).alias("y1"),
        geo.cell_of(F.col("start_lon"), F.col("start_lat")).alias("c0"),
        geo.cell_of(F.col("end_lon"), F.col("end_lat")).alias("c1"),
    ).where(F.col("c0").isNotNull() & F.col("c1").isNotNull())
    return geo.route_cell_steps(pts, "ride_id")


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-earth kilometres from each ride's start point to its end point."""
    e = rides(spark, data_dir).where(~F.col("is_start"))
    km = geo.distance_km(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    return e.select("ride_id", km.alias("km"))


def trip_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-degree heading from start to end point of each ride."""
    e = rides(spark, data_dir).where(~F.col("is_start"))
    angle = geo.heading_degrees(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    return e.select("ride_id", angle.alias("angle"))


def ride_event_time(r: DataFrame) -> DataFrame:
    return r.withColumn("event_time", F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))


def ride_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ride events in event-time order, START before END on ties, then ride id.

    Positions come from a per-hour local numbering plus the sizes of all
    earlier hours, so no single task sorts the whole table.
    """
    r = ride_event_time(rides(spark, data_dir)).select("ride_id", "is_start", "event_time")
    order = [F.col("event_time").asc(), F.col("is_start").desc(), F.col("ride_id").asc()]
    hour = F.date_trunc("hour", F.col("event_time"))
    out = running_count(r, [], order, hour, name="position")
    return out.select("position", "ride_id", "is_start", "event_time")


def ride_fare_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (START row, fare row) pair with the same ride id."""
    s = starts(rides(spark, data_dir)).select("ride_id", "driver_id", "start_time")
    f = fares(spark, data_dir).select("ride_id", "payment_type", "tip", "total_fare")
    return s.join(f, "ride_id", "inner").select("ride_id", "driver_id", "start_time", "payment_type", "tip", "total_fare")


def pair_once_from(feed: DataFrame) -> DataFrame:
    """Pair START and FARE rows per ride id, each match consuming both rows.

    Rows count in ``feed_seq`` order. In a run of alternating kinds the rows
    pair up from the start of the run; two rows of the same kind in a row start
    a new run, since the newer row replaces the waiting one.
    """
    both = feed.where(F.col("kind").isin("START", "FARE")).withColumn("_fare", F.col("kind") == "FARE")
    w = Window.partitionBy("ride_id").orderBy("feed_seq")
    both = both.withColumn("_cut", F.coalesce((F.lag("_fare").over(w) == F.col("_fare")).cast("int"), F.lit(1)))
    both = both.withColumn("_run", F.sum("_cut").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("ride_id", "_run").orderBy("feed_seq")
    row = F.struct("feed_seq", "driver_id", "start_time", "payment_type", "tip", "total_fare")
    both = both.select("ride_id", "_fare", row.alias("_row"), F.lag(row).over(wr).alias("_other"), F.row_number().over(wr).alias("_pos"))
    paired = both.where(F.col("_pos") % 2 == 0).select(
        "ride_id",
        F.when(F.col("_fare"), F.col("_other")).otherwise(F.col("_row")).alias("ride"),
        F.when(F.col("_fare"), F.col("_row")).otherwise(F.col("_other")).alias("fare"),
    )
    return paired.select(
        F.col("ride.feed_seq").alias("ride_seq"),
        F.col("fare.feed_seq").alias("fare_seq"),
        "ride_id",
        "ride.driver_id",
        "ride.start_time",
        "fare.payment_type",
        "fare.tip",
        "fare.total_fare",
    )


def pair_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the rides and fares of the shared trip feed once per match, in order of arrival."""
    return pair_once_from(read_table(spark, data_dir, "trip_feed"))


def zone_revenue_from(ride_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Rides, paid rides and revenue per pickup cell and hour.

    A ride counts once, however often its start was sent, and its fare is that
    of its first pair on the feed.
    """
    cell = geo.cell_of(F.col("start_lon"), F.col("start_lat")).alias("cell")
    taken = starts(ride_rows).select("ride_id", "start_time", cell).where("cell is not null").dropDuplicates(["ride_id"])
    fare = pair_once_from(feed).groupBy("ride_id").agg(F.min("ride_seq").alias("pair"), F.min_by("total_fare", "ride_seq").alias("fare"))
    revenue = F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(28,2)")
    report = tumbling_agg(
        taken.join(fare, "ride_id", "left"), F.col("start_time"), ["cell"], "1 hour",
        F.count("*").alias("rides"), F.count("pair").alias("paid"), revenue.alias("revenue"),
    )
    return report.select("cell", "window_end", "rides", "paid", "revenue")


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, paid rides and fare revenue per pickup cell and hour."""
    return zone_revenue_from(rides(spark, data_dir), read_table(spark, data_dir, "trip_feed"))


def overdue_rides_from(r: DataFrame) -> DataFrame:
    """Rides whose START has no END within two hours (an interval anti-join)."""
    s = starts(r).select("ride_id", "driver_id", "start_time").dropDuplicates(["ride_id"])
    ends = r.where(~F.col("is_start")).select(F.col("ride_id").alias("_rid"), F.col("end_time").alias("_end"))
    on_time = (
        (F.col("ride_id") == F.col("_rid"))
        & (F.col("_end") >= F.col("start_time"))
        & (F.col("_end") <= F.col("start_time") + F.expr(OVERDUE_AFTER))
    )
    return s.join(ends, on_time, "left_anti")


def overdue_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_rides_from(rides(spark, data_dir))


def overdue_rides_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue rides counted per start grid cell."""
    r = rides(spark, data_dir)
    od = overdue_rides_from(r).select("ride_id")
    cells = starts(r).dropDuplicates(["ride_id"]).select(
        "ride_id", geo.cell_of(F.col("start_lon"), F.col("start_lat")).alias("cell")
    )
    joined = od.join(cells, "ride_id").where(F.col("cell").isNotNull())
    return joined.groupBy("cell").agg(F.count("*").alias("overdue"))


def hourly_tips_from(f: DataFrame) -> DataFrame:
    tip = F.col("tip").cast("decimal(18,2)")
    out = tumbling_agg(f, F.col("start_time"), ["driver_id"], "1 hour", F.sum(tip).alias("tips"))
    return out.select("window_end", "driver_id", F.col("tips").cast("decimal(28,2)").alias("tips"))


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips per driver per tumbling hour of fare start time, exact to the cent."""
    return hourly_tips_from(fares(spark, data_dir))


def best_driver_per_hour(tips: DataFrame) -> DataFrame:
    best = top_n(tips.where(F.col("tips").isNotNull()), ["window_end"], "tips", "driver_id", 1)
    return best.select("window_end", "driver_id", "tips")


def hourly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the driver with the highest tip total (read as a stream)."""
    from eventlens.streaming.trips import best_driver_stream

    return best_driver_stream(spark, data_dir)


def running_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each hour, the leading driver after each driver's total arrives."""
    t = hourly_tips(spark, data_dir).where(F.col("tips").isNotNull())
    w = Window.partitionBy("window_end").orderBy("driver_id").rowsBetween(Window.unboundedPreceding, 0)
    lead = F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg"))).over(w)
    return t.select(
        "window_end",
        "driver_id",
        (-lead["neg"]).alias("leader_id"),
        lead["tips"].alias("leader_tips"),
    )


def ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of started rides per driver in (start time, ride id) order.

    The count is a per-day local numbering plus the driver's earlier days, so
    a driver with a large share of rides is spread over many tasks.
    """
    s = starts(rides(spark, data_dir)).select("driver_id", "ride_id", "start_time")
    order = [F.col("start_time").asc(), F.col("ride_id").asc()]
    out = running_count(s, ["driver_id"], order, F.date_trunc("day", F.col("start_time")), name="rides")
    return out.select("driver_id", "rides", "ride_id", "start_time")


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each driver carried passengers per UTC day, time shared by several rides counted once.

    A ride is cut at midnight. In order of their start, the rides of a driver's
    day each add only the time after everything before them has ended.
    """
    rides = read_table(use_utc(spark), data_dir, "rides").where("not is_start and end_time > start_time")
    days = F.sequence(F.to_date("start_time"), F.to_date(F.col("end_time") - F.expr("interval 1 microsecond")))
    parts = rides.select("driver_id", "ride_id", "start_time", "end_time", F.explode(days).alias("day")).select(
        "driver_id",
        "day",
        "ride_id",
        F.unix_micros(F.greatest("start_time", F.col("day").cast("timestamp"))).alias("begin"),
        F.unix_micros(F.least("end_time", F.date_add("day", 1).cast("timestamp"))).alias("end"),
    )
    earlier = Window.partitionBy("driver_id", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.max("end").over(earlier)))
    return parts.withColumn("added", added).groupBy("driver_id", "day").agg(
        (F.sum("added") / 60e6).alias("busy_minutes"), F.count_distinct("ride_id").alias("rides")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------


def _in_box_sql(lon: str, lat: str) -> str:
    return f"(CAST({lon} AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST({lat} AS DOUBLE) BETWEEN 40.5 AND 41.0)"


def _cell_sql(lon: str, lat: str) -> str:
    x = f"floor((CAST({lon} AS DOUBLE) + 74.05) / 0.0014)"
    y = f"floor((41.0 - CAST({lat} AS DOUBLE)) / 0.00125)"
    return f"CASE WHEN {x} BETWEEN 0 AND 249 AND {y} BETWEEN 0 AND 399 THEN CAST({x} + 250 * {y} AS INTEGER) END"


PROJECT_SQL = "SELECT driver_id AS driver, CAST(1 AS BIGINT) AS one FROM rides"
GEOFENCE_FILTER_SQL = (
    "SELECT * REPLACE (timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time) FROM rides WHERE "
    + _in_box_sql("start_lon", "start_lat") + " AND " + _in_box_sql("end_lon", "end_lat")
)
GRID_CELLS_SQL = (
    "SELECT cell, count(*) AS starts FROM (SELECT " + _cell_sql("start_lon", "start_lat")
    + " AS cell FROM rides WHERE is_start) WHERE cell IS NOT NULL GROUP BY cell"
)
GRID_CELL_CENTERS_SQL = (
    "SELECT cell, starts, -74.05 + (cell % 250 + 0.5) * 0.0014 AS center_lon, "
    f"41.0 - (floor(cell / 250) + 0.5) * 0.00125 AS center_lat FROM ({GRID_CELLS_SQL})"
)
TRIP_DISTANCE_SQL = (
    "SELECT ride_id, 110.25 * sqrt(pow(CAST(start_lat AS DOUBLE) - CAST(end_lat AS DOUBLE), 2) + "
    "pow((CAST(start_lon AS DOUBLE) - CAST(end_lon AS DOUBLE)) * cos(radians(CAST(end_lat AS DOUBLE))), 2)) AS km "
    "FROM rides WHERE NOT is_start"
)
TRIP_DIRECTION_SQL = (
    "SELECT ride_id, CAST(((CAST(floor(degrees(atan2(-(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)), "
    "(CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * cos(radians(CAST(start_lat AS DOUBLE)))))) AS BIGINT) "
    "% 360) + 360) % 360 AS INTEGER) AS angle FROM rides WHERE NOT is_start"
)
RIDE_FARE_JOIN_SQL = (
    "SELECT r.ride_id, r.driver_id, timezone('UTC', r.start_time) AS start_time, f.payment_type, f.tip, f.total_fare "
    "FROM rides r JOIN fares f ON r.ride_id = f.ride_id WHERE r.is_start"
)
OVERDUE_RIDES_SQL = (
    "SELECT DISTINCT s.ride_id, s.driver_id, timezone('UTC', s.start_time) AS start_time FROM rides s WHERE s.is_start "
    "AND NOT EXISTS (SELECT 1 FROM rides e WHERE NOT e.is_start AND e.ride_id = s.ride_id "
    "AND e.end_time BETWEEN s.start_time AND s.start_time + INTERVAL 120 MINUTE)"
)
OVERDUE_RIDES_BY_CELL_SQL = (
    "SELECT cell, count(*) AS overdue FROM (SELECT DISTINCT o.ride_id, " + _cell_sql("r.start_lon", "r.start_lat")
    + " AS cell FROM (" + OVERDUE_RIDES_SQL + ") o JOIN rides r ON r.ride_id = o.ride_id AND r.is_start) "
    "WHERE cell IS NOT NULL GROUP BY cell"
)
HOURLY_TIPS_SQL = (
    "SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, start_time) + INTERVAL 1 HOUR) AS window_end, driver_id, "
    "CAST(sum(CAST(tip AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS tips FROM fares GROUP BY ALL"
)
HOURLY_TIPS_JOB_SQL = (
    "SELECT window_end, driver_id, tips FROM (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, "
    f"driver_id) AS r FROM ({HOURLY_TIPS_SQL}) WHERE tips IS NOT NULL) WHERE r = 1"
)
RUNNING_ARGMAX_SQL = (
    "SELECT window_end, driver_id, CAST(-(max((tips, -driver_id)) OVER w)[2] AS BIGINT) AS leader_id, "
    "(max((tips, -driver_id)) OVER w)[1] AS leader_tips "
    f"FROM ({HOURLY_TIPS_SQL}) WHERE tips IS NOT NULL "
    "WINDOW w AS (PARTITION BY window_end ORDER BY driver_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
RIDE_TIMELINE_SQL = (
    "SELECT row_number() OVER (ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END, is_start DESC, ride_id) "
    "AS position, ride_id, is_start, timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS event_time "
    "FROM rides"
)
RIDE_COUNT_JOB_SQL = (
    "SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY start_time, ride_id) AS rides, ride_id, "
    "timezone('UTC', start_time) AS start_time FROM rides WHERE is_start"
)

DRIVER_UTILIZATION_SQL = """
WITH parts AS (
    SELECT driver_id, ride_id, CAST(d AS DATE) AS day, greatest(start_time, d) AS s, least(end_time, d + INTERVAL 1 DAY) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
          FROM rides WHERE NOT is_start AND end_time > start_time)),
cuts AS (
    SELECT driver_id, day, p, lead(p) OVER (PARTITION BY driver_id, day ORDER BY p) AS q
    FROM (SELECT driver_id, day, s AS p FROM parts UNION SELECT driver_id, day, e FROM parts)),
busy AS (
    SELECT driver_id, day, sum(epoch_us(q) - epoch_us(p)) / 60e6 AS busy_minutes FROM cuts c
    WHERE EXISTS (SELECT 1 FROM parts r WHERE r.driver_id = c.driver_id AND r.day = c.day AND r.s <= c.p AND r.e >= c.q)
    GROUP BY ALL)
SELECT driver_id, day, busy_minutes, rides FROM busy
JOIN (SELECT driver_id, day, count(DISTINCT ride_id) AS rides FROM parts GROUP BY ALL) USING (driver_id, day)
"""

ORACLE_SQL = {
    "driver_utilization": DRIVER_UTILIZATION_SQL,
    "project": PROJECT_SQL,
    "geofence_filter": GEOFENCE_FILTER_SQL,
    "grid_cells": GRID_CELLS_SQL,
    "grid_cell_centers": GRID_CELL_CENTERS_SQL,
    "trip_distance": TRIP_DISTANCE_SQL,
    "trip_direction": TRIP_DIRECTION_SQL,
    "ride_fare_join": RIDE_FARE_JOIN_SQL,
    "overdue_rides": OVERDUE_RIDES_SQL,
    "overdue_rides_by_cell": OVERDUE_RIDES_BY_CELL_SQL,
    "hourly_tips": HOURLY_TIPS_SQL,
    "hourly_tips_job": HOURLY_TIPS_JOB_SQL,
    "running_argmax": RUNNING_ARGMAX_SQL,
    "ride_timeline": RIDE_TIMELINE_SQL,
    "ride_count_job": RIDE_COUNT_JOB_SQL,
}
