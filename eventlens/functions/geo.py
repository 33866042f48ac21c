"""City-grid geometry for trips, as column expressions.

The grid covers longitude -74.05 to -73.7 and latitude 41.0 down to 40.5 in
250 columns of 0.0014 degrees and 400 rows of 0.00125 degrees, numbered from
the north-west corner as ``x + 250 * y``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# City box and grid: western and eastern longitude, southern and northern
# latitude, cell width and height in degrees, columns and rows.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
CELL_LON, CELL_LAT = 0.0014, 0.00125
COLUMNS, ROWS = 250, 400
# Flat-earth kilometres per degree.
KM_PER_DEGREE = 110.25


def in_box(lon: Column, lat: Column) -> Column:
    """True when the point lies in the city box, bounds included."""
    lon, lat = lon.cast("double"), lat.cast("double")
    return lon.between(LON_WEST, LON_EAST) & lat.between(LAT_SOUTH, LAT_NORTH)


def cell_x(lon: Column) -> Column:
    return F.floor((lon.cast("double") - F.lit(LON_WEST)) / F.lit(CELL_LON))


def cell_y(lat: Column) -> Column:
    return F.floor((F.lit(LAT_NORTH) - lat.cast("double")) / F.lit(CELL_LAT))


def cell_of(lon: Column, lat: Column) -> Column:
    """Grid cell id of a point, or null when it falls outside the grid."""
    x, y = cell_x(lon), cell_y(lat)
    ok = x.between(0, COLUMNS - 1) & y.between(0, ROWS - 1)
    return F.when(ok, (x + F.lit(COLUMNS) * y).cast("int"))


def cell_center_lon(cell: Column) -> Column:
    return F.lit(LON_WEST) + (F.pmod(cell, F.lit(COLUMNS)) + 0.5) * F.lit(CELL_LON)


def cell_center_lat(cell: Column) -> Column:
    return F.lit(LAT_NORTH) - (F.floor(cell / F.lit(COLUMNS)) + 0.5) * F.lit(CELL_LAT)


def distance_km(from_lon: Column, from_lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Flat-earth distance; longitude differences shrink by cos(latitude of ``to``)."""
    dlat = from_lat.cast("double") - to_lat.cast("double")
    dlon = (from_lon.cast("double") - to_lon.cast("double")) * F.cos(F.radians(to_lat.cast("double")))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def heading_degrees(from_lon: Column, from_lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Whole-degree heading: 0 east, 90 south, 180 west, 270 north."""
    dlat = to_lat.cast("double") - from_lat.cast("double")
    dx = (to_lon.cast("double") - from_lon.cast("double")) * F.cos(F.radians(from_lat.cast("double")))
    return F.pmod(F.floor(F.degrees(F.atan2(-dlat, dx))), F.lit(360)).cast("int")


def route_cell_steps(points: DataFrame, key: str) -> DataFrame:
    """Cells crossed by the segment joining two cell centres, west to east.

    ``points`` holds ``key`` and the start and end cells as ``x0, y0, x1,
    y1``. Returns ``(key, step, cell)`` with steps from 1 at the western end
    (at the start when both share a column), both end cells included.

    Each route is exploded into the columns it spans and each column into
    the rows the segment crosses there. Entry and exit heights in a column are
    exact rationals kept as integers over ``2 * dx``, so passing exactly
    through a corner enters neither corner-touching cell. Steps are numbered
    along the path per route.
    """
    swap = F.col("x0") > F.col("x1")
    p = points.select(
        key,
        F.when(swap, F.col("x1")).otherwise(F.col("x0")).alias("_ax"),
        F.when(swap, F.col("y1")).otherwise(F.col("y0")).alias("_ay"),
        F.when(swap, F.col("x0")).otherwise(F.col("x1")).alias("_bx"),
        F.when(swap, F.col("y0")).otherwise(F.col("y1")).alias("_by"),
    )
    p = p.withColumn("_dx", F.col("_bx") - F.col("_ax")).withColumn("_dy", F.col("_by") - F.col("_ay"))
    cols = p.select("*", F.explode(F.sequence("_ax", "_bx")).alias("_c"))
    ax, ay, dx, dy, c = (F.col(n) for n in ("_ax", "_ay", "_dx", "_dy", "_c"))
    x2_in = F.greatest(2 * c, 2 * ax + 1)
    x2_out = F.least(2 * c + 2, 2 * F.col("_bx") + 1)
    y2_in = (2 * ay + 1) * dx + (x2_in - 2 * ax - 1) * dy
    y2_out = (2 * ay + 1) * dx + (x2_out - 2 * ax - 1) * dy
    lo, hi = F.least(y2_in, y2_out), F.greatest(y2_in, y2_out)
    den = 2 * dx
    vertical = dx == 0
    r_lo = F.when(vertical, F.least("_ay", "_by")).otherwise(F.floor(lo / den)).cast("long")
    r_hi = F.when(vertical, F.greatest("_ay", "_by")).otherwise(
        F.when(lo == hi, F.floor(lo / den)).otherwise(F.ceil(hi / den) - 1)
    ).cast("long")
    cells = cols.select(key, "_c", "_dy", F.explode(F.sequence(r_lo, r_hi)).alias("_y"))
    along = Window.partitionBy(key).orderBy(
        F.col("_c"), F.when(F.col("_dy") >= 0, F.col("_y")).otherwise(-F.col("_y"))
    )
    return cells.select(
        key,
        F.row_number().over(along).cast("int").alias("step"),
        (F.col("_c") + F.lit(COLUMNS) * F.col("_y")).cast("int").alias("cell"),
    )
