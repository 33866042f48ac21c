"""Grid and route geometry against exact rational arithmetic."""

from fractions import Fraction

from pyspark.sql import functions as F

from eventlens.functions import geo
from eventlens.plans import trips as T


def _crossed(x0, y0, x1, y1):
    """Cells whose open interior the centre-to-centre segment enters, in walk order."""
    if x0 > x1:
        x0, y0, x1, y1 = x1, y1, x0, y0
    ax, ay = Fraction(2 * x0 + 1, 2), Fraction(2 * y0 + 1, 2)
    bx, by = Fraction(2 * x1 + 1, 2), Fraction(2 * y1 + 1, 2)
    cells = []
    for cx in range(min(x0, x1), max(x0, x1) + 1):
        for cy in range(min(y0, y1), max(y0, y1) + 1):
            lo, hi = Fraction(0), Fraction(1)
            ok = True
            for a, b, c in ((ax, bx, cx), (ay, by, cy)):
                d = b - a
                if d == 0:
                    if not (c < a < c + 1):
                        ok = False
                    continue
                t1, t2 = (c - a) / d, (c + 1 - a) / d
                lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
            if ok and lo < hi:
                cells.append(((lo + hi) / 2, cx + 250 * cy))
    return [c for _, c in sorted(cells)]


def test_cell_and_centre(spark):
    df = spark.createDataFrame([(-74.0493, 40.999375), (0.0, 0.0), (-73.7, 40.5)], "lon double, lat double")
    out = df.select(geo.cell_of(F.col("lon"), F.col("lat")).alias("c")).collect()
    assert [r.c for r in out] == [0, None, None]
    c = spark.createDataFrame([(0,)], "cell int").select(
        geo.cell_center_lon(F.col("cell")).alias("lon"), geo.cell_center_lat(F.col("cell")).alias("lat")
    ).first()
    assert abs(c.lon + 74.0493) < 1e-9 and abs(c.lat - 40.999375) < 1e-9


def _walks(spark, cases):
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "id long, x0 long, y0 long, x1 long, y1 long")
    paths = {}
    for r in geo.route_cell_steps(df, "id").orderBy("id", "step").collect():
        paths.setdefault(r.id, []).append(r.cell)
    return [paths[i] for i in range(len(cases))]


def test_corner_passes_enter_neither_cell(spark):
    assert _walks(spark, [(0, 1, 1, 0)]) == [[250, 1]]


def test_routes_equal_exact_geometry(spark):
    cases = [(0, 0, 3, 1), (5, 2, 1, 7), (2, 2, 2, 6), (2, 6, 2, 2), (0, 0, 4, 4), (4, 0, 0, 4), (1, 1, 1, 1), (0, 5, 7, 0)]
    for case, path in zip(cases, _walks(spark, cases)):
        assert path == _crossed(*case), case


def test_route_cells_job_on_table(spark, sf001):
    out = T.route_cells(spark, sf001)
    starts = T.starts(T.rides(spark, sf001)).dropDuplicates(["ride_id"]).select(
        "ride_id",
        geo.cell_x(F.col("start_lon")).alias("x0"), geo.cell_y(F.col("start_lat")).alias("y0"),
        geo.cell_x(F.col("end_lon")).alias("x1"), geo.cell_y(F.col("end_lat")).alias("y1"),
        geo.cell_of(F.col("start_lon"), F.col("start_lat")).alias("c0"), geo.cell_of(F.col("end_lon"), F.col("end_lat")).alias("c1"),
    ).where("c0 is not null and c1 is not null").orderBy("ride_id").limit(200).collect()
    ids = [r.ride_id for r in starts]
    paths = {}
    for r in out.where(F.col("ride_id").isin(ids)).orderBy("ride_id", "step").collect():
        paths.setdefault(r.ride_id, []).append(r.cell)
    for r in starts:
        assert paths[r.ride_id] == _crossed(r.x0, r.y0, r.x1, r.y1)
