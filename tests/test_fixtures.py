"""Small hand-built cases for the text, order, trip, window and login operators."""

import datetime as dt

from pyspark.sql import functions as F
from eventlens.functions.text import WHITE_SPACE_CLASS, tokens
from eventlens.operators.ranking import global_positions
from eventlens.plans import orders as O
from eventlens.plans import trips as T
from eventlens.plans.signals import runs_after_any

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_tokens_keep_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, None), (5, "a\tb")], "id long, line string")
    got = {r.id: r.t for r in df.select("id", tokens(F.col("line")).alias("t")).collect()}
    assert got == {1: ["", "a", "", "b"], 2: [""], 3: [], 4: [], 5: ["a\tb"]}
    ws = {r.id: r.t for r in df.select("id", tokens(F.col("line"), WHITE_SPACE_CLASS).alias("t")).collect()}
    assert ws[5] == ["a", "b"]


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("Who's there?",), ("I think I hear them. Stand, ho! Who's there?",)], "line string")
    counts = dict(df.select(F.explode(tokens(F.col("line"))).alias("w")).groupBy("w").count().collect())
    assert counts["Who's"] == 2 and counts["there?"] == 2 and counts["I"] == 2
    assert all(counts[w] == 1 for w in ("think", "hear", "them.", "Stand,", "ho!"))


def test_grouped_sum_of_word_ids(spark):
    rows = [("1", 1), ("2", 2), ("1", 3), ("2", 3), ("2", 2), ("1", 1)]
    df = spark.createDataFrame(rows, "name string, price long")
    assert dict(O.totals(df).collect()) == {"1": 5, "2": 7}


def test_runs_after_any_row(spark):
    rows = [("1", 1), ("2", 2), ("1", 3), ("2", 3), ("2", 2), ("1", 1)]
    df = spark.createDataFrame([(i, w, v) for i, (w, v) in enumerate(rows)], "pos long, name string, id long").withColumn("k", F.lit(0))
    got = sorted((r.start_name, r.last_id) for r in runs_after_any(df, "k", ["pos"], run_name="1", id_col="id").collect())
    assert got == [("2", 1), ("2", 3)]


def test_pair_once_consumes_both_rows(spark):
    rows = [(1, "START", 1), (2, "START", 2), (3, "FARE", None), (4, "FARE", None), (5, "START", 3), (6, "END", 3)]
    feed = spark.createDataFrame(rows, "feed_seq long, kind string, driver_id long").selectExpr(
        "*", "7L AS ride_id", "timestamp'2026-03-01' AS start_time", "'CSH' AS payment_type", "1.0 AS tip", "2.0 AS total_fare"
    )
    assert {(r.ride_seq, r.fare_seq, r.driver_id) for r in T.pair_once_from(feed).collect()} == {(2, 3, 2), (5, 4, 3)}


def test_zone_revenue_charges_each_ride_once(spark):
    hour = dt.timedelta(hours=1)
    places = {1: -74.0, 2: -74.0, 3: -74.0, 4: -60.0, 5: -74.0}  # ride 4 starts outside the grid
    rides = [(i, True, T0 + (hour if i == 5 else 0 * hour), lon, 40.7) for i, lon in places.items()]
    rides += [rides[0], (1, False, T0, -74.0, 40.7)]
    feed = [(1, "START", 1, None), (2, "FARE", 1, 10), (3, "START", 1, None), (4, "FARE", 1, 99), (5, "FARE", 2, None), (6, "START", 2, None)]
    feed += [(7, "START", 4, None), (8, "FARE", 4, 50), (9, "FARE", 5, 3)]
    feed = spark.createDataFrame(feed, "feed_seq long, kind string, ride_id long, fare int").selectExpr(
        "*", "1L AS driver_id", "timestamp'2026-03-01' AS start_time", "'CSH' AS payment_type", "1.0 AS tip", "cast(fare AS decimal(10,2)) AS total_fare"
    )
    rides = spark.createDataFrame(rides, "ride_id long, is_start boolean, start_time timestamp, start_lon float, start_lat float")
    got = {(r.window_end, r.rides, r.paid, int(r.revenue)) for r in T.zone_revenue_from(rides, feed).collect()}
    assert got == {(T0 + hour, 3, 2, 10), (T0 + 2 * hour, 1, 0, 0)}


def test_overdue_boundary(spark):
    rows = []
    for rid, minutes in ((1, 119), (2, 120), (3, 121), (4, None)):
        rows.append((rid, True, T0, dt.datetime(1970, 1, 1), 10))
        if minutes is not None:
            rows.append((rid, False, T0, T0 + dt.timedelta(minutes=minutes), 10))
    df = spark.createDataFrame(rows, "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, driver_id long")
    assert sorted(r.ride_id for r in T.overdue_rides_from(df).collect()) == [3, 4]


def test_orders_parse_rank_and_sink(spark, tmp_path):
    # Order lines made up for the test, including bad ones.
    lines = spark.createDataFrame(
        [(1, "1 Mira lotha 200.0"), (2, "2 Ödön zen 100.0"), (3, "3 x  y 5.0"), (4, "4\tx\ty\t5.0"), (5, "x a b 1"), (6, "6 a b NaN"), (7, "  7 a b 1  ")],
        "line_no long, line string",
    )
    good, bad = O.parse_orders(lines)
    assert sorted(r.line_no for r in good.collect()) == [1, 2, 7]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 6]
    ranked = global_positions(O.totals(good), [F.col("total").desc(), F.col("name").asc()])
    assert [(r.position, r.name) for r in ranked.orderBy("position").collect()] == [(1, "Mira"), (2, "Ödön"), (3, "a")]
    path = str(tmp_path / "sink")
    O.write_delimited(ranked.orderBy("position"), path, ["name", "total"])
    back = O.read_delimited(spark, path).collect()
    assert {(r.name, r.total) for r in back} == {("a", 1.0), ("Mira", 200.0), ("Ödön", 100.0)}
    assert sorted(spark.read.text(path).collect())[0].value.count(" | ") == 1
