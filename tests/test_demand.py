"""Hand-worked answers for the reports over time, strict loading, archives that overlap, changes of
route and the choice of a hotspot number. All lines, times and places are invented for the tests."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from transitscope import jobs
from transitscope.operators import assign, cluster, trips
from transitscope.sources import feeds

NEAR, FAR = ("40.75", "-73.99"), ("41.5", "-73.99")


def green(pickup, dropoff, start=NEAR, end=NEAR):
    return ",".join(["2", pickup, dropoff, "N", "1", start[1], start[0], end[1], end[0], *["0"] * 10, "1"])


def uber(pickup, place=NEAR):
    return f'"{pickup}",{place[0]},{place[1]},"B02512"'


@pytest.fixture()
def parsed(spark):
    greens = [
        "header",
        green("2014-01-31 23:59:59", "2014-02-01 00:10:00"),
        green("2014-01-05 10:00:00", "2014-01-05 10:20:00", end=FAR),
        green("2014-02-30 10:00:00", "2014-03-02 02:30:00"),
        green("2014-1-05 10:00:00", "soon", start=FAR),
        green("2014-01-05 10:00:00", "2014-01-05 10:20:00", end=("x", "1")),
    ]
    ubers = ["Date,Lat,Lon,Base", uber("4/1/2014 0:11:00"), uber("12/31/2014 23:00:00", FAR), uber("13/1/2014 0:11:00")]
    return feeds.parse_feeds(
        {
            "green": lines_df(spark, [("g", i, t) for i, t in enumerate(greens, 1)]),
            "uber": lines_df(spark, [("u", i, t) for i, t in enumerate(ubers, 1)] + [("u2", 1, ubers[0]), ("u2", 2, "1,2")]),
        }
    )


def test_strict_files(parsed):
    rows = parsed["green"].unionByName(parsed["uber"])
    assert sorted(map(tuple, trips.strict_files(rows).collect())) == [
        ("green", "g", False, 0, 6), ("uber", "u", True, 3, None), ("uber", "u2", False, 0, 2),
    ]
    assert feeds.strict_trips(parsed["uber"].filter("file_name = 'u'")).count() == 3
    with pytest.raises(Exception, match="malformed line 6 of g"):
        feeds.strict_trips(parsed["green"]).collect()


def test_first_published(spark):
    rows = [("b", 1, "x"), ("b", 2, "x"), ("a", 1, "y"), ("c", 1, "x"), ("c", 2, "y"), ("c", 3, "z")]
    kept = trips.first_published(lines_df(spark, rows)).select("file_name", "line_no").collect()
    assert sorted(map(tuple, kept)) == [("a", 1), ("b", 1), ("b", 2), ("c", 3)]


def test_trip_subway_changes(spark):
    places = [(40.70, ["A"]), (40.72, ["A", "B"]), (40.74, ["B", "C"]), (40.76, ["C"]), (40.78, ["Z"])]
    stations = spark.createDataFrame([(lat, -73.9, r) for lat, r in places], "lat double, lon double, routes array<string>")
    assert assign.route_changes(stations)["A"] == {"A": 0, "B": 1, "C": 2}
    ends = [(40.70, 40.72), (40.70, 40.76), (40.76, 40.70), (40.72, 40.76), (40.70, 40.78), (40.70, 40.60)]
    od = spark.createDataFrame(
        [("green", "f", i, a, -73.9, b, -73.9) for i, (a, b) in enumerate(ends)],
        "source string, file_name string, line_no bigint, start_lat double, start_lon double, end_lat double, end_lon double",
    )
    found = {r["line_no"]: r["changes"] for r in assign.trip_subway_changes(od, stations).collect()}
    assert found == {0: 0, 1: 2, 2: 2, 3: 1, 4: None, 5: None}


def test_hotspot_choice(spark):
    places = [(40.5, -74.0, 5), (40.501, -74.0, 5), (40.8, -73.8, 3)]
    weights = spark.createDataFrame(places, "lat double, lon double, n bigint")
    assert [(r["lat"], r["n"], r["cost"]) for r in cluster.hotspot_choice(weights, 5).orderBy("cluster_id").collect()] == [
        (40.5, 5, 0.0), (40.501, 5, 0.0), (40.8, 3, 0.0),
    ]
    two = cluster.hotspot_choice(weights, 2).orderBy("cluster_id").collect()
    assert [r["n"] for r in two] == [10, 3] and two[0]["cost"] == pytest.approx(10 * 0.0005**2)
    assert cluster.hotspot_choice(weights.limit(0), 5).count() == 0


def test_reports_agree_with_the_trips_they_count(spark, data_root):
    data = f"{data_root}/sf0.001"
    pooled = {r["source"]: r["count"] for r in jobs.pooled_trips(spark, data).groupBy("source").count().collect()}
    points = {r["source"]: r["count"] for r in jobs.build_points(spark, data).groupBy("source").count().collect()}
    months = jobs.monthly_demand(spark, data).groupBy("source").agg(F.sum("trips").alias("t"), F.sum("points").alias("p")).collect()
    assert {r["source"]: r["t"] for r in months} == pooled
    assert {r["source"]: r["p"] for r in months if r["p"]} == points
    served = jobs.trip_subway_changes(spark, data)
    assert served.count() == jobs.build_od(spark, data).count()
