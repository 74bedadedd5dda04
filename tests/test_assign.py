"""A hand-worked route assignment whose winner changes if deduplication or the cap is wrong.

The coordinates are invented for the test."""

import pytest

from transitscope.operators import assign
from transitscope.operators.assign import assign_routes, best_route, candidate_routes, near_trips, nearest_station
from transitscope.operators.spatial import TargetStats


@pytest.fixture()
def small(spark):
    sites = spark.createDataFrame([(0, 40.751, -73.990), (1, 40.600, -73.760)], "site_id int, lat double, lon double")
    stations = spark.createDataFrame(
        [(40.750, -73.990, ["A", "B"]), (40.800, -73.950, ["A"]), (40.700, -73.950, ["B"]), (40.650, -73.800, ["C"])],
        "lat double, lon double, routes array<string>",
    )
    trips = [
        (1, 40.751, -73.990, 40.801, -73.950),
        (2, 40.751, -73.990, 40.801, -73.950),
        (3, 40.751, -73.990, 40.801, -73.950),
        (4, 40.752, -73.990, 40.701, -73.950),
        (5, 40.699, -73.950, 40.750, -73.991),
        (6, 40.751, -73.989, 40.650, -73.800),
        (7, 40.750, -73.990, 40.752, -73.990),
        (8, 40.760, -73.990, 40.801, -73.950),
    ]
    od = spark.createDataFrame(
        [("yellow", "f", t, a, b, c, d) for t, a, b, c, d in trips],
        "source string, file_name string, line_no bigint, start_lat double, start_lon double, end_lat double, end_lon double",
    )
    return sites, od, stations


def _result(df):
    return {r["site_id"]: (r["route"], r["votes"]) for r in df.collect()}


def test_defaults(small):
    sites, od, stations = small
    assert _result(assign_routes(sites, od, stations)) == {0: ("B", 3), 1: (None, 0)}


def test_cap_applies_before_deduplication(small):
    sites, od, stations = small
    assert _result(assign_routes(sites, od, stations, cap=3))[0] == ("A", 2)


def test_duplicates_vote_once_and_both_sides_merge(small):
    sites, od, stations = small
    cands = candidate_routes(nearest_station(sites, stations), stations)
    best = best_route(near_trips(od, sites), cands, stations).filter("site_id = 0").collect()
    by_trip = {(r["start_lat"], r["end_lat"]): (r["route"], round(r["km"], 6)) for r in best}
    assert len(best) == 5
    assert by_trip[(40.751, 40.801)][0] == "A"
    assert by_trip[(40.750, 40.752)] == ("A", 0.0)


def test_nearest_station_and_candidates(small, spark):
    sites, _, stations = small
    ns = {r["site_id"]: (r["station_lat"], r["station_lon"]) for r in nearest_station(sites, stations).collect()}
    assert ns == {0: (40.75, -73.99), 1: (40.65, -73.8)}
    cands = sorted(tuple(r) for r in candidate_routes(nearest_station(sites, stations), stations).collect())
    assert cands == [(0, "A"), (0, "B"), (1, "C")]


def test_large_caps_keep_the_first_trips(spark):
    from transitscope.operators import assign

    near = spark.range(9000).selectExpr("1 AS site_id", "'start' AS side", "'f' AS file_name", "id AS line_no", "0.1D AS km")
    got = sorted(r.line_no for r in assign.capped(near, 2000).collect())
    assert got == list(range(2000))


def test_stations_of_trips_without_a_broadcast(small, monkeypatch):
    _, od, stations = small
    want = sorted(map(tuple, assign.trip_nearest_station(od, stations).collect()))
    monkeypatch.setattr(assign, "target_stats", lambda *_: TargetStats(4, 41.0, broadcast=False))
    assert sorted(map(tuple, assign.trip_nearest_station(od, stations).collect())) == want
    assert len(want) == 8
