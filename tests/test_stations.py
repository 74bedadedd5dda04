"""Station tables: grouping entrances, inverting to route stops, merging repeated rows.

The coordinates and route names are made up for the test."""

from transitscope.operators.stations import build_stations, merge_stations, route_stops


def test_station_tables(spark):
    ent = spark.createDataFrame(
        [(40.75, -73.99, ["A", "B"]), (40.750, -73.99, ["C", "B"]), (40.76, -73.98, []), (40.70, -73.9, ["b", "A"])],
        "lat double, lon double, routes array<string>",
    )
    st = {(r["lat"], r["lon"]): r["routes"] for r in build_stations(ent).collect()}
    assert st == {(40.75, -73.99): ["A", "B", "C"], (40.7, -73.9): ["A", "b"]}
    stops = sorted(tuple(r) for r in route_stops(build_stations(ent)).collect())
    assert stops == [("A", 40.7, -73.9), ("A", 40.75, -73.99), ("B", 40.75, -73.99), ("C", 40.75, -73.99), ("b", 40.7, -73.9)]
    rows = spark.createDataFrame([(40.75, -73.99, ["B"]), (40.75, -73.99, ["A", "B"])], "lat double, lon double, routes array<string>")
    assert [tuple(r) for r in merge_stations(rows).collect()] == [(40.75, -73.99, ["A", "B"], 2)]
