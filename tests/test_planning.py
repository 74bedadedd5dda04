"""Plans that build on many trips at once against plain versions: winners for every cap, greedy choice
of stops, and counts that follow reissued files. Places and lines are made up for the tests."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from conftest import lines_df
from transitscope import jobs
from transitscope.operators import assign, coverage
from transitscope.plans.corrections import FileCounts


@pytest.fixture(scope="module")
def city(spark):
    """Two sites, a third without trips, stations of several routes and trips from site to anywhere."""
    draw = random.Random(2)

    def place(spread):
        return round(40.7 + draw.gauss(0, spread), 3), round(-74 + draw.gauss(0, spread), 3)

    stations = [(40.7, -74.0, ["A", "B", "C"]), *((*place(0.05), [r]) for r in "ABC" * 4)]
    trips = [(*place(0.003), *place(0.05)) for _ in range(200)] + [(*place(0.05), *place(0.003)) for _ in range(150)]
    trips += [(*place(0.003), *place(0.003)) for _ in range(50)] + trips[:40]
    draw.shuffle(trips)
    od = [("yellow", f"f{i // 130}", i, *t) for i, t in enumerate(trips)]
    return (
        spark.createDataFrame([(0, 40.7, -74.0), (1, 40.702, -74.0), (2, 41.5, -74.0)], "site_id int, lat double, lon double"),
        spark.createDataFrame(stations, "lat double, lon double, routes array<string>"),
        spark.createDataFrame(od, "source string, file_name string, line_no long, start_lat double, start_lon double, end_lat double, end_lon double"),
    )


@pytest.mark.parametrize(("caps", "lines"), [(1 << 16, 1 << 20), (7, 50)])
def test_every_cap_has_the_winner_that_it_would_have_alone(city, monkeypatch, caps, lines):
    monkeypatch.setattr(assign, "CAP_BLOCK", caps)
    monkeypatch.setattr(assign, "LINE_BLOCK", lines)
    sites, stations, od = city
    near = assign.near_trips(od, sites).cache()
    cands = assign.candidate_routes(assign.nearest_station(sites, stations), stations)
    runs = assign.route_assignment_stability(sites, near, cands, stations, least_cap=2).collect()
    for cap in (2, 3, 7, 20, 50, None):
        for want in assign.assign_routes(sites, od, stations, cap=cap).collect():
            mine = [r for r in runs if r.site_id == want.site_id]
            mine = [r for r in mine if r.to_cap is None or (cap is not None and cap <= r.to_cap)]
            found = min(mine, key=lambda r: r.from_cap)
            assert found.route == want.route
            assert found.from_cap != cap or found.votes == want.votes
    for site in {r.site_id for r in runs}:
        mine = sorted((r.from_cap, r.to_cap, r.route) for r in runs if r.site_id == site)
        assert mine[0][0] == 2 and mine[-1][1] is None
        assert all(a[1] + 1 == b[0] and a[2] != b[2] for a, b in zip(mine, mine[1:], strict=False))
    assert len(runs) > sites.count()


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_reached_points_are_counted_by_rows_of_cells():
    draw = random.Random(5)
    cells = [(-0.5 + 0.25 * i, lon) for i in range(5) for lon in (-179.9, -179.6, 179.7, 179.95)]
    places = [(draw.uniform(-1, 1), draw.choice((-1, 1)) * draw.uniform(179, 180), draw.randint(1, 9)) for _ in range(3000)]
    batches = [pa.RecordBatch.from_arrays([*map(pa.array, zip(*places[i::3], strict=True))], names=["lat", "lon", "n"]) for i in range(3)]
    # One row for each cell leaves the task, not one for each pair of a place and a cell.
    [found] = coverage.count_reached(cells, 40.0)(iter(batches))
    want = {c: sum(n for *p, n in places if km(p, c) < 40.0) for c in cells}
    assert {(r["lat"], r["lon"]): r["n"] for r in found.to_pylist()} == want


def uber(lat):
    return f'"4/1/2014 0:11:00",{lat},-73.99,"B02512"'


def test_reissued_files_replace_their_earlier_version(spark, scratch):
    def feed(**files):
        rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(["Date,Lat,Lon,Base", *lines], 1)]
        return {"uber": lines_df(spark, rows)}

    def counted():
        return {round(r.lat, 4): r.n for r in counts.density().collect()}

    counts = FileCounts(spark, f"{scratch}/counts")
    assert counted() == {}
    counts.take_in(feed(a=[uber(40.71), uber(40.72)], b=[uber(40.71)], c=[uber(40.8)]))
    assert counted() == {40.7105: 2, 40.7205: 1, 40.8005: 1}
    reissued = feed(a=[uber(40.73)], c=[], d=[uber(40.71), "Date,Lat,Lon,Base"])
    for _ in range(2):
        counts.take_in(reissued)
        assert counted() == {40.7105: 2, 40.7305: 1}
        counts = FileCounts(spark, f"{scratch}/counts")
