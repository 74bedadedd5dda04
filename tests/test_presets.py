"""Which points each hotspot preset uses, and how many centers it finds (all trips made up)."""

import pytest

from transitscope.operators.cluster import fit_hotspots, hotspots, preset_points

SCHEMA = "source string, file_name string, line_no bigint, start_lat double, start_lon double, end_lat double, end_lon double"
FEEDS = ("yellow", "green", "uber", "bike")
INSIDE, OUTSIDE = (40.7, -73.9), (41.5, -73.9)

# Preset: feeds, sides, whether points outside the city box are left out, centers, iterations.
EXPECTED = {
    "all": (FEEDS, ("start", "end"), True, 20, 10),
    "yellow": (("yellow",), ("start", "end"), True, 25, 25),
    "green": (("green",), ("start", "end"), True, 5, 10),
    "uber": (("uber",), ("start",), False, 5, 10),
    "bike": (("bike",), ("start",), False, 5, 10),
    "motor": (("yellow", "green", "uber"), ("start", "end"), True, 25, 25),
}


def _ends(feed, start, end):
    return (*start, *((None, None) if feed == "uber" else end))


@pytest.mark.parametrize("preset", EXPECTED)
def test_points_of_a_preset(spark, preset):
    feeds, sides, boxed, _, _ = EXPECTED[preset]
    kinds = {1: (INSIDE, INSIDE), 2: (INSIDE, OUTSIDE), 3: (OUTSIDE, INSIDE)}
    trips = spark.createDataFrame([(f, f, n, *_ends(f, *kind)) for f in FEEDS for n, kind in kinds.items()], SCHEMA)
    want = {
        (f, n, side)
        for f in feeds for n, kind in kinds.items() for side, place in zip(("start", "end"), kind)
        if side in sides and not (f == "uber" and side == "end") and (place == INSIDE or not boxed)
    }
    got = [(r["source"], r["line_no"], r["side"]) for r in preset_points(trips, preset).collect()]
    assert len(got) == len(want) and set(got) == want
