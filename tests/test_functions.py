import math

import pytest
from pyspark.sql import functions as F

from transitscope.config import CITY_BOX
from transitscope.functions.geo import haversine_km, in_box, radius_cell_sizes
from transitscope.functions.text import all_digits, is_integer, is_number, split_fields

DISTANCES = [
    ((40.75, -73.99), (40.75, -73.99), 0.0),
    ((40.75, -73.99), (40.7544, -73.99), 0.489258),
    ((40.75, -73.99), (40.7546, -73.99), 0.511497),
    ((40.75, -73.99), (40.75, -73.98), 0.842374),
    ((10.0, 20.0), (40.0, 20.0), 3335.847799),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
]


def test_haversine_values_and_symmetry(spark):
    rows = [(a[0], a[1], b[0], b[1], km) for a, b, km in DISTANCES]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, km double")
    out = df.select(
        "km", haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")
    ).collect()
    for r in out:
        assert round(r["x"], 6) == r["km"]
        assert r["x"] == pytest.approx(r["y"], abs=1e-12)


def test_value_tests(spark):
    values = ["40.75", " -73.9 ", "1e5", ".5", "5.", "NaN", "", "N", "1.0.0", "0x1", "+3", " "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["n"], r["i"], r["d"]) for r in df.select(
        "v", is_number(F.col("v")).alias("n"), is_integer(F.col("v")).alias("i"), all_digits(F.col("v")).alias("d")
    ).collect()}
    assert got["40.75"] == (True, False, False)
    assert got[" -73.9 "][0] is True
    assert got["1e5"][0] and got[".5"][0] and got["5."][0] and got["NaN"][0]
    assert got[""] == (False, False, True)  # the empty string is "all digits"
    assert not got["N"][0] and not got["1.0.0"][0] and not got["0x1"][0] and not got[" "][0]
    assert got["+3"][1] is True


def test_unicode_digits_count_as_digits(spark):
    df = spark.createDataFrame([("１",), ("1",), ("1.0",)], "v string")
    assert [r[0] for r in df.select(all_digits(F.col("v"))).collect()] == [True, True, False]


def test_split_drops_trailing_commas_only(spark):
    df = spark.createDataFrame([("a,b,,",), ("a,,b",), ("",), (",,",)], "v string")
    out = [r[0] for r in df.select(split_fields(F.col("v"))).collect()]
    assert out == [["a", "b"], ["a", "", "b"], [""], [""]]


def test_box_is_strict_and_rejects_nan(spark):
    rows = [(40.915568, -73.9), (40.7, -73.9), (float("nan"), -73.9), (0.0, 0.0), (None, -73.9)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(in_box("lat", "lon", CITY_BOX)).collect()] == [False, True, False, False, False]


def test_radius_cells_cover_the_radius():
    lat_cell, lon_cell = radius_cell_sizes(0.5, 41.0)
    km_per_deg = 6371.0 * math.pi / 180
    assert lat_cell * km_per_deg >= 0.5
    assert lon_cell * km_per_deg * math.cos(math.radians(41.0)) >= 0.5
