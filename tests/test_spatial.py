"""The grid joins against brute force on generated points (all coordinates made up)."""

import math
import random

from pyspark.sql import functions as F

from transitscope.operators import closest
from transitscope.operators.closest import nearest_of_many
from transitscope.operators.spatial import TargetStats, nearest, nearest_candidates, radius_candidates, radius_join


def _hav(a, b, c, d):
    sl = math.sin(math.radians(c - a) / 2)
    so = math.sin(math.radians(d - b) / 2)
    x = sl * sl + math.cos(math.radians(a)) * math.cos(math.radians(c)) * so * so
    x = min(max(x, 0.0), 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def _points(n, seed):
    rnd = random.Random(seed)
    pts = [(i, 40.6 + rnd.random() * 0.3, -74.1 + rnd.random() * 0.35) for i in range(n)]
    pts += [(n, 0.0, 0.0), (n + 1, 40.7, 179.99), (n + 2, 40.7, -179.99), (n + 3, float("nan"), -73.9)]
    return pts


def _targets(seed):
    rnd = random.Random(seed)
    t = [(j, round(40.65 + rnd.random() * 0.2, 6), round(-74.0 + rnd.random() * 0.2, 6)) for j in range(40)]
    t += [(40, 40.7, -179.995), (41, 40.75, -73.95), (42, 40.75, -73.95 + 1e-9)]
    return t


def test_radius_join_equals_brute_force(spark):
    pts, tg = _points(400, 1), _targets(2)
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    t = spark.createDataFrame(tg, "tid int, t_lat double, t_lon double")
    got = {(r["pid"], r["tid"]) for r in radius_join(p, t, 2.0).collect()}
    want = {(i, j) for i, a, b in pts for j, c, d in tg if not math.isnan(a) and _hav(a, b, c, d) < 2.0}
    assert got == want
    arr = radius_candidates(p, t, 2.0, out_col="near").select("pid", F.explode("near.tid").alias("tid"))
    assert {(r["pid"], r["tid"]) for r in arr.collect()} == want


def test_nearest_equals_brute_force_with_ties(spark):
    pts, tg = _points(400, 3), _targets(4)
    tg = tg + [(43, 40.75, -73.95)]  # an exact duplicate location: the smaller id must win
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    t = spark.createDataFrame(tg, "tid int, t_lat double, t_lon double")
    found = nearest(p, t, key_cols=["pid"], tie_cols=["tid"], out_col="n").collect()
    got = {r["pid"]: (r["n"]["tid"], r["n"]["km"]) if r["n"] else (None, None) for r in found}
    for i, a, b in pts:
        if math.isnan(a):
            assert got[i] == (None, None) or got[i][0] is None
            continue
        best = min((_hav(a, b, c, d), j) for j, c, d in tg)
        assert got[i][0] == best[1], (i, got[i], best)
        assert abs(got[i][1] - best[0]) < 1e-9


def test_radius_join_without_broadcast_equals_brute_force(spark):
    pts, tg = _points(300, 5), _targets(6)
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    t = spark.createDataFrame(tg, "tid int, t_lat double, t_lon double")
    stats = TargetStats(len(tg), max(abs(x[1]) for x in tg), broadcast=False)
    # Over the broadcast bound the join runs as a shuffled equi-join on the cell.
    got = {(r["pid"], r["tid"]) for r in radius_join(p, t, 1.5, stats=stats).collect()}
    want = {(i, j) for i, a, b in pts for j, c, d in tg if not math.isnan(a) and _hav(a, b, c, d) < 1.5}
    assert got == want


def test_nearest_among_many_targets_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(closest, "PLACES_PER_CELL", 2)
    pts = [*_points(300, 7), (900, None, -73.9), (901, -89.9, 10.0), (902, 40.75, -73.95), (902, 40.75, -73.95)]
    tg = [*_targets(8), (43, 40.75, -73.95), (44, None, 1.0), (45, float("nan"), 1.0)]
    tg += [(100 + i, 40.75 + i % 9 * 1e-3, -73.9 + i // 9 * 1e-3) for i in range(81)]
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    t = spark.createDataFrame(tg, "tid int, t_lat double, t_lon double")
    stats = TargetStats(len(tg), 41.0, broadcast=False)
    found = nearest(p, t, key_cols=["pid"], tie_cols=["tid"], out_col="n", stats=stats).collect()
    assert sorted(r["pid"] for r in found) == sorted(i for i, *_ in pts)
    got = {r["pid"]: r["n"] for r in found}
    tg = [x for x in tg if x[1] is not None and not math.isnan(x[1])]
    for i, a, b in pts:
        if a is None or math.isnan(a):
            assert got[i] is None
            continue
        best = min((_hav(a, b, c, d), j) for j, c, d in tg)
        assert got[i]["tid"] == best[1] and abs(got[i]["km"] - best[0]) < 1e-9


def test_nearest_among_many_targets_of_the_same_part(spark):
    p = spark.createDataFrame([(1, "a", 1.0, 1.0), (2, "b", 1.0, 1.0), (3, "c", 1.0, 1.0), (4, None, 1.0, 1.0)], "id int, m string, lat double, lon double")
    t = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 1.0), ("b", 1.0, 1.0), (None, 1.0, 1.0)], "m string, t_lat double, t_lon double")
    rows = nearest_of_many(p, t, tie_cols=["t_lat", "t_lon"], part="m").collect()
    assert {r["id"]: r["nearest"] and r["nearest"]["t_lon"] for r in rows} == {1: 2.0, 2: 1.0, 3: None, 4: None}
    none = nearest_of_many(p, t.limit(0), tie_cols=["t_lat", "t_lon"], part="m").collect()
    assert [r["nearest"] for r in none] == [None] * 4
    assert nearest_of_many(p.limit(0), t, tie_cols=["t_lat", "t_lon"], part="m").count() == 0


def test_nearest_compares_each_point_with_few_targets(spark):
    rnd = random.Random(9)
    tg = [(j, 40.7 + rnd.random() * 0.1, -74.0 + rnd.random() * 0.1) for j in range(100)]
    pts = [(i, 40.5 + rnd.random() * 0.4, -74.2 + rnd.random() * 0.4) for i in range(500)]
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    t = spark.createDataFrame(tg, "tid int, t_lat double, t_lon double")
    rows = nearest_candidates(p, t, tie_cols=["tid"], out_col="n").select("pid", "n.tid", "n.km").collect()
    assert len(rows) < 3 * len(pts)
    got = {}
    for r in rows:
        got[r["pid"]] = min(got.get(r["pid"], (math.inf, 0)), (r["km"], r["tid"]))
    assert all(got[i][1] == min((_hav(a, b, c, d), j) for j, c, d in tg)[1] for i, a, b in pts)
