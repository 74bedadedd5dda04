"""k-means on generated blobs and the repeatable fixed-start rounds (points made up)."""

import random

import pyarrow as pa

from transitscope.operators import cluster
from transitscope.operators.cluster import clustering_cost, fit_hotspots, lloyd_rounds


def _blobs(spark, n=300):
    rnd = random.Random(7)
    centers = [(40.60, -74.00), (40.70, -73.80), (40.85, -73.95)]
    rows = []
    for k, (a, b) in enumerate(centers):
        for i in range(n):
            rows.append(("s", f"f{k}", i, "start", a + rnd.gauss(0, 0.003), b + rnd.gauss(0, 0.003)))
    return spark.createDataFrame(rows, "source string, file_name string, line_no bigint, side string, lat double, lon double"), centers


def test_kmeans_recovers_blobs(spark):
    pts, centers = _blobs(spark)
    got = sorted((r["lat"], r["lon"]) for r in fit_hotspots(pts, 3, 20).collect())
    for (a, b), (c, d) in zip(sorted(centers), got):
        assert abs(a - c) < 0.002 and abs(b - d) < 0.002


def test_kmeans_returns_at_most_k(spark):
    pts, _ = _blobs(spark, 2)
    assert fit_hotspots(pts.limit(2), 5, 10).count() <= 5
    assert fit_hotspots(pts.limit(0), 5, 10).count() == 0


def test_lloyd_rounds_do_not_depend_on_partitioning(spark):
    pts, _ = _blobs(spark)
    start = [(0, 40.65, -74.0), (1, 40.72, -73.85), (2, 40.8, -73.9), (3, 10.0, 10.0)]
    a = sorted(tuple(r) for r in lloyd_rounds(pts.repartition(1), start, 5).collect())
    b = sorted(tuple(r) for r in lloyd_rounds(pts.repartition(7), start, 5).collect())
    assert a == b
    assert a[3] == (3, 10.0, 10.0, 0)  # an empty center stays where it is
    assert sum(r[3] for r in a) == pts.count()


def test_cost_is_zero_at_the_points(spark):
    pts = spark.createDataFrame([(40.7, -73.9), (40.8, -73.8)], "lat double, lon double")
    row = clustering_cost(pts, [(0, 40.7, -73.9), (1, 40.8, -73.8)]).first()
    assert row["points"] == 2 and row["cost"] == 0.0


def test_weighted_fit_matches_repeated_points(spark):
    from transitscope.operators.trips import point_weights

    pts, centers = _blobs(spark, 100)
    repeated = pts.unionByName(pts).unionByName(pts)
    weighted = sorted((r["lat"], r["lon"]) for r in fit_hotspots(point_weights(repeated), 3, 20, weight_col="n").collect())
    for (a, b), (c, d) in zip(sorted(centers), weighted):
        assert abs(a - c) < 0.002 and abs(b - d) < 0.002


def test_points_of_a_saved_table_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(cluster, "POINTS_PER_TASK", 100)
    points = spark.range(1000).selectExpr("id / 1000 AS lat", "id / 500 AS lon").coalesce(1)
    dealt = cluster.dealt(points)
    assert dealt.rdd.getNumPartitions() == 10 and sorted(dealt.collect()) == sorted(points.collect())
    assert cluster.dealt(points.limit(100)).rdd.getNumPartitions() == 1


def test_hotspot_choice_fits_cells_where_they_hide_little(spark, monkeypatch):
    fitted = []
    fit = cluster.fit_hotspots
    monkeypatch.setattr(cluster, "fit_hotspots", lambda points, *more: fitted.append(points.count()) or fit(points, *more))
    # Three crowds, and the same ones a thousand times smaller.
    place = "(id % 3) + (id div 3 % 20) / 10000 AS lat", "(id div 60) / 10000 AS lon", "2L AS n"
    wide = spark.range(1200).selectExpr(*place)
    for scale, k, few in ((1.0, 2, True), (0.001, 2, False)):
        weights = wide.selectExpr(f"lat * {scale} AS lat", f"lon * {scale} AS lon", "n")
        fitted.clear()
        rows = cluster.hotspot_choice(weights, k, cells=cluster.summary(weights)).collect()
        assert sum(r["n"] for r in rows) == 2400
        assert abs(rows[0]["cost"] / scale**2 - 400) < 4
        assert (max(fitted) < 1200) == few


def test_a_task_sends_one_exact_sum_for_each_center_with_points():
    points = {"lat": [40.6, 40.7, 40.8], "lon": [-74.0] * 3, "lat_micro": [40600000, 40700000, 40800000],
              "lat_rest": [1, 2, 3], "lon_micro": [-74000000] * 3, "lon_rest": [0] * 3}
    batch = pa.RecordBatch.from_pydict(points)
    centers = [(4, 40.6, -74.0), (5, 40.75, -74.0), (6, 40.75, -74.0), (7, 10.0, 10.0)]
    [sums] = cluster._sums_by_center(centers)(cluster._packed([batch, batch]))
    assert [tuple(r.values()) for r in sums.to_pylist()] == [
        (4, 81200000, 2, -148000000, 0, 2), (5, 163000000, 10, -296000000, 0, 4)]


def test_first_centers_are_sought_among_cells_and_moved_by_all_points(spark, monkeypatch):
    pts, centers = _blobs(spark, 3000)
    seen = []
    monkeypatch.setattr(cluster, "fit_hotspots", lambda table, *args: seen.append(table.count()) or fit_hotspots(table, *args))
    got = sorted((r["lat"], r["lon"]) for r in cluster.fit_all_points(pts, 3, 10).collect())
    assert len(seen) == 1 and seen[0] < pts.count() / 4
    means = pts.groupBy("file_name").agg({"lat": "avg", "lon": "avg"}).collect()
    for a, b in zip(sorted((r["avg(lat)"], r["avg(lon)"]) for r in means), got, strict=True):
        assert abs(a[0] - b[0]) < 1e-9 and abs(a[1] - b[1]) < 1e-9
