"""Demand hotspots by k-means on trip endpoints.

Clustering uses Euclidean distance on plain (lat, lon) degrees. `fit_hotspots` runs
Spark MLlib's k-means (k-means|| start, distributed Lloyd iterations). `lloyd_rounds` runs
Lloyd's iterations from given centers as DataFrame aggregates; its sums are exact decimals,
so the result does not depend on partitioning or row order. Only the k centers ever reach
the driver, once per round, as in MLlib itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import CITY_BOX, PRESETS, Box
from transitscope.functions.geo import haversine_km, in_box, sq_deg_dist
from transitscope.operators.spatial import nearest
from transitscope.operators.trips import build_points

CENTER_SCHEMA = "cluster_id int, lat double, lon double"
DEFAULT_SEED = 20180501
#: Points of a saved table that one task of a fit holds.
POINTS_PER_TASK = 1 << 20
#: Cell size in degrees of a summary, and the cost that its cells may hide, as a share of all.
SUMMARY_CELL_DEG, HIDDEN_COST = 0.001, 0.05
#: What a round adds up for each center.
SUMS = ["lat_micro", "lat_rest", "lon_micro", "lon_rest", "n"]


def dealt(points: DataFrame) -> DataFrame:
    """The points of a saved table in parts of at most about POINTS_PER_TASK. A small file can hold very
    many points, and k-means keeps each part in memory at a multiple of its size on disk."""
    parts = -(-points.count() // POINTS_PER_TASK)
    return points.select("lat", "lon").repartition(parts) if parts > 1 else points


def fit_hotspots(
    points: DataFrame,
    k: int,
    max_iter: int,
    seed: int = DEFAULT_SEED,
    weight_col: str | None = None,
) -> DataFrame:
    """k-means centers of (lat, lon) as (cluster_id, lat, lon), ids in (lat, lon) order.

    With `weight_col`, each row counts that many times (see point_weights): the objective
    is the same and the input can be much smaller. Fewer than k centers come back when the
    points have fewer distinct locations; no points give no centers.
    """
    spark = points.sparkSession
    cols = ["lat", "lon"] + ([weight_col] if weight_col else [])
    data = points.select(*cols).filter(~F.isnan("lat") & ~F.isnan("lon"))
    # k-means passes over its input many times; keep the features (spilling to disk when
    # needed) so the emptiness check and every iteration share one computation of them.
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(data).select(
        "features", *([weight_col] if weight_col else [])
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not features.take(1):
            return spark.createDataFrame([], CENTER_SCHEMA)
        km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features")
        if weight_col:
            km = km.setWeightCol(weight_col)
        model = km.fit(features)
    finally:
        features.unpersist()
    centers = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    rows = [(i, lat, lon) for i, (lat, lon) in enumerate(centers)]
    return spark.createDataFrame(rows, CENTER_SCHEMA)


def preset_points(trips: DataFrame, preset: str, box: Box = CITY_BOX) -> DataFrame:
    """The clustering input of a named preset (see config.PRESETS)."""
    p = PRESETS[preset]
    return build_points(trips, box if p.in_box else None, sources=p.sources, sides=p.sides)


def hotspots(trips: DataFrame, preset: str, seed: int = DEFAULT_SEED) -> DataFrame:
    p = PRESETS[preset]
    points = preset_points(trips, preset)
    if p.in_box:
        return fit_all_points(storage.saved(points.select("lat", "lon"), "points"), p.k, p.max_iter, seed)
    return fit_hotspots(points, p.k, p.max_iter, seed)


def _nearest_center(centers: list[tuple[int, float, float]]) -> Column:
    """struct(d2, cluster_id) of the center nearest (lat, lon) in squared degrees; ties to the
    smaller cluster_id. The k centers are literals, so this is one generated expression."""
    opts = [
        F.struct(sq_deg_dist("lat", "lon", F.lit(lat), F.lit(lon)).alias("d2"), F.lit(cid).alias("cluster_id"))
        for cid, lat, lon in centers
    ]
    return opts[0] if len(opts) == 1 else F.least(*opts)


def lloyd_rounds(points: DataFrame, start: list[tuple[int, float, float]], rounds: int = 10) -> DataFrame:
    """Lloyd's iterations from the given centers: (cluster_id, lat, lon, n).

    Each round assigns every point to its nearest center (squared degrees, ties to the
    smaller id) and moves each center with points to their mean; an empty center stays.
    `n` counts the points of the last round's assignment. A mean is an exact sum to twelve
    decimals, rounded once to a double and divided by the count, so it is the same for any
    partitioning or order of the points.
    """
    spark = points.sparkSession
    centers = sorted((int(c), float(a), float(b)) for c, a, b in start)
    if not centers:
        return spark.createDataFrame([], CENTER_SCHEMA + ", n bigint")
    # The rounds scan the points ten times: write them once, with the whole numbers to sum.
    pts = points.select("lat", "lon", *_parts("lat"), *_parts("lon"))
    pts = storage.saved(pts.mapInArrow(_packed, ", ".join(f"{c} binary" for c in pts.columns)), "round-points")
    counts: dict[int, int] = {}
    for _ in range(rounds):
        parts = pts.mapInArrow(_sums_by_center(centers), ", ".join(f"{c} bigint" for c in ["cluster_id", *SUMS]))
        rows = parts.groupBy("cluster_id").agg(*[F.sum(c).alias(c) for c in SUMS]).collect()
        found = {r["cluster_id"]: r for r in rows}
        counts = {cid: r["n"] for cid, r in found.items()}
        centers = [
            (cid, _mean(found[cid], "lat"), _mean(found[cid], "lon")) if cid in found else (cid, lat, lon)
            for cid, lat, lon in centers
        ]
    rows = [(cid, lat, lon, int(counts.get(cid, 0))) for cid, lat, lon in centers]
    return spark.createDataFrame(rows, CENTER_SCHEMA + ", n bigint")


def _parts(c: str) -> list[Column]:
    """A coordinate to twelve decimals as two whole numbers: millionths of a degree, and millionths of
    those. Unlike decimals they are summed without an object for each point, and no sum overflows."""
    units = (F.col(c).cast("decimal(38,12)") * F.lit(10**12)).cast("long")
    micro = (units / F.lit(10**6)).cast("long")
    return [micro.alias(f"{c}_micro"), (units - micro * F.lit(10**6)).alias(f"{c}_rest")]


def _mean(sums: Row, c: str) -> float:
    return (sums[f"{c}_micro"] * 10**6 + sums[f"{c}_rest"]) / 10**12 / sums["n"]


def _packed(batches):
    """Each batch of points as one row of arrays, which every round reads without a step for each point."""
    for batch in batches:
        if batch.num_rows:
            columns = {c: [batch[c].to_numpy(zero_copy_only=False).tobytes()] for c in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([(c, pa.binary()) for c in columns]))


def _unpacked(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {
                c: np.frombuffer(batch[c][i].as_buffer(), np.float64 if c in ("lat", "lon") else np.int64)
                for c in batch.schema.names
            }


def _sums_by_center(centers: list[tuple[int, float, float]]):
    """For the packed points of a task: SUMS over those nearest to each center, ties to the first in the list."""

    def sums(batches):
        total = np.zeros((len(SUMS), len(centers)), np.int64)
        for batch in _unpacked(batches):
            lat, lon = batch["lat"], batch["lon"]
            nearest_one, least = np.zeros(len(lat), np.int64), np.full(len(lat), np.inf)
            for i, (_, c_lat, c_lon) in enumerate(centers):
                d2 = (lat - c_lat) * (lat - c_lat) + (lon - c_lon) * (lon - c_lon)
                nearest_one[d2 < least] = i
                np.fmin(d2, least, out=least)
            for row, c in zip(total, SUMS, strict=True):
                # Exact: a batch's sums of whole numbers stay far below 2**53.
                weights = None if c == "n" else batch[c]
                row += np.bincount(nearest_one, weights, len(centers)).astype(np.int64)
        used = total[-1] > 0
        ids = np.array([cid for cid, _, _ in centers])[used]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, *total[:, used])], ["cluster_id", *SUMS])

    return sums


def fit_all_points(points: DataFrame, k: int, max_iter: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """fit_hotspots for a saved table of very many points inside the city box.

    The search for good first centers takes dozens of passes; it is made on a summary, whose size the
    box bounds. From there, up to `max_iter` exact rounds pass over all points.
    """
    cells = storage.saved(summary(points.select("lat", "lon", F.lit(1).alias("n"))), "point-cells")
    start = [tuple(r) for r in fit_hotspots(cells, k, max_iter, seed, "n").collect()]
    if len(start) < k:  # fewer cells than centers, but perhaps not fewer points
        return fit_hotspots(dealt(points), k, max_iter, seed)
    centers = sorted((r["lat"], r["lon"]) for r in lloyd_rounds(points, start, max_iter).collect())
    return points.sparkSession.createDataFrame([(i, *c) for i, c in enumerate(centers)], CENTER_SCHEMA)


def summary(weights: DataFrame) -> DataFrame:
    """Weighted coordinates (lat, lon, n) as one row for each grid cell: the mean of its points and their number."""
    cell = [F.floor(F.col(c) / F.lit(SUMMARY_CELL_DEG)) for c in ("lat", "lon")]
    means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("lat", "lon")]
    return weights.groupBy(*[c.alias(f"_c{i}") for i, c in enumerate(cell)]).agg(*means, F.sum("n").alias("n")).select("lat", "lon", "n")


def _counts_and_cost(weights: DataFrame, centers: list[tuple[int, float, float]]) -> tuple[dict[int, int], float]:
    """Points nearest to each center, and the cost of all."""
    sums = (
        weights.select(_nearest_center(centers).alias("c"), "n")
        .groupBy("c.cluster_id")
        .agg(F.sum("n").alias("n"), F.sum(F.col("c.d2") * F.col("n")).alias("cost"))
        .collect()
    )
    return {r["cluster_id"]: r["n"] for r in sums}, float(sum(r["cost"] for r in sums))


def hotspot_choice(
    weights: DataFrame, k: int, max_iter: int = 10, starts: int = 3, seed: int = DEFAULT_SEED, cells: DataFrame | None = None
) -> DataFrame:
    """k centers of weighted coordinates (lat, lon, n), with the points nearest to each and the cost
    of all: (k, cluster_id, lat, lon, n, cost). The cheapest fit of several starts is taken.

    With at most k coordinates, each is a center. Where a fit returns fewer centers than k, the
    coordinates farthest from them join. The driver holds k rows.

    With `cells`, the summary of the weights, the fits pass over the cells only; counts and cost still
    come from all coordinates. Where points lie so close together that the cells could hide a
    noticeable part of the cost, the coordinates themselves are fitted.
    """
    spark = weights.sparkSession
    schema = "k int, cluster_id int, lat double, lon double, n bigint, cost double"
    places = [(r["lat"], r["lon"]) for r in weights.select("lat", "lon").limit(k + 1).collect()]
    if not places:
        return spark.createDataFrame([], schema)
    if len(places) <= k:
        best = [(i, *c) for i, c in enumerate(sorted(places))]
    else:
        for table in (weights,) if cells is None else (cells, weights):
            fits = []
            for start in range(starts):
                centers = [(r["lat"], r["lon"]) for r in fit_hotspots(table, k, max_iter, seed + start, "n").collect()]
                if len(centers) < k:
                    centers += _farthest(weights, centers, k - len(centers))
                numbered = [(i, *c) for i, c in enumerate(sorted(centers))]
                counts, cost = _counts_and_cost(table, numbered)
                fits.append((cost, numbered, sum(counts.values())))
            cost, best, points = min(fits)
            # No point is farther than half a cell from the middle of its cell, either way.
            if points * SUMMARY_CELL_DEG**2 / 2 <= HIDDEN_COST * cost:
                break
    counts, cost = _counts_and_cost(weights, best)
    return spark.createDataFrame([(k, i, lat, lon, counts.get(i, 0), cost) for i, lat, lon in best], schema)


def _farthest(places: DataFrame, centers: list[tuple[float, float]], count: int) -> list[tuple[float, float]]:
    away = _nearest_center([(i, *c) for i, c in enumerate(centers)])["d2"]
    rows = places.select("lat", "lon", away.alias("d2")).filter("d2 > 0").orderBy(F.desc("d2"), "lat", "lon").limit(count)
    return [(r["lat"], r["lon"]) for r in rows.collect()]


def sites_in_box(sites: DataFrame, box: Box = CITY_BOX) -> list[tuple[int, float, float]]:
    """The proposed sites strictly inside the box, as start centers (a short fixed list)."""
    rows = sites.filter(in_box("lat", "lon", box)).select("site_id", "lat", "lon").collect()
    return [(r["site_id"], r["lat"], r["lon"]) for r in rows]


def clustering_cost(points: DataFrame, centers: list[tuple[int, float, float]]) -> DataFrame:
    """points and the k-means objective: squared degrees to the nearest center, summed."""
    if not centers:
        return points.agg(F.count(F.lit(1)).alias("points"), F.lit(None).cast("double").alias("cost"))
    return points.select(_nearest_center(centers)["d2"].alias("d2")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("d2").alias("cost")
    )


def cluster_sizes(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: points whose nearest site (great-circle, ties to the smaller id) it is,
    and their mean distance. Every site gets a row. `points` carries file_name, line_no, side."""
    targets = sites.select(F.col("site_id").alias("t_site_id"), F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))
    found = nearest(
        points, targets, key_cols=["file_name", "line_no", "side"], tie_cols=["t_site_id"], out_col="_n",
    )
    sizes = found.groupBy(F.col("_n.t_site_id").alias("site_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_n.km").alias("mean_km")
    )
    return sites.select("site_id").join(sizes, "site_id", "left").select(
        "site_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_km"
    )


__all__ = [
    "fit_hotspots", "preset_points", "hotspots", "lloyd_rounds", "sites_in_box",
    "clustering_cost", "cluster_sizes", "haversine_km", "hotspot_choice", "summary", "dealt", "fit_all_points",
]
