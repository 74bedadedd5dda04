"""Spatial joins between a large point table and a small target table (sites, stations).

Spark plans a distance predicate as a nested-loop join, which compares every point with
every target. Here the plane is cut into grid cells instead:

* **Radius join.** Cells are at least one radius wide, so every target within the radius of
  a point lies in the point's 3x3 block of cells. Each target is copied into the nine cells
  around it, and points meet them through an equi-join on the cell, then an exact distance
  test. Only true neighbors and near misses are ever paired.
* **Nearest target.** Each cell carries an array of the targets in its 3x3 block. A point
  takes the closest of them; the answer is exact when that distance is below a proven lower
  bound on the distance to anything outside the block. The few points that fail the test
  (far from every target) are the only ones that look at the full target list, which is
  joined to them alone through a key that is null for every other row.

The target side is counted first. Within `BROADCAST_MAX_ROWS` it is broadcast, so the
point side is never shuffled; beyond it the joins fall back to shuffled equi-joins on the
cell, where adaptive execution splits skewed cells, and the nearest search compares cells
with cells (see closest.py).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitscope.config import BROADCAST_MAX_ROWS, EARTH_RADIUS_KM
from transitscope.functions.geo import cell_index, haversine_km, outside_block_km, radius_cell_sizes
from transitscope.operators.closest import nearest_of_many

_OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


@dataclass(frozen=True)
class TargetStats:
    rows: int
    max_abs_lat: float
    broadcast: bool


def target_stats(targets: DataFrame, lat: str, max_rows: int = BROADCAST_MAX_ROWS) -> TargetStats:
    """Size and latitude reach of the target side, from one aggregate over it."""
    row = targets.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col(lat))).alias("m")).first()
    n = int(row["n"])
    m = row["m"]
    m = 0.0 if m is None or (isinstance(m, float) and math.isnan(m)) else float(m)
    return TargetStats(n, min(m, 90.0), n <= max_rows)


def _maybe_broadcast(df: DataFrame, stats: TargetStats) -> DataFrame:
    return F.broadcast(df) if stats.broadcast else df


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows; otherwise unchanged,
    so the planner shuffles both sides instead. The count stops after `max_rows + 1` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _block_copies(targets: DataFrame, lat: str, lon: str, lat_cell: float, lon_cell: float) -> DataFrame:
    """Each target copied into the 3x3 cells around its own, with antimeridian copies.

    Adds columns _ci, _cj (the cell a point must be in to see this target).
    """
    shifts = F.array(
        F.lit(0.0),
        F.when(F.col(lon) + 2 * lon_cell >= 180.0, F.lit(-360.0)),
        F.when(F.col(lon) - 2 * lon_cell <= -180.0, F.lit(360.0)),
    )
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in _OFFSETS])
    return (
        targets.withColumn("_shift", F.explode(F.filter(shifts, lambda s: s.isNotNull())))
        .withColumn("_off", F.explode(offsets))
        .withColumn("_ci", cell_index(F.col(lat), lat_cell) + F.col("_off.di"))
        .withColumn("_cj", cell_index(F.col(lon) + F.col("_shift"), lon_cell) + F.col("_off.dj"))
        .drop("_shift", "_off")
    )


def radius_join(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    km_col: str = "km",
    stats: TargetStats | None = None,
) -> DataFrame:
    """All (point, target) pairs less than `radius_km` apart, with their distance.

    Point and target column names must not overlap. Points with null or NaN coordinates
    match nothing.
    """
    stats = stats or target_stats(targets, target_lat)
    keyed, index = _keyed_by_cell(points, targets, radius_km, stats, point_lat, point_lon, target_lat, target_lon)
    km = haversine_km(point_lat, point_lon, target_lat, target_lon)
    return (
        keyed.join(_maybe_broadcast(index, stats), ["_ci", "_cj"])
        .drop("_ci", "_cj")
        .withColumn(km_col, km)
        .filter(F.col(km_col) < F.lit(radius_km))
    )


def beyond_radius(points: DataFrame, targets: DataFrame, radius_km: float) -> DataFrame:
    """The rows of `points` (lat, lon and others) with no target (t_lat, t_lon) less than `radius_km` away.

    Points with null or NaN coordinates stay."""
    stats = target_stats(targets, "t_lat")
    keyed, index = _keyed_by_cell(points, targets, radius_km, stats, "lat", "lon", "t_lat", "t_lon")
    index = index.withColumnsRenamed({"_ci": "_ti", "_cj": "_tj"})
    near = haversine_km("lat", "lon", "t_lat", "t_lon") < F.lit(radius_km)
    same_cell = (F.col("_ci") == F.col("_ti")) & (F.col("_cj") == F.col("_tj"))
    return keyed.join(_maybe_broadcast(index, stats), same_cell & near, "left_anti").drop("_ci", "_cj")


def _keyed_by_cell(
    points: DataFrame, targets: DataFrame, radius_km: float, stats: TargetStats,
    point_lat: str, point_lon: str, target_lat: str, target_lon: str,
) -> tuple[DataFrame, DataFrame]:
    """Points with their cell (_ci, _cj), and each target once for every cell that may hold points near it."""
    reach = stats.max_abs_lat + math.degrees(radius_km / EARTH_RADIUS_KM)
    lat_cell, lon_cell = radius_cell_sizes(radius_km, reach)
    index = _block_copies(targets, target_lat, target_lon, lat_cell, lon_cell)
    keyed = points.withColumn("_ci", cell_index(F.col(point_lat), lat_cell)).withColumn(
        "_cj", cell_index(F.col(point_lon), lon_cell)
    )
    return keyed, index


def radius_candidates(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    *,
    point_lat: str = "lat",
    point_lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    out_col: str = "near",
    stats: TargetStats | None = None,
) -> DataFrame:
    """Adds `out_col`: the array of targets (structs of all target columns plus `km`) less
    than `radius_km` from each point, empty when none. One output row per input row."""
    stats = stats or target_stats(targets, target_lat)
    reach = stats.max_abs_lat + math.degrees(radius_km / EARTH_RADIUS_KM)
    lat_cell, lon_cell = radius_cell_sizes(radius_km, reach)
    tcols = targets.columns
    index = (
        _block_copies(targets, target_lat, target_lon, lat_cell, lon_cell)
        .groupBy("_ci", "_cj")
        .agg(F.collect_list(F.struct(*tcols)).alias("_cands"))
    )
    keyed = points.withColumn("_ci", cell_index(F.col(point_lat), lat_cell)).withColumn(
        "_cj", cell_index(F.col(point_lon), lon_cell)
    )
    plat, plon = F.col(point_lat), F.col(point_lon)

    def with_km(t: Column) -> Column:
        return F.struct(*[t[c].alias(c) for c in tcols], haversine_km(plat, plon, t[target_lat], t[target_lon]).alias("km"))

    near = F.filter(F.transform(F.coalesce(F.col("_cands"), F.array()), with_km), lambda t: t["km"] < F.lit(radius_km))
    return (
        keyed.join(_maybe_broadcast(index, stats), ["_ci", "_cj"], "left")
        .withColumn(out_col, near)
        .drop("_ci", "_cj", "_cands")
    )


def _cell_half_span_km(lat_cell: float, lon_cell: float) -> Column:
    """Upper bound on the distance from a cell's center to any point of the cell.

    Walking along the meridian and then along the parallel nearest the equator bounds the
    great-circle distance. Expects the column _ci (the cell's latitude index).
    """
    lo = F.col("_ci") * F.lit(lat_cell)
    hi = lo + F.lit(lat_cell)
    low_abs = F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    return F.lit(EARTH_RADIUS_KM) * (
        F.lit(math.radians(lat_cell) / 2) + F.cos(F.radians(low_abs)) * F.lit(math.radians(lon_cell) / 2)
    ) * F.lit(1 + 1e-9)


def lambda_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """haversine_km written so that each sine and cosine appears once.

    Lambdas run without generated code and without common-subexpression elimination, so
    this form is several times cheaper there; the value is the same formula.
    """
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    return F.aggregate(
        F.array(a),
        F.lit(0.0),
        lambda acc, x: acc + F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(F.least(x, F.lit(1.0))), F.sqrt(F.lit(1.0) - F.least(x, F.lit(1.0)))),
    )


# Reach of the candidate block around a cell, in cells.
_BLOCK_REACH = 3
# How often cells with a proven candidate list are halved each way at most.
_MOST_HALVINGS = 3


def _exact_cell_lists(
    targets: DataFrame, order: list[str], target_lat: str, target_lon: str, lat_cell: float, lon_cell: float
) -> DataFrame:
    """Per cell: a short candidate list that contains the nearest target of every point in
    the cell, for the cells where that can be proven from the block around the cell.

    With d1 the distance from the cell's center to its closest block target and h the cell's
    half span, every point of the cell has a target within d1 + h; when that is less than
    the distance from the cell to anything outside its block, the nearest target is in the
    block and within d1 + 2h of the center. Cells that fail the test are left to a coarser
    grid. All of this runs on the small side.
    """
    r = _BLOCK_REACH
    shifts = F.array(
        F.lit(0.0),
        F.when(F.col(target_lon) + (r + 1) * lon_cell >= 180.0, F.lit(-360.0)),
        F.when(F.col(target_lon) - (r + 1) * lon_cell <= -180.0, F.lit(360.0)),
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in range(-r, r + 1) for j in range(-r, r + 1)])
    copies = (
        targets.withColumn("_shift", F.explode(F.filter(shifts, lambda x: x.isNotNull())))
        .withColumn("_off", F.explode(offsets))
        .withColumn("_ci", cell_index(F.col(target_lat), lat_cell) + F.col("_off.di"))
        .withColumn("_cj", cell_index(F.col(target_lon) + F.col("_shift"), lon_cell) + F.col("_off.dj"))
    )
    c_lat = (F.col("_ci") + F.lit(0.5)) * F.lit(lat_cell)
    c_lon = (F.col("_cj") + F.lit(0.5)) * F.lit(lon_cell)
    # Distances from each cell's center are plain columns here, so they run in generated code.
    copies = copies.withColumn("_d", haversine_km(c_lat, c_lon, F.col(target_lat), F.col(target_lon)))
    tstruct = F.struct(*[F.col(c) for c in order])
    # The witness of a cell is the target nearest its center.
    witness = copies.groupBy("_ci", "_cj").agg(
        F.min("_d").alias("_d1"),
        F.min(F.struct(F.col("_d"), tstruct.alias("t"))).alias("_w"),
    )
    lat0, lon0 = F.col("_ci") * F.lit(lat_cell), F.col("_cj") * F.lit(lon_cell)
    lat1, lon1 = lat0 + F.lit(lat_cell), lon0 + F.lit(lon_cell)
    w_lat, w_lon = F.col("_w.t")[target_lat], F.col("_w.t")[target_lon]

    def lead(a, b) -> Column:
        return haversine_km(a, b, F.col(target_lat), F.col(target_lon)) - haversine_km(a, b, w_lat, w_lon)

    # The points closer to the witness W than to T form a hemisphere. A parallel edge of the
    # cell bulges at most `bulge` km off the great circle through its corners, and the
    # difference of two distances changes by at most twice a displacement, so T cannot be
    # nearest anywhere in the cell when every corner is closer to W by more than 2 * bulge.
    bulge = EARTH_RADIUS_KM * math.radians(lon_cell) ** 2 / 8.0
    margin = F.lit(2 * bulge + 1e-9)
    not_beaten = F.least(lead(lat0, lon0), lead(lat0, lon1), lead(lat1, lon0), lead(lat1, lon1)) <= margin
    half = _cell_half_span_km(lat_cell, lon_cell)
    far_lat = F.greatest(F.abs(F.col("_ci") * F.lit(lat_cell)), F.abs((F.col("_ci") + 1) * F.lit(lat_cell)))
    outside = _outside_reach_km(far_lat, lat_cell, lon_cell, r)
    limit = (F.col("_d1") + F.lit(2.0) * half) * F.lit(1 + 1e-9) + F.lit(1e-9)
    return (
        copies.join(witness, ["_ci", "_cj"])
        .filter(F.col("_d1") + half < outside * F.lit(1 - 1e-9))
        .filter((F.col("_d") <= limit) & not_beaten)
        .groupBy("_ci", "_cj")
        .agg(F.collect_list(tstruct).alias("_c"))
    )


def _parts_of_cell(lat_cell: float, lon_cell: float, halvings: int):
    """Cuts a cell with its candidates into 2**halvings parts each way: [i, j, place in the list] for
    each part and each candidate that may be nearest to some point of it."""
    parts = 2**halvings
    lat_part, lon_part = lat_cell / parts, lon_cell / parts
    # As in _exact_cell_lists, with the bulge of the smaller cells.
    margin = 2 * EARTH_RADIUS_KM * math.radians(lon_part) ** 2 / 8.0 + 1e-9
    diameter = 2 * EARTH_RADIUS_KM

    @F.pandas_udf("array<array<long>>")
    def cut(ci: pd.Series, cj: pd.Series, lats: pd.Series, lons: pd.Series) -> pd.Series:
        found = []
        for i, j, lat, lon in zip(ci, cj, lats, lons, strict=True):
            lat1, lon1 = (np.radians(np.asarray(x, float))[:, None, None] for x in (lat, lon))
            lat2 = np.radians((i * parts + np.arange(parts + 1)) * lat_part)[:, None]
            lon2 = np.radians((j * parts + np.arange(parts + 1)) * lon_part)
            a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
            km = diameter * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
            corners = np.stack([km[:, :-1, :-1], km[:, :-1, 1:], km[:, 1:, :-1], km[:, 1:, 1:]])
            witness = corners.sum(axis=0).argmin(axis=0)
            lead = corners - np.take_along_axis(corners, witness[None, None], axis=1)
            at, di, dj = np.nonzero(lead.min(axis=0) <= margin)
            found.append(np.stack([i * parts + di, j * parts + dj, at], axis=1).tolist())
        return pd.Series(found)

    return cut


def _outside_reach_km(lat: Column, lat_cell: float, lon_cell: float, reach: int) -> Column:
    """Lower bound on the distance from a point at latitude `lat` in a cell to anything
    outside the block of cells within `reach` of it (see outside_block_km)."""
    lat_bound = EARTH_RADIUS_KM * math.radians(reach * lat_cell)
    band = F.least(F.abs(lat) + F.lit((reach + 1) * lat_cell), F.lit(90.0))
    half_angle = min(reach * lon_cell, 180.0)
    s = F.cos(F.radians(band)) * F.lit(math.sin(math.radians(half_angle) / 2.0))
    lon_bound = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(s, F.lit(1.0)))
    return F.least(F.lit(lat_bound), lon_bound)


def nearest_candidates(
    points: DataFrame,
    targets: DataFrame,
    *,
    tie_cols: list[str],
    point_lat: str = "lat",
    point_lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    out_col: str = "nearest",
    levels_km: tuple[float, ...] = (1.0, 24.0),
    stats: TargetStats | None = None,
    few_points: bool = False,
) -> DataFrame:
    """Point rows paired with a short list of candidate targets, one row per candidate.

    `out_col` is struct(km, *target columns) with `tie_cols` first, so the minimum of
    `out_col` over a point's rows is its nearest target, ties going to the smallest
    `tie_cols`. Callers take that minimum grouped by their own point key, which lets one
    aggregation both pick the nearest target and do the caller's counting.

    A point looks up its cell's proven candidate list (see _exact_cell_lists) on the finest
    grid that has one. The cells are cut into parts with shorter lists, mostly of one target,
    as far as a broadcast holds them; points with none (far from every target) are compared with the full
    target list. Each lookup is a broadcast hash join whose key is null for points already
    served, and distances are computed in generated code on the joined rows. Points with
    null or NaN coordinates get a single row with a null `out_col`.

    With `few_points` (a short fixed list such as the proposed sites) the grids are skipped
    and each point is compared with the full target list in one expression.
    """
    stats = stats or target_stats(targets, target_lat)
    if not stats.broadcast:
        raise ValueError(
            f"nearest search needs a target side of at most {BROADCAST_MAX_ROWS} rows; got {stats.rows}"
        )
    tcols = targets.columns
    order = list(tie_cols) + [c for c in tcols if c not in tie_cols]
    plat, plon = F.col(point_lat), F.col(point_lon)
    valid = plat.isNotNull() & plon.isNotNull() & ~F.isnan(plat) & ~F.isnan(plon)

    t_type = StructType([targets.schema[c] for c in order])
    df = points.withColumn("_t", F.lit(None).cast(t_type))
    room = BROADCAST_MAX_ROWS / ((2 * _BLOCK_REACH + 1) ** 2 * max(stats.rows, 1))
    halvings = min(_MOST_HALVINGS, int(math.log(max(room, 1.0), 4)))
    for level, cell_km in enumerate(() if few_points else levels_km):
        lat_cell, lon_cell = radius_cell_sizes(cell_km, stats.max_abs_lat)
        ci, cj, t = f"_ci{level}", f"_cj{level}", f"_t{level}"
        lists = _exact_cell_lists(targets, order, target_lat, target_lon, lat_cell, lon_cell)
        cut = _parts_of_cell(lat_cell, lon_cell, halvings)
        lists = lists.select("_c", F.explode(cut("_ci", "_cj", f"_c.{target_lat}", f"_c.{target_lon}")).alias("_p")).select(
            F.get("_p", 0).alias(ci), F.get("_p", 1).alias(cj), F.get("_c", F.get("_p", 2).cast("int")).alias(t)
        )
        lat_cell, lon_cell = lat_cell / 2**halvings, lon_cell / 2**halvings
        pending = valid & F.col("_t").isNull()
        df = (
            df.withColumn(ci, F.when(pending, cell_index(plat, lat_cell)))
            .withColumn(cj, F.when(pending, cell_index(plon, lon_cell)))
            .join(F.broadcast(lists), [ci, cj], "left")
            .withColumn("_t", F.coalesce(F.col("_t"), F.col(t)))
            .drop(ci, cj, t)
        )
    packed = F.struct(*[F.col(c) for c in order])
    everything = targets.agg(F.collect_list(packed).alias("_all"), F.min(F.lit(0)).alias("_kx"))
    fallback = F.array_min(
        F.transform(
            F.col("_all"),
            lambda t: F.struct(lambda_km(plat, plon, t[target_lat], t[target_lon]).alias("km"), *[t[c].alias(c) for c in order]),
        )
    )
    direct = F.struct(
        haversine_km(plat, plon, F.col("_t")[target_lat], F.col("_t")[target_lon]).alias("km"),
        *[F.col("_t")[c].alias(c) for c in order],
    )
    return (
        df.withColumn("_kx", F.when(valid & F.col("_t").isNull(), F.lit(0)))
        .join(F.broadcast(everything), "_kx", "left")
        .withColumn(
            out_col,
            F.when(F.col("_t").isNotNull(), direct).when(F.col("_kx").isNotNull(), fallback),
        )
        .drop("_t", "_kx", "_all")
    )


# A candidate is packed into one exact decimal: the distance in units of 1e-15 km, then
# the target's rank in tie order. Its minimum is the nearest target with ties to the lower
# rank, and min over a decimal runs as a hash aggregate (a struct would force a sort).
_RANK_SPAN = 1 << 21
_KM_UNIT = 1e15


def ranked_targets(targets: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Targets numbered 0.. in `tie_cols` order (column _rank).

    The target side is bounded by the broadcast check, so one ordered window is cheap."""
    return targets.withColumn("_rank", (F.row_number().over(Window.orderBy(*tie_cols)) - 1).cast("int"))


def packed_candidate(cand: Column) -> Column:
    """The decimal key of a candidate struct with fields km and _rank."""
    km = F.floor(cand["km"] * F.lit(_KM_UNIT)).cast("decimal(38,0)")
    return km * F.lit(_RANK_SPAN).cast("decimal(38,0)") + cand["_rank"].cast("decimal(38,0)")


def unpacked_rank(key: Column) -> Column:
    return (key % F.lit(_RANK_SPAN).cast("decimal(38,0)")).cast("int")


def attach_target(df: DataFrame, ranked: DataFrame, key: str, km: str, out_col: str) -> DataFrame:
    """Replace the packed `key` and the distance `km` by out_col = struct(km, *target cols)."""
    tcols = [c for c in ranked.columns if c != "_rank"]
    side = ranked.select(F.col("_rank").alias(f"{out_col}_rank"), F.struct(*tcols).alias(f"{out_col}_t"))
    joined = df.withColumn(f"{out_col}_rank", unpacked_rank(F.col(key))).join(F.broadcast(side), f"{out_col}_rank", "left")
    value = F.struct(F.col(km).alias("km"), *[F.col(f"{out_col}_t")[c].alias(c) for c in tcols])
    return joined.withColumn(out_col, F.when(F.col(key).isNotNull(), value)).drop(key, km, f"{out_col}_rank", f"{out_col}_t")


def nearest(
    points: DataFrame,
    targets: DataFrame,
    *,
    key_cols: list[str],
    tie_cols: list[str],
    point_lat: str = "lat",
    point_lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    out_col: str = "nearest",
    stats: TargetStats | None = None,
    few_points: bool = False,
) -> DataFrame:
    """key_cols plus `out_col` = struct(km, *target columns) of each point's nearest target.

    `key_cols` must identify a point row; ties on distance go to the smallest `tie_cols`.
    One hash aggregation keyed by the point picks the winner; see nearest_candidates. Targets too
    many for a broadcast are searched by nearest_of_many.
    """
    # Check the size first: the tie-order window below runs in one task.
    stats = stats or target_stats(targets, target_lat)
    cols = list(dict.fromkeys(list(key_cols) + [point_lat, point_lon]))
    if not stats.broadcast:
        places = {"point_lat": point_lat, "point_lon": point_lon, "target_lat": target_lat, "target_lon": target_lon}
        return nearest_of_many(points.select(*cols), targets, tie_cols=tie_cols, out_col=out_col, **places).select(*key_cols, out_col)
    ranked = ranked_targets(targets, tie_cols)
    cands = nearest_candidates(
        points.select(*cols),
        ranked.select("_rank", target_lat, target_lon),
        tie_cols=["_rank"],
        point_lat=point_lat,
        point_lon=point_lon,
        target_lat=target_lat,
        target_lon=target_lon,
        out_col="_c",
        stats=stats,
        few_points=few_points,
    )
    best = cands.groupBy(*key_cols).agg(
        F.min(packed_candidate(F.col("_c"))).alias("_k"), F.min("_c.km").alias("_km")
    )
    return attach_target(best, ranked, "_k", "_km", out_col)
