"""Choosing new stops, one after another, by the demand that each adds.

Demand is folded to distinct places with their numbers of points, and every candidate's reach is
counted once. A choice takes only the points near it, so only candidates near it lose some: they
are recounted from the points just taken, and all others keep their count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import EARTH_RADIUS_KM, RADIUS_KM
from transitscope.functions.geo import haversine_km
from transitscope.operators.spatial import beyond_radius
from transitscope.operators.trips import point_weights

PLAN_SCHEMA = "rank int, lat double, lon double, n bigint, reached double"


def open_demand(points: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Distinct places (lat, lon, n) of the points that have no station under the radius."""
    targets = stations.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))
    return beyond_radius(point_weights(points), targets, radius_km).select("lat", "lon", "n")


def count_reached(cells: list[tuple[float, float]], radius_km: float):
    """For mapInArrow: points of places (lat, lon, n) under the radius from each of the cells, summed
    for all places of a task.

    Of the cells at one latitude, a place reaches those between two longitudes. It adds its
    points at the first one and takes them off behind the last one; running sums then give every
    cell's points. So the work for a place follows the rows of cells around it, not the cells.
    """
    at = np.array(sorted(cells)).reshape(-1, 2)
    lats, starts = np.unique(at[:, 0], return_index=True)
    ends = np.append(starts[1:], len(at))
    angle = radius_km / EARTH_RADIUS_KM
    reach = math.degrees(angle) * (1 + 1e-9)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros(len(at) + 1, np.int64)
        for batch in batches:
            lat, lon, n = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            order = np.argsort(lat)
            lat, lon, n = lat[order], lon[order], n[order]
            for row in range(*np.searchsorted(lats, (lat[:1] - reach, lat[-1:] + reach)).ravel()):
                a, b = np.searchsorted(lat, (lats[row] - reach, lats[row] + reach))
                apart = np.sin(np.radians(lat[a:b] - lats[row]) / 2) ** 2
                left = (math.sin(angle / 2) ** 2 - apart) / (np.cos(np.radians(lat[a:b])) * math.cos(math.radians(lats[row])))
                there = np.flatnonzero(left > 0)
                half = np.degrees(2 * np.arcsin(np.sqrt(np.minimum(left[there], 1))))
                places, weights, cells_here = lon[a:b][there], n[a:b][there], at[starts[row] : ends[row], 1]
                for turn in (0, -360, 360):
                    first = np.searchsorted(cells_here, places - half + turn, side="right")
                    behind = np.maximum(first, np.searchsorted(cells_here, places + half + turn))
                    size = len(cells_here) + 1
                    change = np.bincount(first, weights, size) - np.bincount(behind, weights, size)
                    steps[starts[row] : ends[row] + 1] += change.astype(np.int64)
        points = np.cumsum(steps)[:-1]
        found = np.flatnonzero(points)
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (at[:, 0], at[:, 1], points)], names=["lat", "lon", "n"])

    return count


def _reach(places: DataFrame, cells: list[tuple[float, float]], radius_km: float) -> dict[tuple[float, float], int]:
    """Points under the radius from each cell that has any."""
    counts = places.dropna(subset=["lat", "lon"]).mapInArrow(count_reached(cells, radius_km), "lat double, lon double, n bigint")
    return {(r["lat"], r["lon"]): r["n"] for r in counts.groupBy("lat", "lon").agg(F.sum("n").alias("n")).collect()}


def _near(lat: float, lon: float, radius_km: float) -> Column:
    """Under the radius from a place. The latitude test in front of it reaches the scan."""
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    return F.col("lat").between(lat - reach, lat + reach) & (haversine_km("lat", "lon", F.lit(lat), F.lit(lon)) < radius_km)


def plan_new_stops(places: DataFrame, cells: DataFrame, stops: int = 20, radius_km: float = RADIUS_KM) -> DataFrame:
    """(rank, lat, lon, n, reached): up to `stops` cell centers, each with the most points of `places`
    (lat, lon, n) under the radius that no earlier choice took; ties go to the smaller lat, then lon.

    `reached` is the share of all points taken so far. The plan ends early when no cell reaches an open
    point. The driver holds one count for each cell, and their number is bounded by the city's area.
    """
    spark = places.sparkSession
    # In order of latitude, a choice reads only the part of the table around it.
    places = storage.saved(places.select("lat", "lon", "n").sort("lat"), "open-demand")
    counts = _reach(places, [(r["lat"], r["lon"]) for r in cells.select("lat", "lon").distinct().collect()], radius_km)
    total = places.agg(F.sum("n")).first()[0]
    plan, chosen, reached = [], set(), 0
    while len(plan) < stops and counts:
        lat, lon = min(counts, key=lambda cell: (-counts[cell], cell))
        n = counts[lat, lon]
        if not n:
            break
        reached += n
        plan.append((len(plan) + 1, lat, lon, n, reached / total))
        lat_reach = math.degrees(2 * radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
        lon_reach = lat_reach / max(math.cos(math.radians(abs(lat) + lat_reach)), 1e-9)
        around = [cell for cell in counts if abs(cell[0] - lat) <= lat_reach and abs(cell[1] - lon) <= lon_reach]
        lost = places.where(_near(lat, lon, radius_km))
        for earlier in chosen & set(around):
            lost = lost.where(~_near(*earlier, radius_km))
        chosen.add((lat, lon))
        for cell, n_lost in _reach(lost, around, radius_km).items():
            counts[cell] -= n_lost
    return spark.createDataFrame(plan, PLAN_SCHEMA)
