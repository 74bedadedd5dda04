"""Nearest target where both sides may hold any number of rows.

Cells of points are compared with cells of targets, from one cell that holds everything down to
cells with a few targets each. A cell of points keeps only the target cells that can hold the
nearest target of one of its points, judged by the distance of the cells' centers; the next step
compares their quarters. Places far from every target thus keep as few cells as others, and no
side has to fit in one task. Many rows at one place count as one until the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitscope.config import EARTH_RADIUS_KM
from transitscope.functions.geo import haversine_km
from transitscope.storage import saved

#: Cells are quartered until none holds more different places of targets, or until they are as
#: small as coordinates are exact.
PLACES_PER_CELL, DEEPEST = 16, 44


class Quarters:
    """A square that holds all places, in degrees, and its quarters, their quarters and so on."""

    def __init__(self, south: float, west: float, north: float, east: float):
        self.south, self.west = south, west
        self.side = max(north - south, east - west, 1e-6) * (1 + 1e-9)
        ends = south, south + self.side
        self.widest = 1.0 if ends[0] <= 0 <= ends[1] else max(abs(math.cos(math.radians(e))) for e in ends)

    def cell(self, depth: int) -> list[Column]:
        """The cell (i, j) of a place (lat, lon). Halving i and j gives the cell around it."""
        places = ("i", F.col("lat") - F.lit(self.south)), ("j", F.col("lon") - F.lit(self.west))
        return [F.floor(x / F.lit(self.side) * F.lit(2.0**depth)).cast("long").alias(name) for name, x in places]

    def center(self, i: str, j: str, depth: int) -> tuple[Column, Column]:
        step = F.lit(self.side / 2**depth)
        return F.lit(self.south) + (F.col(i) + 0.5) * step, F.lit(self.west) + (F.col(j) + 0.5) * step

    def reach_km(self, depth: int) -> float:
        """No place of a cell is farther from its center."""
        quarter = math.radians(self.side / 2**depth) / 4
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, quarter * math.hypot(1.0, self.widest))) * (1 + 1e-9)


def _closer(near: DataFrame, own: DataFrame, theirs: DataFrame, square: Quarters, depth: int) -> DataFrame:
    """The pairs of cells (i, j) and (ti, tj) that are left after one more quartering."""
    around = [F.shiftright(c, 1).alias(f"{c}_up") for c in ("i", "j")]
    mine = own.select("part", *square.cell(depth)).distinct().select("*", *around)
    other = theirs.select("part", *square.cell(depth)).distinct().select("*", *around).toDF("part", "ti", "tj", "ti_up", "tj_up")
    near = near.toDF("part", "i_up", "j_up", "ti_up", "tj_up")
    pairs = near.join(other, ["part", "ti_up", "tj_up"]).join(mine, ["part", "i_up", "j_up"])
    km = haversine_km(*square.center("i", "j", depth), *square.center("ti", "tj", depth))
    least = F.min("km").over(Window.partitionBy("part", "i_up", "j_up", "i", "j"))
    # A target in the closest cell is at most two reaches farther than the centers are apart; one
    # in another cell is at most two reaches closer.
    kept = pairs.withColumn("km", km).withColumn("least", least).where(F.col("km") <= F.col("least") + 4 * square.reach_km(depth) + 1e-6)
    return kept.select("part", "i", "j", "ti", "tj")


def nearest_of_many(
    points: DataFrame,
    targets: DataFrame,
    *,
    tie_cols: list[str],
    part: str | None = None,
    point_lat: str = "lat",
    point_lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    out_col: str = "nearest",
) -> DataFrame:
    """All rows and columns of `points`, and `out_col` = struct(km, *target columns) of the nearest target.

    With `part`, a column of both sides, only targets of a point's own part count. Ties go to the
    smallest `tie_cols`. `out_col` is null where the part has no target and where the point's part
    or a coordinate is null or NaN; such targets are left out.
    """
    group = F.lit(0) if part is None else F.col(part)

    def placed(df: DataFrame, lat: str, lon: str, *more: Column) -> DataFrame:
        df = df.select(group.alias("part"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"), *more)
        return df.where("part IS NOT NULL AND NOT isnan(coalesce(lat, double('NaN'))) AND NOT isnan(coalesce(lon, double('NaN')))")

    order = [*tie_cols, *[c for c in targets.columns if c not in tie_cols]]
    own = saved(placed(points, point_lat, point_lon).distinct(), "point-places")
    theirs = placed(targets, target_lat, target_lon, F.struct(*order).alias("target"))
    theirs = saved(theirs.groupBy("part", "lat", "lon").agg(F.min("target").alias("target")), "target-places")

    ends = own.select("lat", "lon").union(theirs.select("lat", "lon")).agg(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon"))
    square = Quarters(*[x or 0.0 for x in ends.first()])
    near = own.select("part").distinct().join(theirs.select("part").distinct(), "part")
    near = near.select("part", *[F.lit(0).cast("long").alias(c) for c in ("i", "j", "ti", "tj")])
    depth = 0
    while depth < DEEPEST:
        crowd = theirs.groupBy("part", *square.cell(depth)).count().agg(F.max("count")).first()[0] or 0
        if crowd <= PLACES_PER_CELL:
            break
        depth += 1
        near = saved(_closer(near, own, theirs, square, depth), "near-cells")

    few = theirs.select("part", *square.cell(depth), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "target")
    few = near.join(few.withColumnsRenamed({"i": "ti", "j": "tj"}), ["part", "ti", "tj"]).drop("ti", "tj")
    pairs = own.select("part", "lat", "lon", *square.cell(depth)).join(few, ["part", "i", "j"])
    found = F.struct(haversine_km("lat", "lon", "to_lat", "to_lon").alias("km"), "target")
    best = pairs.groupBy("part", "i", "j", "lat", "lon").agg(F.min(found).alias("found"))
    value = F.struct(F.col("found.km").alias("km"), *[F.col(f"found.target.`{c}`").alias(c) for c in targets.columns])
    best = best.select(F.col("part").alias("_part"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), value.alias(out_col))
    here = (group == F.col("_part")) & (F.col(point_lat) == F.col("_lat")) & (F.col(point_lon) == F.col("_lon"))
    return points.join(saved(best, "nearest-of-places"), here, "left").drop("_part", "_lat", "_lon")
