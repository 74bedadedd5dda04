"""Defaults shared by the jobs: the city box, route-assignment limits and clustering presets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """An open latitude/longitude rectangle: all four bounds are strict."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def as_params(self) -> dict:
        return {
            "min_lat": self.min_lat,
            "max_lat": self.max_lat,
            "min_lon": self.min_lon,
            "max_lon": self.max_lon,
        }


# The New York City box used by every job that keeps "in-city" points.
CITY_BOX = Box(min_lat=40.495992, max_lat=40.915568, min_lon=-74.257159, max_lon=-73.699215)

EARTH_RADIUS_KM = 6371.0

# Route assignment: trips count for a site when an end is under this many km away,
# and at most CAP trips per site and side are used.
RADIUS_KM = 0.5
CAP = 50

# Placeholder written for a site that received no votes in the text form of assignments.
NO_ROUTE = "FOOOOOOO"

# Heat-map cell size in degrees.
DENSITY_CELL_DEG = 0.001

# Largest number of rows we broadcast from a side whose size we check at run time.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class Preset:
    """A clustering run: which feeds and sides feed it, whether the box applies, k and iterations."""

    sources: tuple[str, ...]
    sides: tuple[str, ...]
    in_box: bool
    k: int
    max_iter: int


# Hotspot presets: the application run and the per-feed experiments.
PRESETS = {
    "all": Preset(("yellow", "green", "uber", "bike"), ("start", "end"), True, 20, 10),
    "yellow": Preset(("yellow",), ("start", "end"), True, 25, 25),
    "green": Preset(("green",), ("start", "end"), True, 5, 10),
    "uber": Preset(("uber",), ("start",), False, 5, 10),
    "bike": Preset(("bike",), ("start",), False, 5, 10),
    "motor": Preset(("yellow", "green", "uber"), ("start", "end"), True, 25, 25),
}

# k and iterations for refitting a saved point table.
SAVED_TABLE_K = 5
SAVED_TABLE_MAX_ITER = 10

# Map colors: proposed stops and existing stations.
PROPOSED_COLOR = "cornflowerblue"
STATION_COLOR = "#8B0000"

# Route families for map display: each route name and the color of its family.
ROUTE_FAMILY_COLORS = {
    "A": "#00008B", "C": "#00008B", "E": "#00008B",
    "B": "#ffa500", "D": "#ffa500", "F": "#ffa500", "M": "#ffa500",
    "L": "#808080",
    "N": "#ffff00", "R": "#ffff00",
    "1": "#FF4500", "2": "#FF4500", "3": "#FF4500",
    "4": "#006400", "5": "#006400", "6": "#006400",
    "7": "#9400d3",
}
