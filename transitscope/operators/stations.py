"""Subway stations and route stops built from entrance rows.

A station is a coordinate with the sorted set of routes listed by its entrances; a route's
stops are the stations listing it. The entrance list is a fixed-size input, so both tables
stay small no matter how much trip data flows past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_stations(entrances: DataFrame) -> DataFrame:
    """One row per (lat, lon), compared as doubles, with its distinct routes in binary order.

    Stations whose entrances list no route are left out.
    """
    return (
        entrances.select("lat", "lon", F.explode("routes").alias("route"))
        .groupBy("lat", "lon")
        .agg(F.sort_array(F.collect_set("route")).alias("routes"))
    )


def route_stops(stations: DataFrame) -> DataFrame:
    """Every (route, station) pair: the stops of each route."""
    return stations.select(F.explode("routes").alias("route"), "lat", "lon").distinct()


def merge_stations(stations: DataFrame) -> DataFrame:
    """Merge rows whose coordinates are numerically equal: the union of their routes, sorted,
    and how many rows were merged (`lines`).

    Station tables written by other tools may list one coordinate on several rows (for
    example once as '40.75' and once as '40.750'); after reading, those rows meet here.
    """
    return stations.groupBy("lat", "lon").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("routes")))).alias("routes"),
        F.count("*").alias("lines"),
    )
