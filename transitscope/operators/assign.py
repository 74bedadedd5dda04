"""Route assignment for proposed sites, and demand reports around sites and stations.

For each site:

1. its station is the nearest one, and only that station's routes are candidates;
2. trips whose start is under the radius (far end = trip end) and, separately, trips whose
   end is (far end = trip start) are taken, at most `cap` per side in a fixed order;
3. each trip picks the candidate route with the stop nearest its far end;
4. trips with identical four coordinates vote once, with their best (km, route);
5. the route with most votes wins; ties go to the smaller name.

All per-site work is joins and aggregates over the whole trip table: one radius join finds
nearby trips for every site at once, the cap is a per-(site, side) rank, and a trip's
candidate stops come from a broadcast array per site instead of one row per stop.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import CAP, RADIUS_KM
from transitscope.functions.geo import haversine_km
from transitscope.operators.closest import nearest_of_many
from transitscope.operators.spatial import (
    nearest,
    nearest_candidates,
    attach_target,
    broadcast_checked,
    lambda_km,
    packed_candidate,
    radius_candidates,
    radius_join,
    ranked_targets,
    target_stats,
)
from transitscope.operators.stations import route_stops

COORDS = ["start_lat", "start_lon", "end_lat", "end_lon"]
ORDER = ["file_name", "line_no"]


def _site_targets(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("site_id").alias("t_site_id"), F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))


def _station_targets(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))


def nearest_station(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Each site's nearest station (ties: smaller lat, then lon) and its distance."""
    found = nearest(
        sites, _station_targets(stations), key_cols=["site_id"], tie_cols=["t_lat", "t_lon"], out_col="_n",
        few_points=True,
    )
    return found.select(
        "site_id",
        F.col("_n.t_lat").alias("station_lat"),
        F.col("_n.t_lon").alias("station_lon"),
        F.col("_n.km").alias("km"),
    )


def candidate_routes(nearest_st: DataFrame, stations: DataFrame) -> DataFrame:
    """The routes of each site's nearest station: the only routes a site may get."""
    st = stations.select(F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"), "routes")
    return nearest_st.join(broadcast_checked(st), ["station_lat", "station_lon"]).select(
        "site_id", F.explode("routes").alias("route")
    )


def _trip_sides(od: DataFrame, keep: list[str]) -> DataFrame:
    """One row per trip and side, with that side's point as (lat, lon); one scan of od."""
    start = F.struct(F.lit("start").alias("side"), F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"))
    end = F.struct(F.lit("end").alias("side"), F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"))
    return od.select(*keep, F.inline(F.array(start, end)))


def near_trips(od: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM, order_cols=ORDER) -> DataFrame:
    """(site, trip, side) rows where that side's point is under `radius_km` from the site.

    Columns: site_id, side, the order columns, the four coordinates and km.
    """
    keep = list(dict.fromkeys(list(order_cols) + COORDS))
    pairs = radius_join(_trip_sides(od, keep), _site_targets(sites), radius_km)
    return pairs.select(F.col("t_site_id").alias("site_id"), "side", *keep, "km")


def trips_near(od: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    return near_trips(od, sites, radius_km).select("site_id", "side", "file_name", "line_no", "km")


#: Spark limits window groups before the shuffle up to this rank (its default threshold).
GROUP_LIMIT_CAP = 1000
SALTS = 64


def capped(near: DataFrame, cap: int | None = CAP, order_cols=ORDER) -> DataFrame:
    """At most `cap` rows per (site, side), first in `order_cols` order; copies use places.

    With a rank filter Spark keeps each partition's first `cap` rows per group before the
    shuffle (a partial window-group limit) for caps up to GROUP_LIMIT_CAP. For larger caps the
    groups are first cut to `cap` rows in SALTS parts each, so a busy site never lands whole in
    one task either way.
    """
    if cap is None:
        return near
    if cap > GROUP_LIMIT_CAP:
        salt = F.pmod(F.xxhash64(*order_cols), F.lit(SALTS))
        part = Window.partitionBy("site_id", "side", salt).orderBy(*order_cols)
        near = near.withColumn("_rn", F.row_number().over(part)).filter(F.col("_rn") <= cap).drop("_rn")
    w = Window.partitionBy("site_id", "side").orderBy(*order_cols)
    return near.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap).drop("_rn")


def capped_trips(near: DataFrame, cap: int | None = CAP) -> DataFrame:
    return capped(near, cap).select("site_id", "side", "file_name", "line_no", "km")


def site_stop_arrays(cands: DataFrame, stations: DataFrame) -> DataFrame:
    """Per site, the array of (route, lat, lon) stops of its candidate routes.

    One row per site, bounded by the stops of one station's routes; it is broadcast to the
    trip side after a size check.
    """
    stops = route_stops(stations)
    return (
        cands.join(broadcast_checked(stops), "route")
        .groupBy("site_id")
        .agg(F.collect_list(F.struct(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "route")).alias("_stops"))
    )


def _closest_route(far_lat: Column, far_lon: Column) -> Column:
    """struct(km, route) of the candidate stop nearest the far end; ties to the smaller route."""
    return F.array_min(
        F.transform(
            F.col("_stops"),
            lambda s: F.struct(lambda_km(far_lat, far_lon, s["s_lat"], s["s_lon"]).alias("km"), s["route"].alias("route")),
        )
    )


def best_route(near: DataFrame, cands: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (site, distinct four coordinates): the route whose stop is closest to a far end.

    Rows are first folded to one per (site, coordinates) with the sides present, so each
    distance is computed once per distinct trip; the fold is a partial-then-final aggregate.
    """
    groups = near.groupBy("site_id", *COORDS).agg(
        F.max(F.col("side") == "start").alias("_from_start"),
        F.max(F.col("side") == "end").alias("_from_end"),
    )
    via_start = F.when(F.col("_from_start"), _closest_route(F.col("end_lat"), F.col("end_lon")))
    via_end = F.when(F.col("_from_end"), _closest_route(F.col("start_lat"), F.col("start_lon")))
    best = F.array_min(F.filter(F.array(via_start, via_end), lambda b: b.isNotNull()))
    return (
        groups.join(broadcast_checked(site_stop_arrays(cands, stations)), "site_id")
        .withColumn("_best", best)
        .filter(F.col("_best").isNotNull())
        .select("site_id", *COORDS, F.col("_best.route").alias("route"), F.col("_best.km").alias("km"))
    )


def route_votes(best: DataFrame) -> DataFrame:
    return best.groupBy("site_id", "route").agg(F.count(F.lit(1)).alias("votes"))


def winning_routes(sites: DataFrame, votes: DataFrame) -> DataFrame:
    """Per site the route with most votes (ties: smaller name); every site gets a row."""
    win = votes.groupBy("site_id").agg(F.min(F.struct((-F.col("votes")).alias("nv"), "route")).alias("_w"))
    # `win` is the output of an aggregation, so adaptive execution knows its exact size when
    # it plans this join and broadcasts it when small; counting it first would run the whole
    # assignment twice.
    return (
        sites.join(win, "site_id", "left")
        .select(
            "site_id", "lat", "lon",
            F.col("_w.route").alias("route"),
            F.coalesce(-F.col("_w.nv"), F.lit(0)).cast("long").alias("votes"),
        )
    )


def assign_routes(
    sites: DataFrame,
    od: DataFrame,
    stations: DataFrame,
    radius_km: float = RADIUS_KM,
    cap: int | None = CAP,
    order_cols=ORDER,
) -> DataFrame:
    """Route assignment for every site (columns site_id, lat, lon, route, votes).

    `cap=None` uses every nearby trip. `order_cols` fixes which trips the cap keeps.
    """
    cands = candidate_routes(nearest_station(sites, stations), stations)
    near = capped(near_trips(od, sites, radius_km, order_cols), cap, order_cols)
    votes = route_votes(best_route(near, cands, stations))
    return winning_routes(sites, votes)


# --- How many trips settle the choice ----------------------------------------------------

#: Caps, and lines of a file, that one task handles.
CAP_BLOCK, LINE_BLOCK = 1 << 16, 1 << 20


def ranked_trips(near: DataFrame) -> DataFrame:
    """Nearby trips with their place `rank` (from 1) per site and side in (file_name, line_no) order.

    Trips are numbered inside stretches of a file; the counts of earlier stretches come on top, so
    that a busy site never lies in one task.
    """
    near = near.withColumn("_part", F.floor(F.col("line_no") / LINE_BLOCK))
    part = ["site_id", "side", "file_name", "_part"]
    before = Window.partitionBy("site_id", "side").orderBy("file_name", "_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = near.groupBy(*part).count().select(*part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("line_no"))
    return near.withColumn("_place", place).join(sizes, part).select(*near.columns, (F.col("_place") + F.col("_before")).alias("rank"))


def _leaders(events: pd.DataFrame) -> pd.DataFrame:
    """Leading route after each change of a site's votes, where it is another one than before."""
    caps, cap = np.unique(events["cap"], return_inverse=True)
    routes, route = np.unique(events["route"], return_inverse=True)
    votes = np.zeros((len(caps), len(routes)), np.int64)
    np.add.at(votes, (cap, route), events["votes"])
    votes = votes.cumsum(axis=0)
    best = votes.argmax(axis=1)  # of equal counts the first, which is the smaller name
    new = np.concatenate(([True], best[1:] != best[:-1]))
    rows = {"site_id": events["site_id"].iloc[0], "from_cap": caps, "route": routes[best], "votes": votes[range(len(caps)), best]}
    return pd.DataFrame(rows)[new]


def route_assignment_stability(
    sites: DataFrame, near: DataFrame, cands: DataFrame, stations: DataFrame, least_cap: int = 10
) -> DataFrame:
    """The winning route of each site for every cap on nearby trips from `least_cap` up, as runs of
    caps with one winner (site_id, from_cap, to_cap, route, votes at from_cap).

    Every distinct trip votes from the cap that first admits it and may change its vote where its
    other side comes in. Running counts of these changes give the winner for all caps in one pass.
    """
    rank = {side: F.min(F.when(F.col("side") == side, F.col("rank"))) for side in ("start", "end")}
    trips = ranked_trips(near).groupBy("site_id", *COORDS).agg(rank["start"].alias("s"), rank["end"].alias("e"))
    trips = trips.join(broadcast_checked(site_stop_arrays(cands, stations)), "site_id")
    trips = trips.select(
        "site_id", "s", "e",
        F.when(F.col("s").isNotNull(), _closest_route(F.col("end_lat"), F.col("end_lon"))).alias("by_s"),
        F.when(F.col("e").isNotNull(), _closest_route(F.col("start_lat"), F.col("start_lon"))).alias("by_e"),
    )
    first = F.when(F.col("e").isNull() | (F.col("s") < F.col("e")), F.col("by_s")).when(
        F.col("s").isNull() | (F.col("e") < F.col("s")), F.col("by_e")
    ).otherwise(F.least("by_s", "by_e"))
    later = F.least("by_s", "by_e")

    def event(cap: Column, route: Column, votes: int) -> Column:
        return F.struct(F.greatest(cap, F.lit(least_cap)).cast("long").alias("cap"), route["route"].alias("route"), F.lit(votes).alias("votes"))

    both = F.greatest("s", "e")
    changes = F.array(event(F.least("s", "e"), first, 1), event(both, first, -1), event(both, later, 1))
    events = trips.select("site_id", F.inline(changes)).where("route IS NOT NULL").groupBy("site_id", "cap", "route")
    events = events.agg(F.sum("votes").alias("votes")).where("votes <> 0")
    events = storage.saved(events.withColumn("block", F.floor(F.col("cap") / CAP_BLOCK)), "vote-changes")

    # Each block of caps starts from the votes of all earlier ones.
    sums = events.groupBy("site_id", "route", "block").agg(F.sum("votes").alias("votes"))
    grid = sums.select("site_id", "block").distinct().join(sums.select("site_id", "route").distinct(), "site_id")
    earlier = Window.partitionBy("site_id", "route").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = grid.join(sums, ["site_id", "block", "route"], "left").withColumn("votes", F.sum("votes").over(earlier))
    start = start.where("votes <> 0").select("site_id", (F.col("block") * CAP_BLOCK).alias("cap"), "route", "votes", "block")
    leaders = events.unionByName(start).groupBy("site_id", "block").applyInPandas(
        _leaders, "site_id int, from_cap bigint, route string, votes bigint"
    )
    site = Window.partitionBy("site_id").orderBy("from_cap")
    runs = leaders.withColumn("_before", F.lag("route").over(site)).where(~F.col("route").eqNullSafe(F.col("_before")))
    runs = runs.withColumn("to_cap", F.lead("from_cap").over(site) - 1)
    return sites.select("site_id").join(runs, "site_id", "left").select(
        "site_id", F.coalesce("from_cap", F.lit(least_cap)).cast("long").alias("from_cap"), "to_cap", "route",
        F.coalesce("votes", F.lit(0)).cast("long").alias("votes"),
    )


# --- Demand around sites and stations ---------------------------------------------------


def site_catchment_counts(od: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per site and side: nearby trips and distinct four-coordinate trips, zeros included."""
    near = near_trips(od, sites, radius_km)
    counts = near.groupBy("site_id", "side").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct(*COORDS).alias("distinct_trips"),
    )
    grid = sites.select("site_id", F.explode(F.array(F.lit("start"), F.lit("end"))).alias("side"))
    return grid.join(counts, ["site_id", "side"], "left").select(
        "site_id", "side",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("distinct_trips", F.lit(0)).cast("long").alias("distinct_trips"),
    )


def site_source_mix(points: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per site and source: endpoints under the radius and their share of the site's total."""
    pairs = radius_join(points.select("source", "lat", "lon"), _site_targets(sites), radius_km)
    counts = pairs.groupBy(F.col("t_site_id").alias("site_id"), "source").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("site_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def site_to_site_flows(od: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Trips from the site nearest their start to the site nearest their end, both under the
    radius (ties: smaller site_id). Each trip row is matched without leaving its partition."""
    targets = _site_targets(sites)
    stats = target_stats(targets, "t_lat")
    x = radius_candidates(
        od.select(*COORDS), targets, radius_km,
        point_lat="start_lat", point_lon="start_lon", out_col="_from", stats=stats,
    )
    x = radius_candidates(
        x, targets, radius_km, point_lat="end_lat", point_lon="end_lon", out_col="_to", stats=stats,
    )

    def closest(c: str) -> Column:
        return F.array_min(F.transform(F.col(c), lambda t: F.struct(t["km"].alias("km"), t["t_site_id"].alias("s"))))["s"]

    # The generator keeps the filter from copying the distances below it.
    ends = F.struct(closest("_from").alias("from_site"), closest("_to").alias("to_site"))
    return (
        x.select(F.inline(F.array(ends)))
        .filter(F.col("from_site").isNotNull() & F.col("to_site").isNotNull())
        .groupBy("from_site", "to_site")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _stations_of_ends(best: DataFrame) -> DataFrame:
    return best.select(
        "file_name", "line_no",
        F.col("_s.t_lat").alias("start_station_lat"), F.col("_s.t_lon").alias("start_station_lon"),
        F.col("_s.km").alias("start_km"),
        F.col("_e.t_lat").alias("end_station_lat"), F.col("_e.t_lon").alias("end_station_lon"),
        F.col("_e.km").alias("end_km"),
    )


def trip_nearest_station(od: DataFrame, stations: DataFrame) -> DataFrame:
    """For each OD row, the nearest station to its start and to its end, with distances.

    Both ends go through one candidate search and one hash aggregation keyed by the trip.
    Stations too many for a broadcast are searched for one end after the other.
    """
    targets = _station_targets(stations)
    stats = target_stats(targets, "t_lat")
    if not stats.broadcast:
        best = od.select("file_name", "line_no", *COORDS)
        for side, out in (("start", "_s"), ("end", "_e")):
            place = {"point_lat": f"{side}_lat", "point_lon": f"{side}_lon"}
            best = nearest_of_many(best, targets, tie_cols=["t_lat", "t_lon"], out_col=out, **place)
        return _stations_of_ends(best)
    ranked = ranked_targets(targets, ["t_lat", "t_lon"])
    sides = _trip_sides(od, ["file_name", "line_no"])
    cands = nearest_candidates(sides, ranked, tie_cols=["_rank"], out_col="_c", stats=stats)
    key = packed_candidate(F.col("_c"))
    start = F.col("side") == "start"
    best = cands.groupBy("file_name", "line_no").agg(
        F.min(F.when(start, key)).alias("_ks"), F.min(F.when(start, F.col("_c.km"))).alias("_kms"),
        F.min(F.when(~start, key)).alias("_ke"), F.min(F.when(~start, F.col("_c.km"))).alias("_kme"),
    )
    targets = ranked.select("_rank", "t_lat", "t_lon")
    best = attach_target(best, targets, "_ks", "_kms", "_s")
    best = attach_target(best, targets, "_ke", "_kme", "_e")
    return _stations_of_ends(best)


def routes_at_ends(od: DataFrame, stations: DataFrame, radius_km: float, keep: list[str]) -> DataFrame:
    """`keep` columns of each trip with start_routes and end_routes: the routes that stop under
    the radius from its start and its end, from per-cell station arrays. No trip row is shuffled."""
    targets = stations.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.col("routes").alias("t_routes"))
    stats = target_stats(targets, "t_lat")
    x = radius_candidates(
        od.select(*keep, *COORDS), targets, radius_km,
        point_lat="start_lat", point_lon="start_lon", out_col="_a", stats=stats,
    )
    x = radius_candidates(x, targets, radius_km, point_lat="end_lat", point_lon="end_lon", out_col="_b", stats=stats)

    def routes(c: str) -> Column:
        return F.array_distinct(F.flatten(F.transform(F.col(c), lambda t: t["t_routes"])))

    return x.select(*keep, routes("_a").alias("start_routes"), routes("_b").alias("end_routes"))


def route_reach(od: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per route: trips whose start and end are each under the radius from some stop of it."""
    counts = (
        routes_at_ends(od, stations, radius_km, [])
        .select(F.explode(F.array_intersect("start_routes", "end_routes")).alias("route"))
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    all_routes = route_stops(stations).select("route").distinct()
    return all_routes.join(counts, "route", "left").select(
        "route", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )


def route_changes(stations: DataFrame) -> dict[str, dict[str, int]]:
    """Fewest changes between any two linked routes; riders change where both routes stop.

    The pairs of routes are few, however many trips there are: their number depends on the
    subway network alone.
    """
    pairs = stations.select("routes", F.explode("routes").alias("a")).select("a", F.explode("routes").alias("b")).distinct()
    linked: dict[str, set[str]] = {}
    for a, b in pairs.collect():
        linked.setdefault(a, set()).add(b)
    changes = {}
    for route in linked:
        found, newest = {route: 0}, {route}
        while newest:
            newest = set().union(*(linked[r] for r in newest)) - found.keys()
            found |= dict.fromkeys(newest, max(found.values()) + 1)
        changes[route] = found
    return changes


def trip_subway_changes(od: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per trip the fewest changes of route from a stop near its start to one near its end; null
    where either end has no stop under the radius or no chain of routes links them."""
    table = F.from_json(F.lit(json.dumps(route_changes(stations))), "map<string, map<string, int>>")
    options = F.transform(
        "start_routes", lambda a: F.array_min(F.transform("end_routes", lambda b: F.try_element_at(F.try_element_at(table, a), b)))
    )
    ends = routes_at_ends(od, stations, radius_km, ORDER)
    return ends.select(*ORDER, F.array_min(options).alias("changes"))


def station_demand(points: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per station: in-box points whose nearest station it is, and those under the radius.

    `points` must carry its row key (file_name, line_no, side).
    """
    key = ["file_name", "line_no", "side"]
    found = nearest(points, _station_targets(stations), key_cols=key, tie_cols=["t_lat", "t_lon"], out_col="_n")
    counts = found.groupBy(F.col("_n.t_lat").alias("lat"), F.col("_n.t_lon").alias("lon")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_n.km") < F.lit(radius_km)).alias("within_500m"),
    )
    return stations.select("lat", "lon").join(counts, ["lat", "lon"], "left").select(
        "lat", "lon",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("within_500m", F.lit(0)).cast("long").alias("within_500m"),
    )


def site_coverage(points: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per source: in-box endpoints, those under the radius from some proposed site, and
    their share. Each point looks at the sites of its own grid block only; no point row is
    shuffled, and the counts are partial aggregates."""
    x = radius_candidates(points.select("source", "lat", "lon"), _site_targets(sites), radius_km, out_col="_near")
    return x.groupBy("source").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.size("_near") > 0).alias("covered"),
    ).withColumn("share", F.col("covered") / F.col("points"))
