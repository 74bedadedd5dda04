"""Ready-to-run jobs: each takes a SparkSession and the folder holding the line tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame. They compose the operators with
the default parameters; call the operators directly for other settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import CITY_BOX, PRESETS, SAVED_TABLE_K, SAVED_TABLE_MAX_ITER
from transitscope.operators import assign as A
from transitscope.operators import cluster as C
from transitscope.operators import coverage as V
from transitscope.operators import demand as D
from transitscope.operators import layers as L
from transitscope.operators import stations as S
from transitscope.operators import trips as T
from transitscope.plans import pipeline as P
from transitscope.sources import feeds as FD
from transitscope.sources import formats as FM
from transitscope.sources.tables import (
    ENTRANCE_TABLE,
    FEED_TABLES,
    SITE_TABLE,
    read_feed_lines,
    read_lines,
)


class Inputs:
    """Lazily built shared inputs of one data folder: each feed is parsed once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, feeds=None):
        self.spark = spark
        self.data_dir = data_dir
        self.feeds = list(feeds or FEED_TABLES)
        self._parsed = None

    @property
    def parsed(self) -> dict[str, DataFrame]:
        if self._parsed is None:
            self._parsed = FD.parse_feeds(read_feed_lines(self.spark, self.data_dir, self.feeds))
        return self._parsed

    def ingested(self) -> DataFrame:
        """Every trip and every rejected line with its reason, parsed once and written once, in a
        folder for each source and status."""
        path = storage.fresh_dir(self.spark, "ingest")
        rows = P.ingest_rows(self.parsed).filter(F.col("status") != "header")
        rows.write.partitionBy("source", "status").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def written_trips(self) -> DataFrame:
        """The accepted trips as a finished table, beside their quarantine."""
        return self.ingested().filter(F.col("status") == "accepted").select(*FD.TRIP_COLUMNS)

    def trips(self) -> DataFrame:
        return T.pooled_trips(self.parsed)

    def points(self) -> DataFrame:
        return T.build_points(self.trips(), CITY_BOX)

    def od(self) -> DataFrame:
        return T.build_od(self.trips(), CITY_BOX)

    def entrances(self) -> DataFrame:
        return FD.read_entrances(read_lines(self.spark, self.data_dir, ENTRANCE_TABLE))

    def stations(self) -> DataFrame:
        return S.build_stations(self.entrances())

    def sites(self) -> DataFrame:
        return FD.read_sites(read_lines(self.spark, self.data_dir, SITE_TABLE))


def _cab(spark, data_dir) -> Inputs:
    return Inputs(spark, data_dir, ["yellow", "green"])


# --- Readers ----------------------------------------------------------------------------


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One feed's trips, written beside its rejected lines; ride-hail trips have no end."""
    trips = Inputs(spark, data_dir, [feed]).written_trips().drop("source")
    return trips if FD.FEEDS[feed].end_lat is not None else trips.drop("end_lat", "end_lon")


def read_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_feed(spark, data_dir, "yellow")


def read_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_feed(spark, data_dir, "green")


def read_uber(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_feed(spark, data_dir, "uber")


def read_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_feed(spark, data_dir, "bike")


def read_entrances(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).entrances()


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).sites()


def feed_header(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = dict(FEED_TABLES, entrance=ENTRANCE_TABLE)
    parts = [
        FD.feed_header(read_lines(spark, data_dir, table), source, clean=(source == "bike"))
        for source, table in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = Inputs(spark, data_dir).parsed
    out = None
    for p in parsed.values():
        r = FD.rejected_lines(p)
        out = r if out is None else out.unionByName(r)
    return storage.saved(out, "quarantine")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ingest_audit(Inputs(spark, data_dir).parsed, CITY_BOX)


def pooled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).written_trips()


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trip_endpoints(Inputs(spark, data_dir).trips())


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.saved(T.build_points(Inputs(spark, data_dir).written_trips(), CITY_BOX), "points")


def build_od(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.saved(T.build_od(_cab(spark, data_dir).written_trips(), CITY_BOX), "od")


def build_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.saved(Inputs(spark, data_dir).stations(), "stations")


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.route_stops(Inputs(spark, data_dir).stations())


# --- Trip reports -----------------------------------------------------------------------


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trip_distance(_cab(spark, data_dir).od())


def trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trip_distance_quantiles(T.trip_distance(_cab(spark, data_dir).od()))


def head_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.head_trips(Inputs(spark, data_dir).trips(), 100)


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.column_counts(Inputs(spark, data_dir).trips())


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.duplicate_trips(_cab(spark, data_dir).od())


def point_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.point_weights(Inputs(spark, data_dir).points())


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_distinct_locations(Inputs(spark, data_dir).points())


def source_box_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.source_box_share(T.trip_endpoints(Inputs(spark, data_dir).trips()), CITY_BOX)


def hot_pickup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hot_pickup_pairs(T.build_points(_cab(spark, data_dir).trips(), CITY_BOX))


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.late_trips_by_file(_cab(spark, data_dir).parsed)


def bike_overlap_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bike_overlap_lines(Inputs(spark, data_dir, ["bike"]).parsed["bike"])


# --- Sites, stations and route assignment -----------------------------------------------


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.nearest_station(inp.sites(), inp.stations())


def candidate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    stations = inp.stations()
    return A.candidate_routes(A.nearest_station(inp.sites(), stations), stations)


def trips_near(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.trips_near(inp.od(), inp.sites())


def capped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.capped_trips(A.near_trips(inp.od(), inp.sites()))


def _best(spark, data_dir, cap):
    inp = _cab(spark, data_dir)
    sites, stations = inp.sites(), inp.stations()
    cands = A.candidate_routes(A.nearest_station(sites, stations), stations)
    near = A.capped(A.near_trips(inp.od(), sites), cap)
    return A.best_route(near, cands, stations)


def best_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best(spark, data_dir, A.CAP)


def route_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_votes(_best(spark, data_dir, A.CAP))


def assign_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return storage.saved(A.assign_routes(inp.sites(), inp.od(), inp.stations()), "assignments")


def assign_routes_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.assign_routes(inp.sites(), inp.od(), inp.stations(), cap=None)


def site_catchment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.site_catchment_counts(inp.od(), inp.sites())


def site_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.site_source_mix(inp.points(), inp.sites())


def site_to_site_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.site_to_site_flows(inp.od(), inp.sites())


def trip_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.trip_nearest_station(inp.od(), inp.stations())


def route_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _cab(spark, data_dir)
    return A.route_reach(inp.od(), inp.stations())


def station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.station_demand(inp.points(), inp.stations())


# --- Hotspots ---------------------------------------------------------------------------


def _hotspots(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    feeds = PRESETS[preset].sources
    return C.hotspots(Inputs(spark, data_dir, feeds).trips(), preset)


def build_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "all")


def hotspots_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "yellow")


def hotspots_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "green")


def hotspots_uber(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "uber")


def hotspots_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "bike")


def hotspots_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(spark, data_dir, "motor")


def hotspots_from_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Refit hotspots from a saved point table (first two columns are lat, lon)."""
    return C.fit_hotspots(C.dealt(FM.load_point_table(spark, table_path)), SAVED_TABLE_K, SAVED_TABLE_MAX_ITER)


def hotspots_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.lloyd_rounds(inp.points(), C.sites_in_box(inp.sites()), rounds=10)


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.clustering_cost(inp.points(), C.sites_in_box(inp.sites()))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.cluster_sizes(inp.points(), inp.sites())


# --- Map layers -------------------------------------------------------------------------


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.saved(L.density(Inputs(spark, data_dir).points()), "density")


def overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return L.overlay(inp.sites(), inp.stations())


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.route_families(assign_routes(spark, data_dir))


def underserved_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return L.underserved_cells(L.density(inp.points()), inp.stations())


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.hot_cells(density(spark, data_dir))


# --- Formats: write to a fresh folder under the work root, read back ---------------------


def points_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "points-text")
    FM.write_points_text(Inputs(spark, data_dir).points(), path)
    return FM.read_points_text(spark, path)


def od_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "od-csv")
    FM.write_od_csv(_cab(spark, data_dir).od(), path)
    return FM.read_od_csv(spark, path)


def stations_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "stations-text")
    FM.write_stations_text(Inputs(spark, data_dir).stations(), path)
    return FM.read_stations_text(spark, path).drop("lines")


def assignments_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "assignments-text")
    FM.write_assignments_text(assign_routes(spark, data_dir), path)
    return FM.read_assignments_text(spark, path)


def assignments_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "assignments-csv")
    FM.export_assignments_csv(assign_routes(spark, data_dir), path)
    return FM.read_assignments_csv(spark, path)


def density_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.fresh_dir(spark, "density-text")
    FM.write_density_text(L.density(Inputs(spark, data_dir).points()), path)
    return FM.read_density_text(spark, path)


# --- Staged pipeline --------------------------------------------------------------------


def _stage_root(spark: SparkSession, data_dir: str) -> str:
    """One stage store per input folder under the work root, so reruns reuse stages."""
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{storage.work_root(spark)}/transitscope/stages-{digest}"


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = P.run_stages(spark, data_dir, _stage_root(spark, data_dir), fixed_sites=False)
    return stages["assignments"].read(spark)


def run_stages_fixed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = P.run_stages(spark, data_dir, _stage_root(spark, data_dir), fixed_sites=True)
    return stages["assignments"].read(spark).select("site_id", "lat", "lon", "route", "votes")


def materialize_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = P.materialized_od(spark, data_dir, _stage_root(spark, data_dir) + "-od")
    return stage.read(spark).select(*T.OD_COLUMNS)


# --- Further reports --------------------------------------------------------------------


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each feed's in-box demand lies within walking distance of a proposed site."""
    inp = Inputs(spark, data_dir)
    return A.site_coverage(inp.points(), inp.sites())


def hotspots_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """k=20 hotspots fitted on distinct in-box coordinates weighted by their counts: the same
    objective as on every point, on an input that folds repeated coordinates."""
    weights = T.point_weights(Inputs(spark, data_dir).points())
    p = PRESETS["all"]
    return C.fit_hotspots(weights, p.k, p.max_iter, weight_col="n")


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feed's trips and in-box endpoints develop over the months."""
    return D.monthly_demand(D.timed_trips(Inputs(spark, data_dir).parsed))


def hail_beyond_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ride-hail pickup was from the nearest cab pickup of its month: where ride-hail
    meets demand that cabs leave."""
    return D.hail_beyond_cabs(D.timed_trips(Inputs(spark, data_dir, ["yellow", "green", "uber"]).parsed))


def site_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each proposed site is busy, for planning service."""
    inp = Inputs(spark, data_dir)
    return D.site_hourly_demand(D.timed_trips(inp.parsed), inp.sites())


def bike_trips_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trips from overlapping archives, each kept in the first file that has it."""
    parsed = Inputs(spark, data_dir, ["bike"]).parsed["bike"].filter(F.col("status") == "accepted")
    columns = [c for c in FD.TRIP_COLUMNS if c != "source"]
    lines = storage.saved(parsed.select(FD.clean_bike_line(F.col("line")).alias("line"), *columns), "bike-lines")
    return storage.saved(T.first_published(lines).select(*columns), "bike-trips")


def strict_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each trip file whole or not at all. The trips of loaded files are written as a table;
    the result tells for each file whether it was loaded and which line stopped it."""
    rows = storage.saved(P.ingest_rows(Inputs(spark, data_dir).parsed), "strict-ingest")
    files = storage.saved(T.strict_files(rows), "strict-files")
    failed = files.filter(~F.col("loaded")).select("source", "file_name")
    trips = rows.filter(F.col("status") == "accepted").select(*FD.TRIP_COLUMNS)
    storage.saved(trips.join(failed, ["source", "file_name"], "left_anti"), "strict-trips")
    return files


def trip_subway_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the subway serves each in-box cab trip, as changes of route."""
    inp = _cab(spark, data_dir)
    return A.trip_subway_changes(inp.od(), inp.stations())


def choose_hotspot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots for 5, 20 and 25 centers with their costs, to choose the number by."""
    weights = storage.saved(T.point_weights(Inputs(spark, data_dir).points()), "point-weights")
    cells = storage.saved(C.summary(weights), "point-cells")
    few, some, many = (C.hotspot_choice(weights, k, cells=cells) for k in (5, 20, 25))
    return few.union(some).union(many)


def route_assignment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each site's route changes with the cap on nearby trips: how many trips settle the choice."""
    inp = _cab(spark, data_dir)
    sites, stations = inp.sites(), inp.stations()
    cands = A.candidate_routes(A.nearest_station(sites, stations), stations)
    near = storage.saved(A.near_trips(inp.od(), sites), "nearby-trips")
    return A.route_assignment_stability(sites, near, cands, stations)


def plan_new_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 new stops, each where it reaches the most demand that no station or earlier choice reaches."""
    inp = Inputs(spark, data_dir)
    points = storage.saved(inp.points().select("lat", "lon"), "points")
    return V.plan_new_stops(V.open_demand(points, inp.stations()), L.density(points))


def published_files_to_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole application on published files (see formats.land_published_files): demand hotspots,
    started from the proposed sites, each with the subway route that serves it best.

    Trips, rejected lines, points, cab trips, stations, hotspots and assignments are written as tables.
    """
    data_dir = FM.land_published_files(spark, folder)
    inp = Inputs(spark, data_dir)
    trips = inp.written_trips()
    points = storage.saved(T.build_points(trips, CITY_BOX), "points")
    od = storage.saved(T.build_od(trips, CITY_BOX), "od")
    stations = storage.saved(inp.stations(), "stations")
    hotspots = storage.saved(C.lloyd_rounds(points, C.sites_in_box(inp.sites()), rounds=10), "hotspots")
    sites = hotspots.select(F.col("cluster_id").alias("site_id"), "lat", "lon")
    routes = storage.saved(A.assign_routes(sites, od, stations), "assignments")
    routes = routes.select(F.col("site_id").alias("cluster_id"), "route", "votes")
    return hotspots.join(routes, "cluster_id").select("cluster_id", "lat", "lon", "n", "route", "votes")
