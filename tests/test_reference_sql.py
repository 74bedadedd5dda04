"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from transitscope import jobs
from transitscope.operators import assign_sql, cluster_sql, layers_sql, trips_sql
from transitscope.sources import feeds_sql

from compare import diff, duck, duck_rows, spark_rows

CASES = {
    "read_yellow": feeds_sql.READ_YELLOW_SQL,
    "read_green": feeds_sql.READ_GREEN_SQL,
    "read_uber": feeds_sql.READ_UBER_SQL,
    "read_bike": feeds_sql.READ_BIKE_SQL,
    "read_entrances": feeds_sql.READ_ENTRANCES_SQL,
    "read_sites": feeds_sql.READ_SITES_SQL,
    "feed_header": feeds_sql.FEED_HEADER_SQL,
    "quarantine_rejects": feeds_sql.QUARANTINE_REJECTS_SQL,
    "pooled_trips": feeds_sql.POOLED_TRIPS_SQL,
    "build_stations": feeds_sql.BUILD_STATIONS_SQL,
    "route_stops": feeds_sql.ROUTE_STOPS_SQL,
    "ingest_audit": trips_sql.INGEST_AUDIT_SQL,
    "trip_endpoints": trips_sql.TRIP_ENDPOINTS_SQL,
    "build_points": trips_sql.BUILD_POINTS_SQL,
    "build_od": trips_sql.BUILD_OD_SQL,
    "trip_distance": trips_sql.TRIP_DISTANCE_SQL,
    "head_trips": trips_sql.HEAD_TRIPS_SQL,
    "column_counts": trips_sql.COLUMN_COUNTS_SQL,
    "duplicate_trips": trips_sql.DUPLICATE_TRIPS_SQL,
    "point_weights": trips_sql.POINT_WEIGHTS_SQL,
    "source_box_share": trips_sql.SOURCE_BOX_SHARE_SQL,
    "hot_pickup_pairs": trips_sql.HOT_PICKUP_PAIRS_SQL,
    "late_trips_by_file": trips_sql.LATE_TRIPS_BY_FILE_SQL,
    "bike_overlap_lines": trips_sql.BIKE_OVERLAP_LINES_SQL,
    "points_text_roundtrip": trips_sql.POINTS_TEXT_ROUNDTRIP_SQL,
    "od_csv_roundtrip": trips_sql.OD_CSV_ROUNDTRIP_SQL,
    "nearest_station": assign_sql.NEAREST_STATION_SQL,
    "candidate_routes": assign_sql.CANDIDATE_ROUTES_SQL,
    "trips_near": assign_sql.TRIPS_NEAR_SQL,
    "capped_trips": assign_sql.CAPPED_TRIPS_SQL,
    "best_route": assign_sql.BEST_ROUTE_SQL,
    "route_votes": assign_sql.ROUTE_VOTES_SQL,
    "assign_routes": assign_sql.ASSIGN_ROUTES_SQL,
    "assign_routes_uncapped": assign_sql.ASSIGN_ROUTES_UNCAPPED_SQL,
    "assignments_text_roundtrip": assign_sql.ASSIGNMENTS_TEXT_ROUNDTRIP_SQL,
    "assignments_csv_export": assign_sql.ASSIGNMENTS_CSV_EXPORT_SQL,
    "site_catchment_counts": assign_sql.SITE_CATCHMENT_COUNTS_SQL,
    "site_source_mix": assign_sql.SITE_SOURCE_MIX_SQL,
    "site_to_site_flows": assign_sql.SITE_TO_SITE_FLOWS_SQL,
    "trip_nearest_station": assign_sql.TRIP_NEAREST_STATION_SQL,
    "route_reach": assign_sql.ROUTE_REACH_SQL,
    "station_demand": assign_sql.STATION_DEMAND_SQL,
    "hotspots_fixed_start": cluster_sql.HOTSPOTS_FIXED_START_SQL,
    "clustering_cost": cluster_sql.CLUSTERING_COST_SQL,
    "cluster_sizes": cluster_sql.CLUSTER_SIZES_SQL,
    "density": layers_sql.DENSITY_SQL,
    "density_text_roundtrip": layers_sql.DENSITY_SQL,
    "overlay": layers_sql.OVERLAY_SQL,
    "route_families": layers_sql.ROUTE_FAMILIES_SQL,
    "underserved_cells": layers_sql.UNDERSERVED_CELLS_SQL,
    "stations_text_roundtrip": feeds_sql.BUILD_STATIONS_SQL,
    "run_stages_fixed_sites": assign_sql.ASSIGN_ROUTES_SQL,
    "materialize_stage": trips_sql.BUILD_OD_SQL,
    "site_coverage": assign_sql.SITE_COVERAGE_SQL,
}


@pytest.fixture(scope="module")
def con(data_root):
    return duck(f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, con, name):
    got = spark_rows(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    want = duck_rows(con, CASES[name])
    assert got == want, diff(got, want)
