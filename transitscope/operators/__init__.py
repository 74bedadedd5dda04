"""Table operators: trips, stations, spatial joins, route assignment, clustering, map layers."""
