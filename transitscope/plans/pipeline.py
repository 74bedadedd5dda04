"""The end-to-end job: ingest, stations, OD pairs, hotspots or given sites, assignment.

Each step is a stage (see stages.StageStore): a rerun skips finished stages whose inputs
and parameters are unchanged, and rebuilds a changed stage together with everything
downstream of it. Feed lines are parsed once into the `ingest` stage, which holds the
accepted trips and the quarantined lines; points and OD pairs are read from it, not from
the raw lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import CAP, CITY_BOX, PRESETS, RADIUS_KM, Box
from transitscope.operators import assign as A
from transitscope.operators import cluster as C
from transitscope.operators import stations as S
from transitscope.operators import trips as T
from transitscope.plans.stages import Stage, StageStore
from transitscope.sources import feeds as FD
from transitscope.sources.tables import (
    ENTRANCE_TABLE,
    FEED_TABLES,
    SITE_TABLE,
    read_feed_lines,
    read_lines,
    table_path,
)


@dataclass(frozen=True)
class PipelineConfig:
    box: Box = CITY_BOX
    radius_km: float = RADIUS_KM
    cap: int | None = CAP
    k: int = PRESETS["all"].k
    max_iter: int = PRESETS["all"].max_iter
    seed: int = C.DEFAULT_SEED


def _box(cfg: PipelineConfig) -> dict:
    return cfg.box.as_params()


INGEST_COLUMNS = [
    "source", "status", "file_name", "line_no", "reason", "line",
    "start_lat", "start_lon", "end_lat", "end_lon",
]


def ingest_rows(parsed: dict[str, DataFrame]) -> DataFrame:
    """Every parsed line once; the raw text is kept only on rejected lines (the quarantine)."""
    parts = []
    for p in parsed.values():
        parts.append(
            p.withColumn("line", F.when(F.col("status") == "rejected", F.col("line"))).select(*INGEST_COLUMNS)
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stage_ingest(store: StageStore, spark: SparkSession, data_dir: str) -> Stage:
    """All feed lines parsed once and written once, partitioned by source. The trips table
    (accepted lines) and the quarantine (rejected lines) are filters on the status column,
    which Parquet row-group statistics serve."""
    params = {"inputs": {f: storage.fingerprint(spark, table_path(data_dir, t)) for f, t in FEED_TABLES.items()}}
    return store.materialize(
        "ingest", params, lambda: ingest_rows(FD.parse_feeds(read_feed_lines(spark, data_dir))),
        partition_by=["source"],
    )


def trips_of(spark: SparkSession, ingest: Stage) -> DataFrame:
    return ingest.read(spark).filter(F.col("status") == "accepted").select(*FD.TRIP_COLUMNS)


def quarantine_of(spark: SparkSession, ingest: Stage) -> DataFrame:
    return ingest.read(spark).filter(F.col("status") == "rejected").select(
        "source", "file_name", "line_no", "line", "reason"
    )


def stage_points(store: StageStore, spark: SparkSession, ingest: Stage, cfg: PipelineConfig) -> Stage:
    return store.materialize(
        "points", {"box": _box(cfg)}, lambda: T.build_points(trips_of(spark, ingest), cfg.box), [ingest]
    )


def stage_od(store: StageStore, spark: SparkSession, ingest: Stage, cfg: PipelineConfig) -> Stage:
    return store.materialize("od", {"box": _box(cfg)}, lambda: T.build_od(trips_of(spark, ingest), cfg.box), [ingest])


def stage_stations(store: StageStore, spark: SparkSession, data_dir: str) -> Stage:
    params = {"inputs": storage.fingerprint(spark, table_path(data_dir, ENTRANCE_TABLE))}
    return store.materialize(
        "stations", params, lambda: S.build_stations(FD.read_entrances(read_lines(spark, data_dir, ENTRANCE_TABLE)))
    )


def stage_sites(store: StageStore, spark: SparkSession, data_dir: str) -> Stage:
    params = {"inputs": storage.fingerprint(spark, table_path(data_dir, SITE_TABLE))}
    return store.materialize("sites", params, lambda: FD.read_sites(read_lines(spark, data_dir, SITE_TABLE)))


def stage_centers(store: StageStore, spark: SparkSession, points: Stage, cfg: PipelineConfig) -> Stage:
    params = {"k": cfg.k, "max_iter": cfg.max_iter, "seed": cfg.seed}

    def build() -> DataFrame:
        centers = C.fit_all_points(points.read(spark), cfg.k, cfg.max_iter, cfg.seed)
        return centers.withColumnRenamed("cluster_id", "site_id")

    return store.materialize("centers", params, build, [points])


def stage_assignments(
    store: StageStore, spark: SparkSession, sites: Stage, od: Stage, stations: Stage, cfg: PipelineConfig
) -> Stage:
    params = {"radius_km": cfg.radius_km, "cap": cfg.cap}
    return store.materialize(
        "assignments",
        params,
        lambda: A.assign_routes(sites.read(spark), od.read(spark), stations.read(spark), cfg.radius_km, cfg.cap),
        [sites, od, stations],
    )


def run_stages(
    spark: SparkSession, data_dir: str, root: str, cfg: PipelineConfig | None = None, fixed_sites: bool = True
) -> dict[str, Stage]:
    """Run every stage under `root`, reusing finished ones; returns the stages by name.

    With `fixed_sites`, the proposed sites of the site table are assigned routes; otherwise
    k-means hotspots of all in-box points are.
    """
    cfg = cfg or PipelineConfig()
    store = StageStore(spark, root)
    ingest = stage_ingest(store, spark, data_dir)
    points = stage_points(store, spark, ingest, cfg)
    od = stage_od(store, spark, ingest, cfg)
    stations = stage_stations(store, spark, data_dir)
    sites = stage_sites(store, spark, data_dir) if fixed_sites else stage_centers(store, spark, points, cfg)
    assignments = stage_assignments(store, spark, sites, od, stations, cfg)
    return {
        "ingest": ingest, "points": points, "od": od, "stations": stations,
        "sites": sites, "assignments": assignments,
    }


def materialized_od(spark: SparkSession, data_dir: str, root: str, box: Box = CITY_BOX) -> Stage:
    """The OD stage alone behind its reuse guard. A finished table at this location and with this box
    is returned as it is, without opening the feeds; give changed feeds another location."""
    store = StageStore(spark, root)
    params = {"box": box.as_params()}
    return store.materialize(
        "od",
        params,
        lambda: T.build_od(T.pooled_trips(FD.parse_feeds(read_feed_lines(spark, data_dir, ["yellow", "green"]))), box),
    )
