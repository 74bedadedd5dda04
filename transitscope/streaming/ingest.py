"""Streaming ingest of trip-feed lines.

Each feed lands as files of line rows (file_name, line_no, line) in its own folder. The
jobs parse new files with exactly the batch rules (sources.feeds.parse_feed), so after all
input is consumed their outputs equal the batch tables.

Restarts: every job keeps a checkpoint. Appending jobs use Spark's file sink, which commits
each micro-batch's files in its metadata log, so a batch interrupted midway is redone and
its stray files are never read. The density job keeps its counts in the state store and
publishes each batch's full table into a new snapshot folder; readers take the newest
committed snapshot. A feed's header is read once from the first file present when the
job first starts and is stored beside the checkpoint, so a restart uses the same header.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitscope import storage
from transitscope.config import CITY_BOX, DENSITY_CELL_DEG, Box
from transitscope.operators.trips import CAB_SOURCES, OD_COLUMNS, POINT_COLUMNS, build_od, build_points
from transitscope.sources.feeds import TRIP_COLUMNS, discover_headers, parse_feed, rejected_lines
from transitscope.sources.tables import LINE_SCHEMA


def stream_headers(spark: SparkSession, landing: dict[str, str], checkpoint: str) -> dict[str, str | None]:
    """Headers of the landed feeds, fixed at the first start and kept beside the checkpoint."""
    path = f"{checkpoint.rstrip('/')}-headers.json"
    saved = storage.read_json(spark, path)
    if saved is not None:
        return saved
    headers = discover_headers({f: spark.read.schema(LINE_SCHEMA).parquet(d) for f, d in landing.items()})
    waiting = sorted(f for f, header in headers.items() if header is None)
    if waiting:
        # Nothing is saved, so that a start after the first files have landed finds their headers.
        raise ValueError(f"no first line has landed yet for: {', '.join(waiting)}")
    storage.write_json(spark, path, headers)
    return headers


def parsed_streams(
    spark: SparkSession, landing: dict[str, str], headers: dict[str, str | None], files_per_trigger: int = 1
) -> dict[str, DataFrame]:
    out = {}
    for feed, folder in landing.items():
        lines = (
            spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder)
        )
        out[feed] = parse_feed(lines, feed, headers.get(feed))
    return out


def _trips(parsed: dict[str, DataFrame]) -> DataFrame:
    parts = [p.filter(F.col("status") == "accepted").select(*TRIP_COLUMNS) for p in parsed.values()]
    return reduce(DataFrame.unionByName, parts)


def _append(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_points_ingest(
    spark: SparkSession, landing: dict[str, str], out: str, checkpoint: str,
    box: Box = CITY_BOX, available_now: bool = True, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append in-box endpoints (the build_points rows) as feed files land."""
    headers = stream_headers(spark, landing, checkpoint)
    points = build_points(_trips(parsed_streams(spark, landing, headers, files_per_trigger)), box)
    return _append(points.select(*POINT_COLUMNS), out, checkpoint, available_now)


def start_ingest_with_quarantine(
    spark: SparkSession, landing: dict[str, str], points_out: str, quarantine_out: str, checkpoint: str,
    box: Box = CITY_BOX, available_now: bool = True, files_per_trigger: int = 1,
) -> list[StreamingQuery]:
    """In-box endpoints and rejected lines from the same landed files, as two queries with
    their own checkpoints (``<checkpoint>/points`` and ``<checkpoint>/quarantine``)."""
    base = checkpoint.rstrip("/")
    return [
        start_points_ingest(spark, landing, points_out, f"{base}/points", box, available_now, files_per_trigger),
        start_quarantine(spark, landing, quarantine_out, f"{base}/quarantine", available_now, files_per_trigger),
    ]


def start_od_ingest(
    spark: SparkSession, landing: dict[str, str], out: str, checkpoint: str,
    box: Box = CITY_BOX, available_now: bool = True, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append in-box OD pairs of the cab feeds (the build_od rows) as files land."""
    cab = {f: p for f, p in landing.items() if f in CAB_SOURCES}
    headers = stream_headers(spark, cab, checkpoint)
    od = build_od(_trips(parsed_streams(spark, cab, headers, files_per_trigger)), box)
    return _append(od.select(*OD_COLUMNS), out, checkpoint, available_now)


def start_quarantine(
    spark: SparkSession, landing: dict[str, str], out: str, checkpoint: str,
    available_now: bool = True, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append rejected lines with their reason as files land."""
    headers = stream_headers(spark, landing, checkpoint)
    parsed = parsed_streams(spark, landing, headers, files_per_trigger)
    rejects = reduce(DataFrame.unionByName, [rejected_lines(p) for p in parsed.values()])
    return _append(rejects, out, checkpoint, available_now)


def start_density(
    spark: SparkSession, landing: dict[str, str], out: str, checkpoint: str,
    box: Box = CITY_BOX, cell_deg: float = DENSITY_CELL_DEG,
    available_now: bool = True, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Running point counts per grid cell (the density rules), one snapshot per batch."""
    headers = stream_headers(spark, landing, checkpoint)
    points = build_points(_trips(parsed_streams(spark, landing, headers, files_per_trigger)), box)
    per_cell = int(round(cell_deg * 1_000_000))

    def cell(c: str):
        return F.floor(F.round(F.col(c) * F.lit(1_000_000.0)).cast("long") / F.lit(per_cell)).cast("long")

    counts = points.groupBy(cell("lat").alias("i"), cell("lon").alias("j")).agg(F.count(F.lit(1)).alias("n"))
    base = out.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = batch.select(
            ((F.col("i") + F.lit(0.5)) * F.lit(per_cell) / F.lit(1_000_000.0)).alias("lat"),
            ((F.col("j") + F.lit(0.5)) * F.lit(per_cell) / F.lit(1_000_000.0)).alias("lon"),
            "n",
        )
        table.write.mode("errorifexists").parquet(f"{base}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_density_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed density snapshot written by start_density."""
    names = [n for n in storage.list_names(spark, out) if n.startswith("snapshot-")]
    for name in sorted(names, reverse=True):
        path = f"{out.rstrip('/')}/{name}"
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return spark.createDataFrame([], "lat double, lon double, n bigint")
