"""The canonical trips table and what is derived from it without spatial joins.

``trips`` has one row per accepted feed line: source, file_name, line_no and the four
coordinates (null ends for Uber). Points, OD pairs and the inspection reports all derive
from it with narrow transformations or a single keyed aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitscope.config import CITY_BOX, Box
from transitscope.functions.geo import haversine_km, in_box
from transitscope.sources.feeds import TRIP_COLUMNS, accepted_trips, clean_bike_line, malformed, split_fields

CAB_SOURCES = ("yellow", "green")
POINT_COLUMNS = ["source", "file_name", "line_no", "side", "lat", "lon"]
OD_COLUMNS = ["source", "file_name", "line_no", "start_lat", "start_lon", "end_lat", "end_lon"]


def pooled_trips(parsed_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Union of the accepted rows of every parsed feed. Duplicates stay: they are demand."""
    parts = [accepted_trips(p).select(*TRIP_COLUMNS) for p in parsed_by_feed.values()]
    return reduce(DataFrame.unionByName, parts)


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """A 'start' point per trip and an 'end' point unless the trip has no destination.

    One pass: each row expands to one or two points with `inline`, no union or rescan.
    """
    start = F.struct(F.lit("start").alias("side"), F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"))
    end = F.struct(F.lit("end").alias("side"), F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"))
    ends = F.when(F.col("source") == "uber", F.array(start)).otherwise(F.array(start, end))
    return trips.select("source", "file_name", "line_no", F.inline(ends))


def build_points(trips: DataFrame, box: Box = CITY_BOX, sources=None, sides=None) -> DataFrame:
    """Trip endpoints strictly inside the box; either end of a trip may survive alone."""
    if sources is not None:
        trips = trips.filter(F.col("source").isin(list(sources)))
    points = trip_endpoints(trips)
    if sides is not None:
        points = points.filter(F.col("side").isin(list(sides)))
    if box is not None:
        points = points.filter(in_box("lat", "lon", box))
    return points.select(*POINT_COLUMNS)


def build_od(trips: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Cab trips (yellow and green) whose start and end are both inside the box."""
    return trips.filter(
        F.col("source").isin(*CAB_SOURCES)
        & in_box("start_lat", "start_lon", box)
        & in_box("end_lat", "end_lon", box)
    ).select(*OD_COLUMNS)


def trip_distance(od: DataFrame) -> DataFrame:
    """Great-circle length of each OD pair in km."""
    return od.select(
        "file_name", "line_no", "source",
        haversine_km("start_lat", "start_lon", "end_lat", "end_lon").alias("km"),
    )


def trip_distance_quantiles(distances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q50, q90 and q99 of km per source.

    percentile_approx keeps a bounded summary per group and partition (rank error at most
    n / accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx("km", [0.5, 0.9, 0.99], accuracy)
    return distances.groupBy("source").agg(q.alias("_q")).select(
        "source",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    )


def head_trips(trips: DataFrame, n: int = 100) -> DataFrame:
    """The n trips with the smallest (file_name, line_no): a top-n per partition, then merged."""
    return trips.orderBy("file_name", "line_no").limit(n)


def column_counts(df: DataFrame) -> DataFrame:
    """Row count and the non-null count of every column (NaN counts as a value)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.col(c)).alias(f"{c}_n") for c in df.columns]
    return df.agg(*aggs)


def duplicate_trips(od: DataFrame) -> DataFrame:
    """Four-coordinate groups seen more than once, with copies and distinct files."""
    keys = ["start_lat", "start_lon", "end_lat", "end_lon"]
    return (
        od.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
        .filter(F.col("copies") > 1)
    )


def point_weights(points: DataFrame) -> DataFrame:
    """Distinct (lat, lon) with the number of points there: a weighted clustering input.

    The partial aggregate before the shuffle folds a hot coordinate (a taxi stand) into one
    row per partition, so a third of all rows sharing a key costs no skew.
    """
    return points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_locations(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (lat, lon) per source; a few KB of state per group."""
    return points.groupBy("source").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).cast("long").alias("distinct_est")
    )


def source_box_share(endpoints: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Per source and side: all endpoints, those in the box, those at (0, 0), those with NaN."""
    zero = (F.col("lat") == 0.0) & (F.col("lon") == 0.0)
    nan = F.isnan("lat") | F.isnan("lon")
    return endpoints.groupBy("source", "side").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(in_box("lat", "lon", box)).alias("in_box"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero"),
        F.count_if(F.coalesce(nan, F.lit(False))).alias("nan"),
    )


def hot_pickup_pairs(points: DataFrame, top: int = 10) -> DataFrame:
    """The `top` most repeated pickup coordinates per cab source.

    The rank filter lets Spark keep only each partition's best `top` rows per source before
    the window's shuffle, so no task ever holds all coordinates of a source.
    """
    counts = (
        points.filter(F.col("source").isin(*CAB_SOURCES) & (F.col("side") == "start"))
        .groupBy("source", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("source").orderBy(F.col("n").desc(), "lat", "lon")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("source", "rank", "lat", "lon", "n")
    )


def late_trips_by_file(parsed_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per cab file: accepted trips, and those whose pickup month (field 1) is before or
    after the first YYYY-MM in the file name, or whose pickup time does not parse."""
    parts = []
    for feed in CAB_SOURCES:
        if feed in parsed_by_feed:
            parts.append(parsed_by_feed[feed].filter(F.col("status") == "accepted"))
    acc = reduce(DataFrame.unionByName, parts)
    raw = F.get(F.col("fields"), 1)
    # The month is read from the text once the whole timestamp parses, so no time zone or
    # daylight-saving shift can move a pickup into another month.
    pickup = F.when(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.substring(raw, 1, 7))
    month = F.col("_pickup")
    file_month = F.regexp_extract(F.col("file_name"), r"([0-9]{4}-[0-9]{2})", 1)
    return (
        acc.select("source", "file_name", pickup.alias("_pickup"), file_month.alias("_fm"))
        .groupBy("source", "file_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(month < F.col("_fm")).alias("late"),
            F.count_if(month > F.col("_fm")).alias("ahead"),
            F.count_if(F.col("_pickup").isNull()).alias("unparsed"),
        )
    )


def ingest_audit(parsed_by_feed: dict[str, DataFrame], box: Box = CITY_BOX) -> DataFrame:
    """Per file: lines, dropped headers, accepted, rejected and in-box points.

    One scan of each feed and one aggregation keyed by file; the per-file result is small.
    """
    parts = [p.select("source", "file_name", "status", "start_lat", "start_lon", "end_lat", "end_lon")
             for p in parsed_by_feed.values()]
    allp = reduce(DataFrame.unionByName, parts)
    accepted = F.col("status") == "accepted"
    start_in = accepted & in_box("start_lat", "start_lon", box)
    end_in = accepted & (F.col("source") != "uber") & in_box("end_lat", "end_lon", box)
    return allp.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "header").alias("headers"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        (F.count_if(start_in) + F.count_if(end_in)).alias("in_box_points"),
    )


def bike_overlap_lines(parsed_bike: DataFrame) -> DataFrame:
    """Cleaned bike lines (headers excluded) found in two or more distinct files.

    Spark plans the distinct count and the total with one shuffle keyed by the line.
    """
    cleaned = parsed_bike.filter(F.col("status") != "header").select(
        clean_bike_line(F.col("line")).alias("line"), "file_name"
    )
    return (
        cleaned.groupBy("line")
        .agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("files") >= 2)
    )


def first_published(lines: DataFrame) -> DataFrame:
    """Rows of `lines` (file_name, line and others) whose text is in no file of a smaller name.

    Only texts found in several files take part in the join, and Spark splits it where one text
    has very many rows. Repeats inside the file that keeps a text remain.
    """
    repeated = lines.groupBy("line").agg(F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    repeated = repeated.filter(F.col("first_file") != F.col("last_file")).withColumnRenamed("line", "text")
    again = (F.col("line") == F.col("text")) & (F.col("file_name") != F.col("first_file"))
    return lines.join(repeated, again, "left_anti")


def strict_files(rows: DataFrame) -> DataFrame:
    """Per file: whether all its lines can be loaded, its trips if so, and else its first bad line.

    `rows` are parsed lines with source, file_name, line_no, status and reason.
    """
    bad = F.min(F.when(malformed(), F.col("line_no")))
    return rows.groupBy("source", "file_name").agg(bad.alias("bad_line_no"), F.count_if(F.col("status") == "accepted").alias("n")).select(
        "source", "file_name",
        F.col("bad_line_no").isNull().alias("loaded"),
        F.when(F.col("bad_line_no").isNull(), F.col("n")).otherwise(0).cast("long").alias("trips"),
        "bad_line_no",
    )


__all__ = [
    "first_published", "strict_files",
    "pooled_trips", "trip_endpoints", "build_points", "build_od", "trip_distance",
    "trip_distance_quantiles", "head_trips", "column_counts", "duplicate_trips",
    "point_weights", "approx_distinct_locations", "source_box_share", "hot_pickup_pairs",
    "late_trips_by_file", "ingest_audit", "bike_overlap_lines", "split_fields",
]
