"""Readers for the trip feeds, subway entrances and proposed sites.

Every feed line gets one of three statuses: ``header`` (a copy of the feed's header, dropped),
``accepted`` (parsed into coordinates) or ``rejected`` (kept with the first failing test:
``width``, ``code`` or ``number``). A bad line never fails a job; it goes to quarantine.

The header of a feed is line 1 of its first file in file_name order. It is looked up once,
reading only the first line of each file, and then compared as a constant in the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitscope.functions.text import (
    all_digits,
    clean_bike_line,
    is_integer,
    is_number,
    split_fields,
    to_double,
)


@dataclass(frozen=True)
class FeedLayout:
    """Where a feed keeps its coordinates and what a valid line looks like.

    Positions count from 0. `width` is exact unless `min_width` is set. `header_case` says
    whether header copies are matched exactly, ignoring case, or after bike cleaning.
    """

    name: str
    width: int
    start_lat: int
    start_lon: int
    end_lat: int | None
    end_lon: int | None
    min_width: bool = False
    header_case: str = "exact"  # "exact", "ignore" or "clean"
    code_field: int | None = None  # must be empty or only decimal digits
    empty_coord_is_zero: bool = False
    int_fields: tuple[int, ...] = field(default_factory=tuple)
    variant_header_first_field: str | None = None


# Field layouts of the four trip feeds. Taxi files put longitude first; the others latitude.
FEEDS: dict[str, FeedLayout] = {
    "yellow": FeedLayout(
        "yellow", 18, start_lat=6, start_lon=5, end_lat=10, end_lon=9,
        header_case="ignore", code_field=7, empty_coord_is_zero=True,
    ),
    "green": FeedLayout("green", 20, start_lat=6, start_lon=5, end_lat=8, end_lon=7),
    "uber": FeedLayout("uber", 4, start_lat=1, start_lon=2, end_lat=None, end_lon=None, min_width=True),
    "bike": FeedLayout(
        "bike", 15, start_lat=5, start_lon=6, end_lat=9, end_lon=10,
        header_case="clean", int_fields=(0, 3, 7, 11, 14),
        variant_header_first_field="Trip Duration",
    ),
}

PARSED_COLUMNS = [
    "source", "file_name", "line_no", "line", "status", "reason",
    "start_lat", "start_lon", "end_lat", "end_lon", "fields",
]
TRIP_COLUMNS = ["source", "file_name", "line_no", "start_lat", "start_lon", "end_lat", "end_lon"]


def _feed_text(layout: FeedLayout, line: Column) -> Column:
    return clean_bike_line(line) if layout.header_case == "clean" else line


def header_text(feed: str, line: Column) -> Column:
    """A feed's header line as the feed's other lines are compared with it."""
    return _feed_text(FEEDS[feed], line)


def discover_header(lines: DataFrame, feed: str | None = None) -> str | None:
    """Line 1 of the first file in file_name order (cleaned for the bike feed).

    The filter on line_no reaches the Parquet scan, and the aggregate returns one value.
    """
    layout = FEEDS.get(feed) if feed else None
    first = F.min_by("line", "file_name")
    text = _feed_text(layout, first) if layout else first
    row = lines.filter(F.col("line_no") == 1).agg(text.alias("header")).first()
    return None if row is None else row["header"]


def parse_feed(lines: DataFrame, feed: str, header: str | None = None) -> DataFrame:
    """Classify and parse every line of one feed.

    Returns PARSED_COLUMNS: coordinates are set only for accepted lines, `reason` only for
    rejected ones, and `fields` holds the split line for jobs that read other fields.
    Works on batch and streaming DataFrames alike.
    """
    layout = FEEDS[feed]
    if header is None:
        header = discover_header(lines, feed)
    text = _feed_text(layout, F.col("line"))
    fields = split_fields(F.col("_text"))

    if header is None:
        is_header = F.lit(False)
    elif layout.header_case == "ignore":
        is_header = F.lower(F.col("_text")) == F.lit(header.lower())
        if header.isascii():
            # Lower-casing every line costs more than parsing it; only text of equal length can match.
            is_header = (F.length("_text") == len(header)) & is_header
    else:
        is_header = F.col("_text") == F.lit(header)
    if layout.variant_header_first_field is not None:
        first_field = F.get(F.col("_fields"), 0)
        is_header = is_header | (first_field == F.lit(layout.variant_header_first_field))

    def fld(i: int) -> Column:
        return F.get(F.col("_fields"), i)

    size = F.size(F.col("_fields"))
    width_ok = size >= layout.width if layout.min_width else size == layout.width
    code_ok = all_digits(fld(layout.code_field)) if layout.code_field is not None else F.lit(True)

    coord_pos = [layout.start_lat, layout.start_lon]
    if layout.end_lat is not None:
        coord_pos += [layout.end_lat, layout.end_lon]

    def coord_ok(i: int) -> Column:
        if layout.empty_coord_is_zero:
            return (fld(i) == "") | is_number(fld(i))
        return is_number(fld(i))

    number_ok = F.lit(True)
    for i in coord_pos:
        number_ok = number_ok & coord_ok(i)
    for i in layout.int_fields:
        number_ok = number_ok & is_integer(fld(i))

    status = (
        F.when(is_header, F.lit("header"))
        .when(width_ok & code_ok & number_ok, F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    reason = (
        F.when(F.col("status") != "rejected", F.lit(None).cast("string"))
        .when(~width_ok, F.lit("width"))
        .when(~code_ok, F.lit("code"))
        .otherwise(F.lit("number"))
    )

    def coord(i: int | None) -> Column:
        if i is None:
            return F.lit(None).cast("double")
        value = to_double(fld(i))
        if layout.empty_coord_is_zero:
            value = F.when(fld(i) == "", F.lit(0.0)).otherwise(value)
        return F.when(F.col("status") == "accepted", value)

    row = F.struct(
        F.lit(feed).alias("source"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        F.col("status"),
        reason.alias("reason"),
        coord(layout.start_lat).alias("start_lat"),
        coord(layout.start_lon).alias("start_lon"),
        coord(layout.end_lat).alias("end_lat"),
        coord(layout.end_lon).alias("end_lon"),
        F.col("_fields").alias("fields"),
    )
    # The one-row `inline` is a barrier for predicate pushdown: later filters on status or
    # coordinates run on the parsed values instead of being rewritten into copies of the
    # split-and-parse expression, so each line is split exactly once.
    return (
        lines.withColumn("_text", text)
        .withColumn("_fields", fields)
        .withColumn("status", status)
        .select(F.inline(F.array(row)))
    )


def accepted_trips(parsed: DataFrame) -> DataFrame:
    """Accepted lines of one parsed feed, as trips (TRIP_COLUMNS)."""
    return parsed.filter(F.col("status") == "accepted").select(*TRIP_COLUMNS)


def malformed() -> Column:
    """Whether a parsed line fails a strict load: a bad number, or any fault of a ride-hail line."""
    return (F.col("status") == "rejected") & ((F.col("reason") == "number") | (F.col("source") == "uber"))


def strict_trips(parsed: DataFrame) -> DataFrame:
    """accepted_trips that fails the job, naming file and line, at a malformed line."""
    place = F.concat(F.lit("malformed line "), F.col("line_no"), F.lit(" of "), F.col("file_name"))
    keep = F.when(malformed(), F.raise_error(place).cast("boolean")).otherwise(F.col("status") == "accepted")
    return parsed.filter(keep).select(*TRIP_COLUMNS)


def read_feed(lines: DataFrame, feed: str, header: str | None = None) -> DataFrame:
    """Accepted trips of one feed. Uber rows have no end columns."""
    trips = accepted_trips(parse_feed(lines, feed, header))
    cols = ["file_name", "line_no", "start_lat", "start_lon"]
    if FEEDS[feed].end_lat is not None:
        cols += ["end_lat", "end_lon"]
    return trips.select(*cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: source, file_name, line_no, the raw line and why it failed."""
    return parsed.filter(F.col("status") == "rejected").select(
        "source", "file_name", "line_no", "line", "reason"
    )


def feed_header(lines: DataFrame, source: str, clean: bool = False) -> DataFrame:
    """One row: the feed's first file, its line 1 as written and that line's field count."""
    first = lines.filter(F.col("line_no") == 1).agg(
        F.min("file_name").alias("file_name"), F.min_by("line", "file_name").alias("header")
    )
    text = clean_bike_line(F.col("header")) if clean else F.col("header")
    return first.select(
        F.lit(source).alias("source"),
        "file_name",
        "header",
        F.size(split_fields(text)).cast("int").alias("width"),
    )


# --- Subway entrances -------------------------------------------------------------------

ENTRANCE_LAT, ENTRANCE_LON = 3, 4
ENTRANCE_ROUTE_FIRST, ENTRANCE_ROUTE_SLOTS = 5, 11


def read_entrances(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Station coordinates and the non-empty route slots of each entrance line.

    Trailing quoted locations hold a comma and add fields after the route slots, which
    leaves fields 0 to 15 in place.
    """
    if header is None:
        header = discover_header(lines)
    f = split_fields(F.col("line"))
    lat, lon = F.get(F.col("_f"), ENTRANCE_LAT), F.get(F.col("_f"), ENTRANCE_LON)
    keep = is_number(lat) & is_number(lon)
    if header is not None:
        keep = keep & (F.col("line") != F.lit(header))
    slots = F.slice(F.col("_f"), ENTRANCE_ROUTE_FIRST + 1, ENTRANCE_ROUTE_SLOTS)
    return (
        lines.withColumn("_f", f)
        .filter(keep)
        .select(
            "file_name",
            "line_no",
            to_double(lat).alias("lat"),
            to_double(lon).alias("lon"),
            F.filter(slots, lambda r: r != "").alias("routes"),
        )
    )


# --- Proposed sites ---------------------------------------------------------------------

SITE_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?"
SITE_REGEX = r"^\[ *(" + SITE_NUMBER + r") *, *(" + SITE_NUMBER + r") *\]\z"


def parse_sites(lines: DataFrame) -> DataFrame:
    """Lines reading '[lat,lon]' (spaces allowed around the numbers) as (lat, lon) rows;
    other lines, blank ones included, are ignored. Duplicates are kept."""
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+\z", "")
    return (
        lines.select(text.alias("_t"))
        .filter(F.col("_t").rlike(SITE_REGEX))
        .select(
            F.regexp_extract("_t", SITE_REGEX, 1).cast("double").alias("lat"),
            F.regexp_extract("_t", SITE_REGEX, 2).cast("double").alias("lon"),
        )
    )


def read_sites(lines: DataFrame) -> DataFrame:
    """Distinct sites numbered from 0 in (lat, lon) order.

    The site list is a short, fixed list of proposed stops, so numbering it in one ordered
    window is cheap; trip data never passes through this step.
    """
    sites = parse_sites(lines).distinct()
    order = Window.orderBy("lat", "lon")
    return sites.select(
        (F.row_number().over(order) - 1).cast("int").alias("site_id"), "lat", "lon"
    )


def discover_headers(lines_by_feed: dict[str, DataFrame]) -> dict[str, str | None]:
    """discover_header for several feeds in one job over their first lines."""
    parts = [
        df.filter(F.col("line_no") == 1).select(
            F.lit(feed).alias("feed"), "file_name", _feed_text(FEEDS[feed], F.col("line")).alias("line")
        )
        for feed, df in lines_by_feed.items()
    ]
    if not parts:
        return {}
    firsts = parts[0]
    for p in parts[1:]:
        firsts = firsts.unionByName(p)
    rows = firsts.groupBy("feed").agg(F.min_by("line", "file_name").alias("header")).collect()
    found = {r["feed"]: r["header"] for r in rows}
    return {feed: found.get(feed) for feed in lines_by_feed}


def parse_feeds(lines_by_feed: dict[str, DataFrame], headers: dict | None = None) -> dict[str, DataFrame]:
    """parse_feed for each feed; headers not given are discovered in one job."""
    headers = dict(headers or {})
    missing = {f: df for f, df in lines_by_feed.items() if f not in headers}
    headers.update(discover_headers(missing))
    return {f: parse_feed(df, f, headers.get(f)) for f, df in lines_by_feed.items()}
