"""Reference SQL (DuckDB dialect) for the trip tables and reports; see feeds_sql."""

from transitscope.sources.feeds_sql import TRIPS_CTES

BOX = (40.495992, 40.915568, -74.257159, -73.699215)


def in_box_sql(lat: str, lon: str) -> str:
    lo_lat, hi_lat, lo_lon, hi_lon = BOX
    return (
        f"coalesce({lat} > {lo_lat}::DOUBLE AND {lat} < {hi_lat}::DOUBLE AND {lon} > {lo_lon}::DOUBLE"
        f" AND {lon} < {hi_lon}::DOUBLE AND NOT isnan({lat}) AND NOT isnan({lon}), false)"
    )


def hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    sl = f"sin(radians(({lat2}) - ({lat1})) / 2)"
    so = f"sin(radians(({lon2}) - ({lon1})) / 2)"
    a = f"({sl} * {sl} + cos(radians({lat1})) * cos(radians({lat2})) * {so} * {so})"
    a = f"least(greatest({a}, 0.0), 1.0)"
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


ENDPOINT_CTES = TRIPS_CTES + f""",
endpoints AS (
  SELECT source, file_name, line_no, 'start' AS side, start_lat AS lat, start_lon AS lon FROM trips
  UNION ALL
  SELECT source, file_name, line_no, 'end' AS side, end_lat AS lat, end_lon AS lon FROM trips WHERE source <> 'uber'),
points AS (SELECT * FROM endpoints WHERE {in_box_sql('lat', 'lon')}),
od AS (
  SELECT source, file_name, line_no, start_lat, start_lon, end_lat, end_lon FROM trips
  WHERE source IN ('yellow', 'green') AND {in_box_sql('start_lat', 'start_lon')} AND {in_box_sql('end_lat', 'end_lon')})
"""

TRIP_ENDPOINTS_SQL = "WITH " + ENDPOINT_CTES + "SELECT * FROM endpoints"
BUILD_POINTS_SQL = "WITH " + ENDPOINT_CTES + "SELECT * FROM points"
BUILD_OD_SQL = "WITH " + ENDPOINT_CTES + "SELECT * FROM od"
TRIP_DISTANCE_SQL = "WITH " + ENDPOINT_CTES + f"""
SELECT file_name, line_no, source, {hav_sql('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS km FROM od"""
HEAD_TRIPS_SQL = "WITH " + ENDPOINT_CTES + "SELECT * FROM trips ORDER BY file_name, line_no LIMIT 100"
COLUMN_COUNTS_SQL = "WITH " + ENDPOINT_CTES + """
SELECT count(*) AS rows, count(source) AS source_n, count(file_name) AS file_name_n, count(line_no) AS line_no_n,
       count(start_lat) AS start_lat_n, count(start_lon) AS start_lon_n, count(end_lat) AS end_lat_n,
       count(end_lon) AS end_lon_n
FROM trips"""
DUPLICATE_TRIPS_SQL = "WITH " + ENDPOINT_CTES + """
SELECT start_lat, start_lon, end_lat, end_lon, count(*) AS copies, count(DISTINCT file_name) AS files
FROM od GROUP BY ALL HAVING count(*) > 1"""
POINT_WEIGHTS_SQL = "WITH " + ENDPOINT_CTES + "SELECT lat, lon, count(*) AS n FROM points GROUP BY lat, lon"
SOURCE_BOX_SHARE_SQL = "WITH " + ENDPOINT_CTES + f"""
SELECT source, side, count(*) AS points,
       count(*) FILTER (WHERE {in_box_sql('lat', 'lon')}) AS in_box,
       count(*) FILTER (WHERE lat = 0.0 AND lon = 0.0) AS zero,
       count(*) FILTER (WHERE isnan(lat) OR isnan(lon)) AS nan
FROM endpoints GROUP BY source, side"""
HOT_PICKUP_PAIRS_SQL = "WITH " + ENDPOINT_CTES + """,
c AS (SELECT source, lat, lon, count(*) AS n FROM points
      WHERE source IN ('yellow', 'green') AND side = 'start' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, lat, lon) AS INTEGER) AS rank FROM c)
SELECT source, rank, lat, lon, n FROM r WHERE rank <= 10"""
LATE_TRIPS_BY_FILE_SQL = "WITH " + ENDPOINT_CTES + """,
a AS (
  SELECT source, file_name,
         CASE WHEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN substr(f[2], 1, 7) END AS m,
         regexp_extract(file_name, '([0-9]{4}-[0-9]{2})', 1) AS fm
  FROM parsed WHERE status = 'accepted' AND source IN ('yellow', 'green'))
SELECT source, file_name, count(*) AS trips,
       count(*) FILTER (WHERE m < fm) AS late,
       count(*) FILTER (WHERE m > fm) AS ahead,
       count(*) FILTER (WHERE m IS NULL) AS unparsed
FROM a GROUP BY source, file_name"""
INGEST_AUDIT_SQL = "WITH " + ENDPOINT_CTES + """,
pc AS (SELECT file_name, count(*) AS in_box_points FROM points GROUP BY file_name),
lc AS (
  SELECT source, file_name, count(*) AS lines,
         count(*) FILTER (WHERE status = 'header') AS headers,
         count(*) FILTER (WHERE status = 'accepted') AS accepted,
         count(*) FILTER (WHERE status = 'rejected') AS rejected
  FROM parsed GROUP BY source, file_name)
SELECT lc.*, coalesce(pc.in_box_points, 0) AS in_box_points FROM lc LEFT JOIN pc USING (file_name)"""
BIKE_OVERLAP_LINES_SQL = "WITH " + ENDPOINT_CTES + """,
c AS (SELECT replace(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '"', '') AS line, file_name
      FROM parsed WHERE source = 'bike' AND status <> 'header')
SELECT line, count(DISTINCT file_name) AS files, count(*) AS copies FROM c GROUP BY line
HAVING count(DISTINCT file_name) >= 2"""

POINTS_TEXT_ROUNDTRIP_SQL = "WITH " + ENDPOINT_CTES + "SELECT lat, lon FROM points"
OD_CSV_ROUNDTRIP_SQL = "WITH " + ENDPOINT_CTES + "SELECT start_lat, start_lon, end_lat, end_lon FROM od"
