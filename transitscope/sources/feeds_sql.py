"""Reference SQL (DuckDB dialect) for the feed readers, written independently of the Spark
code and used by the tests to check it. Each constant is one complete query over the line
tables registered as views under their table names.

The fragments below are common table expressions shared by the queries.
"""

NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN"
INT = r"[+-]?[0-9]+"


def _isnum(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}, ' '), '{NUM}'), false)"


def _isint(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}, ' '), '{INT}'), false)"


def _num(x: str) -> str:
    return f"TRY_CAST(trim({x}, ' ') AS DOUBLE)"


def _split(x: str) -> str:
    return f"string_split(regexp_replace({x}, ',+$', ''), ',')"


_Y_NUMS = " AND ".join(f"(f[{i}] = '' OR {_isnum(f'f[{i}]')})" for i in (6, 7, 10, 11))
_Y_NUM0 = {i: f"CASE WHEN f[{i}] = '' THEN 0.0 ELSE {_num(f'f[{i}]')} END" for i in (6, 7, 10, 11)}
_G_NUMS = " AND ".join(_isnum(f"f[{i}]") for i in (6, 7, 8, 9))
_U_NUMS = " AND ".join(_isnum(f"f[{i}]") for i in (2, 3))
_B_NUMS = " AND ".join([_isint(f"f[{i}]") for i in (1, 4, 8, 12, 15)] + [_isnum(f"f[{i}]") for i in (6, 7, 10, 11)])
_CLEAN = "replace(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '\"', '')"

# Parsed lines of each feed: source, file_name, line_no, line, f, status, reason.
PARSED_CTES = f"""
yellow_h AS (SELECT arg_min(line, file_name) AS h FROM yellow_lines WHERE line_no = 1),
yellow_s AS (
  SELECT file_name, line_no, line, {_split('line')} AS f,
         coalesce(lower(line) = (SELECT lower(h) FROM yellow_h), false) AS is_h
  FROM yellow_lines),
yellow_p AS (
  SELECT 'yellow' AS source, file_name, line_no, line, f,
    CASE WHEN is_h THEN 'header'
         WHEN len(f) = 18 AND coalesce(regexp_full_match(f[8], '\\p{{Nd}}*'), false) AND {_Y_NUMS}
         THEN 'accepted' ELSE 'rejected' END AS status,
    CASE WHEN is_h THEN NULL WHEN len(f) <> 18 THEN 'width'
         WHEN NOT coalesce(regexp_full_match(f[8], '\\p{{Nd}}*'), false) THEN 'code'
         WHEN NOT ({_Y_NUMS}) THEN 'number' END AS reason,
    {_Y_NUM0[7]} AS start_lat, {_Y_NUM0[6]} AS start_lon, {_Y_NUM0[11]} AS end_lat, {_Y_NUM0[10]} AS end_lon
  FROM yellow_s),
green_h AS (SELECT arg_min(line, file_name) AS h FROM green_lines WHERE line_no = 1),
green_s AS (
  SELECT file_name, line_no, line, {_split('line')} AS f,
         coalesce(line = (SELECT h FROM green_h), false) AS is_h
  FROM green_lines),
green_p AS (
  SELECT 'green' AS source, file_name, line_no, line, f,
    CASE WHEN is_h THEN 'header' WHEN len(f) = 20 AND {_G_NUMS} THEN 'accepted' ELSE 'rejected' END AS status,
    CASE WHEN is_h THEN NULL WHEN len(f) <> 20 THEN 'width' WHEN NOT ({_G_NUMS}) THEN 'number' END AS reason,
    {_num('f[7]')} AS start_lat, {_num('f[6]')} AS start_lon, {_num('f[9]')} AS end_lat, {_num('f[8]')} AS end_lon
  FROM green_s),
uber_h AS (SELECT arg_min(line, file_name) AS h FROM uber_lines WHERE line_no = 1),
uber_s AS (
  SELECT file_name, line_no, line, {_split('line')} AS f,
         coalesce(line = (SELECT h FROM uber_h), false) AS is_h
  FROM uber_lines),
uber_p AS (
  SELECT 'uber' AS source, file_name, line_no, line, f,
    CASE WHEN is_h THEN 'header' WHEN len(f) >= 4 AND {_U_NUMS} THEN 'accepted' ELSE 'rejected' END AS status,
    CASE WHEN is_h THEN NULL WHEN len(f) < 4 THEN 'width' WHEN NOT ({_U_NUMS}) THEN 'number' END AS reason,
    {_num('f[2]')} AS start_lat, {_num('f[3]')} AS start_lon, CAST(NULL AS DOUBLE) AS end_lat, CAST(NULL AS DOUBLE) AS end_lon
  FROM uber_s),
bike_c AS (SELECT file_name, line_no, line, {_CLEAN} AS c FROM bike_lines),
bike_h AS (SELECT arg_min(c, file_name) AS h FROM bike_c WHERE line_no = 1),
bike_s AS (
  SELECT file_name, line_no, line, {_split('c')} AS f,
         coalesce(c = (SELECT h FROM bike_h), false) OR {_split('c')}[1] = 'Trip Duration' AS is_h
  FROM bike_c),
bike_p AS (
  SELECT 'bike' AS source, file_name, line_no, line, f,
    CASE WHEN is_h THEN 'header' WHEN len(f) = 15 AND {_B_NUMS} THEN 'accepted' ELSE 'rejected' END AS status,
    CASE WHEN is_h THEN NULL WHEN len(f) <> 15 THEN 'width' WHEN NOT ({_B_NUMS}) THEN 'number' END AS reason,
    {_num('f[6]')} AS start_lat, {_num('f[7]')} AS start_lon, {_num('f[10]')} AS end_lat, {_num('f[11]')} AS end_lon
  FROM bike_s),
parsed AS (
  SELECT * FROM yellow_p UNION ALL SELECT * FROM green_p
  UNION ALL SELECT * FROM uber_p UNION ALL SELECT * FROM bike_p)
"""

TRIPS_CTES = PARSED_CTES + """,
trips AS (
  SELECT source, file_name, line_no, start_lat, start_lon, end_lat, end_lon
  FROM parsed WHERE status = 'accepted')
"""

_READER = "SELECT file_name, line_no, start_lat, start_lon, end_lat, end_lon FROM {feed}_p WHERE status = 'accepted'"

READ_YELLOW_SQL = "WITH " + PARSED_CTES + _READER.format(feed="yellow")
READ_GREEN_SQL = "WITH " + PARSED_CTES + _READER.format(feed="green")
READ_UBER_SQL = "WITH " + PARSED_CTES + "SELECT file_name, line_no, start_lat, start_lon FROM uber_p WHERE status = 'accepted'"
READ_BIKE_SQL = "WITH " + PARSED_CTES + _READER.format(feed="bike")

QUARANTINE_REJECTS_SQL = "WITH " + PARSED_CTES + """
SELECT source, file_name, line_no, line, reason FROM parsed WHERE status = 'rejected'"""

POOLED_TRIPS_SQL = "WITH " + TRIPS_CTES + "SELECT * FROM trips"

FEED_HEADER_SQL = f"""
WITH heads AS (
  SELECT 'yellow' AS source, file_name, line FROM yellow_lines WHERE line_no = 1
  UNION ALL SELECT 'green', file_name, line FROM green_lines WHERE line_no = 1
  UNION ALL SELECT 'uber', file_name, line FROM uber_lines WHERE line_no = 1
  UNION ALL SELECT 'bike', file_name, line FROM bike_lines WHERE line_no = 1
  UNION ALL SELECT 'entrance', file_name, line FROM entrance_lines WHERE line_no = 1),
firsts AS (SELECT source, min(file_name) AS file_name, arg_min(line, file_name) AS header FROM heads GROUP BY source)
SELECT source, file_name, header,
  CAST(len({_split("CASE WHEN source = 'bike' THEN " + _CLEAN.replace('line', 'header') + " ELSE header END")}) AS INTEGER) AS width
FROM firsts
"""

# Stations from entrance lines, and proposed sites.
STATION_CTES = f"""
entrance_h AS (SELECT arg_min(line, file_name) AS h FROM entrance_lines WHERE line_no = 1),
entrance_s AS (SELECT file_name, line_no, line, {_split('line')} AS f FROM entrance_lines),
entrances AS (
  SELECT file_name, line_no, {_num('f[4]')} AS lat, {_num('f[5]')} AS lon,
         list_filter(f[6:16], lambda r: r <> '') AS routes
  FROM entrance_s
  WHERE coalesce(line <> (SELECT h FROM entrance_h), true) AND {_isnum('f[4]')} AND {_isnum('f[5]')}),
stations AS (
  SELECT lat, lon, list_sort(list_distinct(flatten(list(routes)))) AS routes
  FROM entrances GROUP BY lat, lon HAVING len(list_distinct(flatten(list(routes)))) > 0),
stops AS (SELECT DISTINCT unnest(routes) AS route, lat, lon FROM stations)
"""

_SITE_RE = r"\[ *([+-]?[0-9]+(?:\.[0-9]*)?) *, *([+-]?[0-9]+(?:\.[0-9]*)?) *\]"
SITE_CTES = f"""
site_t AS (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM site_lines),
site_d AS (
  SELECT DISTINCT CAST(regexp_extract(t, '{_SITE_RE}', 1) AS DOUBLE) AS lat,
                  CAST(regexp_extract(t, '{_SITE_RE}', 2) AS DOUBLE) AS lon
  FROM site_t WHERE regexp_full_match(t, '{_SITE_RE}')),
sites AS (SELECT CAST(row_number() OVER (ORDER BY lat, lon) - 1 AS INTEGER) AS site_id, lat, lon FROM site_d)
"""

READ_ENTRANCES_SQL = "WITH " + STATION_CTES + "SELECT file_name, line_no, lat, lon, routes FROM entrances"
READ_SITES_SQL = "WITH " + SITE_CTES + "SELECT * FROM sites"
BUILD_STATIONS_SQL = "WITH " + STATION_CTES + "SELECT * FROM stations"
ROUTE_STOPS_SQL = "WITH " + STATION_CTES + "SELECT route, lat, lon FROM stops"
