"""Reference SQL (DuckDB dialect) for route assignment and the site/station reports.

These state the rules directly: every site is compared with every station and trip, which
is fine for checking small inputs and is exactly what the Spark plans avoid.
"""

from transitscope.operators.trips_sql import ENDPOINT_CTES, hav_sql
from transitscope.sources.feeds_sql import SITE_CTES, STATION_CTES

_HAV_SITE_START = hav_sql("s.lat", "s.lon", "o.start_lat", "o.start_lon")
_HAV_SITE_END = hav_sql("s.lat", "s.lon", "o.end_lat", "o.end_lon")

def assign_core_ctes(keys: tuple[str, ...] = ("file_name", "line_no")) -> str:
    """Nearest station, candidates, nearby trips and the cap over CTEs named sites,
    stations, stops and od; `keys` order the cap and identify a trip."""
    k = ", ".join(f"o.{c}" for c in keys)
    order = ", ".join(keys)
    return f"""
site_station AS (
  SELECT site_id, station_lat, station_lon, km FROM (
    SELECT s.site_id, t.lat AS station_lat, t.lon AS station_lon, {hav_sql('s.lat', 's.lon', 't.lat', 't.lon')} AS km,
           row_number() OVER (PARTITION BY s.site_id ORDER BY {hav_sql('s.lat', 's.lon', 't.lat', 't.lon')}, t.lat, t.lon) AS rn
    FROM sites s CROSS JOIN stations t) WHERE rn = 1),
cands AS (
  SELECT ss.site_id, unnest(t.routes) AS route
  FROM site_station ss JOIN stations t ON t.lat = ss.station_lat AND t.lon = ss.station_lon),
near AS (
  SELECT s.site_id, 'start' AS side, {k}, o.start_lat, o.start_lon, o.end_lat, o.end_lon,
         {_HAV_SITE_START} AS km
  FROM sites s CROSS JOIN od o WHERE {_HAV_SITE_START} < 0.5
  UNION ALL
  SELECT s.site_id, 'end' AS side, {k}, o.start_lat, o.start_lon, o.end_lat, o.end_lon,
         {_HAV_SITE_END} AS km
  FROM sites s CROSS JOIN od o WHERE {_HAV_SITE_END} < 0.5),
capped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, side ORDER BY {order}) AS rn FROM near)
  WHERE rn <= 50)
"""


ASSIGN_CTES = ENDPOINT_CTES + "," + STATION_CTES + "," + SITE_CTES + "," + assign_core_ctes()


def _vote_ctes(source: str) -> str:
    return f""",
dist AS (
  SELECT c.site_id, c.start_lat, c.start_lon, c.end_lat, c.end_lon, st.route,
         CASE WHEN c.side = 'start' THEN {hav_sql('c.end_lat', 'c.end_lon', 'st.lat', 'st.lon')}
              ELSE {hav_sql('c.start_lat', 'c.start_lon', 'st.lat', 'st.lon')} END AS km
  FROM {source} c JOIN cands k ON k.site_id = c.site_id JOIN stops st ON st.route = k.route),
best AS (
  SELECT site_id, start_lat, start_lon, end_lat, end_lon, route, km FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, start_lat, start_lon, end_lat, end_lon ORDER BY km, route) AS rn
    FROM dist) WHERE rn = 1),
votes AS (SELECT site_id, route, count(*) AS votes FROM best GROUP BY site_id, route),
win AS (
  SELECT site_id, route, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY votes DESC, route) AS rn FROM votes) WHERE rn = 1)
"""


_ASSIGN_SELECT = """
SELECT s.site_id, s.lat, s.lon, w.route, coalesce(w.votes, 0) AS votes FROM sites s LEFT JOIN win w USING (site_id)"""

NEAREST_STATION_SQL = "WITH " + ASSIGN_CTES + "SELECT * FROM site_station"
CANDIDATE_ROUTES_SQL = "WITH " + ASSIGN_CTES + "SELECT * FROM cands"
TRIPS_NEAR_SQL = "WITH " + ASSIGN_CTES + "SELECT site_id, side, file_name, line_no, km FROM near"
CAPPED_TRIPS_SQL = "WITH " + ASSIGN_CTES + "SELECT site_id, side, file_name, line_no, km FROM capped"
BEST_ROUTE_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + "SELECT * FROM best"
ROUTE_VOTES_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + "SELECT * FROM votes"
ASSIGN_ROUTES_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + _ASSIGN_SELECT
ASSIGN_ROUTES_UNCAPPED_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("near") + _ASSIGN_SELECT

SITE_CATCHMENT_COUNTS_SQL = "WITH " + ASSIGN_CTES + """,
sides AS (SELECT site_id, side FROM sites CROSS JOIN (VALUES ('start'), ('end')) v(side)),
c AS (SELECT site_id, side, count(*) AS trips,
             count(DISTINCT (start_lat, start_lon, end_lat, end_lon)) AS distinct_trips
      FROM near GROUP BY site_id, side)
SELECT site_id, side, coalesce(trips, 0) AS trips, coalesce(distinct_trips, 0) AS distinct_trips
FROM sides LEFT JOIN c USING (site_id, side)"""

SITE_SOURCE_MIX_SQL = "WITH " + ASSIGN_CTES + f""",
c AS (SELECT s.site_id, p.source, count(*) AS n FROM sites s CROSS JOIN points p
      WHERE {hav_sql('s.lat', 's.lon', 'p.lat', 'p.lon')} < 0.5 GROUP BY s.site_id, p.source)
SELECT site_id, source, n, n / sum(n) OVER (PARTITION BY site_id) AS share FROM c"""

SITE_TO_SITE_FLOWS_SQL = "WITH " + ASSIGN_CTES + """,
f AS (SELECT file_name, line_no, arg_min(site_id, (km, site_id)) AS s FROM near WHERE side = 'start' GROUP BY ALL),
t AS (SELECT file_name, line_no, arg_min(site_id, (km, site_id)) AS s FROM near WHERE side = 'end' GROUP BY ALL)
SELECT f.s AS from_site, t.s AS to_site, count(*) AS trips FROM f JOIN t USING (file_name, line_no)
GROUP BY f.s, t.s"""

TRIP_NEAREST_STATION_SQL = "WITH " + ASSIGN_CTES + f""",
s1 AS (SELECT file_name, line_no, arg_min((t.lat, t.lon), ({hav_sql('o.start_lat', 'o.start_lon', 't.lat', 't.lon')}, t.lat, t.lon)) AS st,
              min({hav_sql('o.start_lat', 'o.start_lon', 't.lat', 't.lon')}) AS km
       FROM od o CROSS JOIN stations t GROUP BY file_name, line_no),
e1 AS (SELECT file_name, line_no, arg_min((t.lat, t.lon), ({hav_sql('o.end_lat', 'o.end_lon', 't.lat', 't.lon')}, t.lat, t.lon)) AS st,
              min({hav_sql('o.end_lat', 'o.end_lon', 't.lat', 't.lon')}) AS km
       FROM od o CROSS JOIN stations t GROUP BY file_name, line_no)
SELECT file_name, line_no, s1.st[1] AS start_station_lat, s1.st[2] AS start_station_lon, s1.km AS start_km,
       e1.st[1] AS end_station_lat, e1.st[2] AS end_station_lon, e1.km AS end_km
FROM s1 JOIN e1 USING (file_name, line_no)"""

ROUTE_REACH_SQL = "WITH " + ASSIGN_CTES + f""",
a AS (SELECT DISTINCT o.file_name, o.line_no, st.route FROM od o JOIN stops st
      ON {hav_sql('o.start_lat', 'o.start_lon', 'st.lat', 'st.lon')} < 0.5),
b AS (SELECT DISTINCT o.file_name, o.line_no, st.route FROM od o JOIN stops st
      ON {hav_sql('o.end_lat', 'o.end_lon', 'st.lat', 'st.lon')} < 0.5),
c AS (SELECT route, count(*) AS trips FROM a JOIN b USING (file_name, line_no, route) GROUP BY route)
SELECT r.route, coalesce(c.trips, 0) AS trips FROM (SELECT DISTINCT route FROM stops) r LEFT JOIN c USING (route)"""

STATION_DEMAND_SQL = "WITH " + ASSIGN_CTES + f""",
pn AS (SELECT p.file_name, p.line_no, p.side,
              arg_min((t.lat, t.lon), ({hav_sql('p.lat', 'p.lon', 't.lat', 't.lon')}, t.lat, t.lon)) AS st,
              min({hav_sql('p.lat', 'p.lon', 't.lat', 't.lon')}) AS km
       FROM points p CROSS JOIN stations t GROUP BY p.file_name, p.line_no, p.side),
c AS (SELECT st[1] AS lat, st[2] AS lon, count(*) AS n, count(*) FILTER (WHERE km < 0.5) AS within_500m
      FROM pn GROUP BY ALL)
SELECT t.lat, t.lon, coalesce(c.n, 0) AS n, coalesce(c.within_500m, 0) AS within_500m
FROM stations t LEFT JOIN c USING (lat, lon)"""

ASSIGNMENTS_TEXT_ROUNDTRIP_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + f""",
assigned AS ({_ASSIGN_SELECT})
SELECT lat, lon, route FROM assigned"""
ASSIGNMENTS_CSV_EXPORT_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + f""",
assigned AS ({_ASSIGN_SELECT})
SELECT lat AS latitude, lon AS longitude, route AS train_line FROM assigned"""

SITE_COVERAGE_SQL = "WITH " + ASSIGN_CTES + f""",
cov AS (SELECT p.file_name, p.line_no, p.side, p.source,
               bool_or({hav_sql('s.lat', 's.lon', 'p.lat', 'p.lon')} < 0.5) AS near
        FROM points p CROSS JOIN sites s GROUP BY p.file_name, p.line_no, p.side, p.source)
SELECT source, count(*) AS points, count(*) FILTER (WHERE near) AS covered,
       count(*) FILTER (WHERE near) / count(*) AS share
FROM cov GROUP BY source"""
