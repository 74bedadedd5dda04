"""Reference SQL (DuckDB dialect) for the map layers; see feeds_sql."""

from transitscope.config import PROPOSED_COLOR, ROUTE_FAMILY_COLORS, STATION_COLOR
from transitscope.operators.assign_sql import ASSIGN_CTES, _ASSIGN_SELECT, _vote_ctes
from transitscope.operators.trips_sql import hav_sql

DENSITY_CTES = ASSIGN_CTES + """,
cells AS (
  SELECT floor(CAST(round(lat * 1000000.0) AS BIGINT) / 1000.0) AS i,
         floor(CAST(round(lon * 1000000.0) AS BIGINT) / 1000.0) AS j
  FROM points),
density AS (
  SELECT (i + 0.5) * 1000 / 1000000.0 AS lat, (j + 0.5) * 1000 / 1000000.0 AS lon, count(*) AS n
  FROM cells GROUP BY i, j)
"""

DENSITY_SQL = "WITH " + DENSITY_CTES + "SELECT * FROM density"

OVERLAY_SQL = "WITH " + ASSIGN_CTES + f"""
SELECT 'proposed' AS layer, lat, lon, '{PROPOSED_COLOR}' AS color FROM sites
UNION ALL
SELECT 'station' AS layer, lat, lon, '{STATION_COLOR}' AS color FROM stations"""

_FAMILIES = ", ".join(f"('{r}', '{c}')" for r, c in ROUTE_FAMILY_COLORS.items())

ROUTE_FAMILIES_SQL = "WITH " + ASSIGN_CTES + _vote_ctes("capped") + f""",
assigned AS ({_ASSIGN_SELECT}),
families(route, color) AS (VALUES {_FAMILIES})
SELECT a.site_id, a.lat, a.lon, a.route, f.color FROM assigned a LEFT JOIN families f USING (route)"""

UNDERSERVED_CELLS_SQL = "WITH " + DENSITY_CTES + f""",
d AS (SELECT c.lat, c.lon, c.n, min({hav_sql('c.lat', 'c.lon', 't.lat', 't.lon')}) AS km
      FROM density c CROSS JOIN stations t GROUP BY c.lat, c.lon, c.n)
SELECT lat, lon, n, km FROM d WHERE km >= 0.5"""
