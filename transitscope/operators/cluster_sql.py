"""Reference SQL (DuckDB dialect) for the exact clustering reports; see feeds_sql.

MLlib's k-means has no SQL counterpart here; the fixed-start rounds are unrolled.
"""

from transitscope.operators.assign_sql import ASSIGN_CTES
from transitscope.operators.trips_sql import hav_sql, in_box_sql

_BOX_SITES = f"box_sites AS (SELECT site_id AS cluster_id, lat, lon FROM sites WHERE {in_box_sql('lat', 'lon')})"
_D2 = "((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon))"

CLUSTERING_COST_SQL = "WITH " + ASSIGN_CTES + "," + _BOX_SITES + f""",
d AS (SELECT p.file_name, p.line_no, p.side, min({_D2}) AS d2 FROM points p CROSS JOIN box_sites c
      GROUP BY p.file_name, p.line_no, p.side)
SELECT count(*) AS points, sum(d2) AS cost FROM d"""

CLUSTER_SIZES_SQL = "WITH " + ASSIGN_CTES + f""",
a AS (SELECT p.file_name, p.line_no, p.side,
             arg_min(s.site_id, ({hav_sql('p.lat', 'p.lon', 's.lat', 's.lon')}, s.site_id)) AS site_id,
             min({hav_sql('p.lat', 'p.lon', 's.lat', 's.lon')}) AS km
      FROM points p CROSS JOIN sites s GROUP BY p.file_name, p.line_no, p.side),
g AS (SELECT site_id, count(*) AS n, avg(km) AS mean_km FROM a GROUP BY site_id)
SELECT s.site_id, coalesce(g.n, 0) AS n, g.mean_km FROM sites s LEFT JOIN g USING (site_id)"""


def _round(i: int) -> str:
    prev = f"c{i - 1}"
    return f""",
a{i} AS (SELECT p.file_name, p.line_no, p.side, p.lat, p.lon,
              arg_min(c.cluster_id, ({_D2}, c.cluster_id)) AS cid
       FROM points p CROSS JOIN {prev} c GROUP BY p.file_name, p.line_no, p.side, p.lat, p.lon),
m{i} AS (SELECT cid, CAST(sum(CAST(lat AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS lat,
              CAST(sum(CAST(lon AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS lon, count(*) AS n
       FROM a{i} GROUP BY cid),
c{i} AS (SELECT c.cluster_id, coalesce(m.lat, c.lat) AS lat, coalesce(m.lon, c.lon) AS lon, coalesce(m.n, 0) AS n
       FROM {prev} c LEFT JOIN m{i} m ON m.cid = c.cluster_id)"""


HOTSPOTS_FIXED_START_SQL = (
    "WITH " + ASSIGN_CTES + "," + _BOX_SITES + ",\nc0 AS (SELECT cluster_id, lat, lon, 0 AS n FROM box_sites)"
    + "".join(_round(i) for i in range(1, 11))
    + "\nSELECT cluster_id, lat, lon, n FROM c10"
)
