"""transitscope: trip-location analytics on Spark.

Cleans and pools taxi, ride-hail and bike-share trip feeds, finds demand hotspots with
k-means, matches proposed stops to subway stations and routes, and produces density and
map-layer tables. Every step is a DataFrame operation planned by Catalyst.

Subpackages:

- ``sources``: raw line tables, feed readers with quarantine, and text/CSV/zip formats.
- ``functions``: column expressions (field splitting, number tests, great-circle distance).
- ``operators``: trips, stations, spatial joins, route assignment, clustering, map layers.
- ``plans``: the staged pipeline with reusable, parameter-checked stage outputs.
- ``streaming``: Structured Streaming versions of ingest, density and quarantine.
"""

__version__ = "0.1.0"
