"""Raw line tables.

Each feed is stored as text lines with their origin: ``file_name`` (path of the source
file), ``line_no`` (1-based line number in that file) and ``line`` (the text). Only the
columns a job uses are read, so a reader that needs just the first line of each file
touches little more than the ``line_no`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# The table names of the four trip feeds, the entrance list and the proposed sites.
FEED_TABLES = {
    "yellow": "yellow_lines",
    "green": "green_lines",
    "uber": "uber_lines",
    "bike": "bike_lines",
}
ENTRANCE_TABLE = "entrance_lines"
SITE_TABLE = "site_lines"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


#: A table is dealt over the cores only up to this size, in parts of at least SPREAD_PART_BYTES.
SPREAD_MAX_BYTES = 1 << 30
SPREAD_PART_BYTES = 1 << 18


def spread(df: DataFrame, size: int) -> DataFrame:
    """Round-robin a small table that arrives in fewer partitions than the session has cores.

    A table stored as one Parquet row group would otherwise run every later narrow step in one
    task. Large tables are never shuffled here, whatever the number of cores.
    """
    parts = min(df.sparkSession.sparkContext.defaultParallelism, -(-size // SPREAD_PART_BYTES))
    if size <= SPREAD_MAX_BYTES and df.rdd.getNumPartitions() < parts:
        return df.repartition(parts)
    return df


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A line table with exactly the columns file_name, line_no, line."""
    whole = read_table(spark, data_dir, table)
    size = int(whole._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return spread(whole.select("file_name", "line_no", "line"), size)


def read_feed_lines(spark: SparkSession, data_dir: str, feeds=None) -> dict[str, DataFrame]:
    feeds = feeds or list(FEED_TABLES)
    return {f: read_lines(spark, data_dir, FEED_TABLES[f]) for f in feeds}
