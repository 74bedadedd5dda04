"""Heat-map counts that follow reissued files.

Every delivery of files adds its points per file and grid cell to a folder of its own, with a list
of its files. The newest delivery that has a file speaks for it, so an older version is withdrawn
without opening any other file, and delivering a file twice changes nothing.

Layout under the root: ``<root>/<number>/files`` and ``<root>/<number>/cells``, and
``<root>/<number>/complete`` once both are written. Deliveries without it are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.config import CITY_BOX, DENSITY_CELL_DEG, Box
from transitscope.operators import layers as L
from transitscope.operators import trips as T
from transitscope.sources import feeds as FD

FILES = "source string, file_name string, header string, delivery int"
CELLS = "source string, file_name string, i bigint, j bigint, n bigint"


class FileCounts:
    """Points per grid cell of all files delivered so far; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, box: Box = CITY_BOX, cell_deg: float = DENSITY_CELL_DEG):
        self.spark, self.root, self.box, self.cell_deg = spark, root.rstrip("/"), box, cell_deg

    def deliveries(self) -> list[int]:
        names = sorted(int(name) for name in storage.list_names(self.spark, self.root) if name.isdigit())
        return [n for n in names if storage.exists(self.spark, f"{self.root}/{n}/complete")]

    def _files(self) -> DataFrame:
        paths = [f"{self.root}/{n}/files" for n in self.deliveries()]
        return self.spark.read.schema(FILES).parquet(*paths) if paths else self.spark.createDataFrame([], FILES)

    def take_in(self, lines_by_feed: dict[str, DataFrame]) -> None:
        """Add a delivery: the line tables of new and reissued files. No other file is read.

        A feed's header is line 1 of its first file, which may have come with an earlier delivery.
        """
        known = [int(name) for name in storage.list_names(self.spark, self.root) if name.isdigit()]
        number = max(known, default=0) + 1
        files = [
            lines.groupBy(F.lit(feed).alias("source"), "file_name")
            .agg(F.max(F.when(F.col("line_no") == 1, FD.header_text(feed, F.col("line")))).alias("header"))
            .withColumn("delivery", F.lit(number))
            for feed, lines in lines_by_feed.items()
        ]
        path = f"{self.root}/{number}"
        reduce(DataFrame.unionByName, files).write.parquet(f"{path}/files")
        new = self.spark.read.schema(FILES).parquet(f"{path}/files")
        firsts = self._newest(self._files().unionByName(new)).where("header IS NOT NULL").groupBy("source")
        headers = {r["source"]: r["header"] for r in firsts.agg(F.min_by("header", "file_name").alias("header")).collect()}
        headers = {feed: headers.get(feed) for feed in lines_by_feed}
        points = T.build_points(T.pooled_trips(FD.parse_feeds(lines_by_feed, headers)), self.box)
        L.cell_counts(points, self.cell_deg, ("source", "file_name")).write.parquet(f"{path}/cells")
        storage.write_json(self.spark, f"{path}/complete", {"delivery": number})

    @staticmethod
    def _newest(files: DataFrame) -> DataFrame:
        """Each file's newest version."""
        return files.groupBy("source", "file_name").agg(F.max_by("header", "delivery").alias("header"), F.max("delivery").alias("delivery"))

    def density(self) -> DataFrame:
        """Points per cell (lat, lon, n) from the newest version of every file."""
        newest = self._newest(self._files()).drop("header")
        parts = [
            self.spark.read.schema(CELLS).parquet(f"{self.root}/{n}/cells").withColumn("delivery", F.lit(n))
            for n in self.deliveries()
        ]
        cells = reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], CELLS + ", delivery int")
        cells = cells.join(newest, ["source", "file_name", "delivery"], "left_semi")
        return L.cell_centers(cells.groupBy("i", "j").agg(F.sum("n").alias("n")), self.cell_deg)
