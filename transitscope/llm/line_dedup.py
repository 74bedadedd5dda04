"""Removing lines that many documents share, with counts kept in levelled sorted runs.

Documents arrive in batches. A batch first drops the line keys already known to be common
(a merge anti-join with the settled runs), then writes what is left as a sorted run: each key
with its number of documents. When a level holds `fanout` runs they are compacted into one run
of the next level; keys that reach the threshold move to the settled runs. So a key is
rewritten once per level, and common lines stop being counted. Everything is DataFrame work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.llm.common import saved, text_key, whole_text
from transitscope.operators.spatial import broadcast_checked

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """96-bit hash of a line without outer white space and with A-Z in lower case; null where
    nothing is left of it."""
    plain = F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)
    return F.when(plain != "", F.struct(F.xxhash64(plain).alias("h1"), F.hash(plain).alias("h2")))


class LineRuns:
    """Sorted runs of line keys with their numbers of documents, in levels, in shared storage."""

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = 2):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.levels: list[list[str]] = [[]]
        self.settled: list[str] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, run: DataFrame) -> str:
        """A run is bucketed and sorted by key, so that runs join and merge without a shuffle."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", storage.fresh_dir(self.spark, "line-run"))
            .saveAsTable(name)
        )
        return name

    def _union(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.table(n) for n in names])

    def add(self, keys: DataFrame) -> None:
        """Take in a batch: one row (h1, h2) for each document and distinct line key."""
        for name in self.settled:
            keys = keys.join(self.spark.table(name).hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(keys.groupBy(*KEY).agg(F.count("*").alias("n"))))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                self._compact(level)

    def _compact(self, level: int) -> None:
        total = self._union(self.levels[level]).groupBy(*KEY).agg(F.sum("n").alias("n"))
        name = self._write(total)
        if level + 1 == len(self.levels):
            self.levels.append([])
        run = self.spark.table(name)
        self.settled.append(self._write(run.where(F.col("n") >= self.min_documents).select(*KEY)))
        self._forget(self.levels[level])
        self.levels[level] = []
        self.levels[level + 1].append(name)

    def common(self) -> DataFrame:
        """The keys found in at least `min_documents` documents of all batches so far."""
        runs = [name for level in self.levels for name in level]
        if not runs:
            return self.spark.createDataFrame([], "h1 long, h2 int")
        total = self._union(runs).groupBy(*KEY).agg(F.sum("n").alias("n"))
        found = total.where(F.col("n") >= self.min_documents).select(*KEY)
        return saved(found, "common-lines")

    def _forget(self, names: list[str]) -> None:
        """Drop the table names of this object's own runs from the session; the files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def close(self) -> None:
        self._forget([*self.settled, *(name for level in self.levels for name in level)])


def without(lines: Column, hits: Column) -> Column:
    """The array `lines` without the elements at the ascending positions `hits`: the stretches
    between them, so the cost stays linear in the text."""
    ends = F.concat(hits, F.array(F.size(lines)))

    def stretch(end: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(-1)).otherwise(F.get(hits, i - 1))
        return F.slice(lines, before + 2, end - before - 1)

    return F.flatten(F.transform(ends, stretch))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Struct `doc` (the input's columns as they came), n_lines before, n_dropped, and `kept`: the
    text without the lines whose key occurs in `min_documents` rows or more.

    Null and empty texts are one empty line. Lines of white space only have no key and stay.
    Each row counts as a document, also where ids or whole rows repeat.
    """
    keys = saved(
        docs.select(
            F.col("doc_id"),
            text_key().alias("text_key"),
            F.transform(lines_of(whole_text()), line_key).alias("keys"),
        ),
        "line-keys",
    )
    runs = LineRuns(docs.sparkSession, min_documents)
    try:
        for i in range(batches):
            batch = keys.where(F.pmod("text_key", F.lit(batches)) == i)
            distinct = batch.select(F.explode(F.array_distinct("keys")).alias("key"))
            runs.add(distinct.where("key IS NOT NULL").select("key.*"))
        common = runs.common()
    finally:
        runs.close()

    lines = keys.select("doc_id", "text_key", F.posexplode("keys").alias("at", "key"))
    hits = (
        lines.where("key IS NOT NULL")
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("hit_key"), "at", "key.*")
        .join(broadcast_checked(common), KEY, "left_semi")  # a very common line stays where its documents are
        .groupBy("id", "hit_key")
        .agg(F.sort_array(F.collect_set("at")).alias("hits"))
    )
    whole = docs.select(F.struct("*").alias("doc"), text_key().alias("text_key"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("hit_key"))
    lines = lines_of(whole_text("doc.text"))
    return whole.join(hits.hint("shuffle_hash"), same, "left").select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("hits").isNull(), whole_text("doc.text"))
        .otherwise(F.array_join(without(lines, F.col("hits")), "\n"))
        .alias("kept"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in ten documents or more leave every document; counts and digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_common_lines(docs, min_documents=10).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
