"""Exact deduplication that takes frequent texts out before the shuffle.

A text copied into a large part of the corpus would send all its rows to one task. A
Misra-Gries summary of each partition finds every digest that could be that frequent; their
exact counts and winners are few, so they are broadcast and settle those rows where they
lie. Only the other digests are shuffled, and none of their groups is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitscope.llm.common import saved, whole_text


def frequent(counters: int):
    """Misra-Gries over a partition: at most `counters` digests, each undercounted by at most
    rows / counters. Batches merge into the summary by taking the largest dropped count off all."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = Counter({k: n - cut for k, n in held.items() if n > cut})
        yield pa.RecordBatch.from_pydict(
            {"text_sha256": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())}
        )

    return summarise


def exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as the empty text. The row with the largest
    doc_id stays (null ids are smallest); of rows repeated whole, exactly one stays. Other
    columns are ignored. An empty table gives an empty result.
    """
    rows = saved(
        docs.select(
            F.col("doc_id"),
            F.sha2(whole_text(), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    last = F.max(F.struct("doc_id", "row"))
    candidates = (
        rows.select("text_sha256")
        .mapInArrow(frequent(counters), "text_sha256 string, n long")
        .groupBy("text_sha256")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "text_sha256")
        .limit(counters)
        .select("text_sha256")
    )
    # At most `counters` rows, each with its exact count and winner.
    winners = saved(
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(last.alias("last"), F.count("*").alias("group_size")),
        "frequent-digests",
    )
    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        *rows.columns, last.over(group).alias("last"), F.count("*").over(group).alias("group_size")
    )
    return settled.select(others.columns).unionByName(others).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
