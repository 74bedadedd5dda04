"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table; `run` writes each one's result to
shared storage and reads it again for the next, so that a finished stage is never recomputed.
All stages but the last keep the columns of `documents`, whatever others there are. Null texts count as
empty, and stages that change texts return them as empty. Rows that repeat id and text are one document
to the stages that compare documents: they stay or go together. Empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm import line_dedup, packing, quality, simhash, substring_dedup
from transitscope.llm.common import saved, text_key, whole_text


def with_text(changed: DataFrame, text: Column) -> DataFrame:
    """The columns of `doc`, with a new text and, where there is one, its new n_chars."""
    names = changed.schema["doc"].dataType.fieldNames()
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    kinds = {field.name: field.dataType for field in changed.schema["doc"].dataType}
    return changed.select(*[new.get(n, F.col(f"doc.`{n}`")).cast(kinds[n]).alias(n) for n in names])


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores below 0.3 go."""
    net = quality.learned(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.quality_score(whole_text(), net) >= 0.3)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines found in ten documents or more leave every document."""
    return with_text(line_dedup.drop_common_lines(docs, min_documents=10), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays, the one with the smallest doc_id; so does
    every document without an id."""
    found = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    whole = docs.select(F.struct("*").alias("doc"), text_key().alias("text_key"))
    same = (F.col("doc.doc_id") == F.col("id")) & (F.col("text_key") == F.col("key"))
    return whole.join(copies.hint("shuffle_hash"), same, "left_anti").select("doc.*")


def drop_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document has leave the later ones."""
    return with_text(substring_dedup.drop_repeats(docs), F.col("kept"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in pieces, with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", reject_poor),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", drop_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
