"""Order MinHash fingerprints: signatures that follow edit distance, not just shared content.

A text's k-mers are numbered by occurrence, so repeats count, and hashed. Their hashes fall into
bins; each bin keeps its smallest few k-mers, puts them back into text order and hashes that
tuple. Two texts share a bin's signature only if they share those k-mers in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import text_key, whole_text

K, BINS, KEPT = 8, 64, 2
#: Hashes give up their low 31 bits to a k-mer's place, enough for the longest string Spark holds.
PLACES = np.uint64(2**31 - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
EMPTY = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def fingerprint(text: str) -> np.ndarray:
    """BINS 16-bit signatures of a text; EMPTY where a bin got no k-mer. Every code point starts
    a k-mer; those at the end are padded, so texts shorter than a k-mer have signatures too."""
    n = len(text)
    if not n:
        return np.zeros(BINS, np.uint16)
    h = np.zeros(n + K, np.uint64)
    h[:n] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    step = 1
    while step < K:
        h[:-step] = h[:-step] * (ODD + np.uint64(2 * step)) + h[step:]
        step *= 2
    at = np.arange(n, dtype=np.uint64)

    # Equal k-mers lie together and in text order: an occurrence's number is its place in the run.
    runs = np.sort((mixed(h[:n]) & ~PLACES) | at)
    kmers, order = runs & ~PLACES, runs & PLACES
    index = np.arange(n)
    starts = np.concatenate(([True], kmers[1:] != kmers[:-1]))
    number = index - np.maximum.accumulate(np.where(starts, index, 0))
    hashes = np.sort((mixed(kmers + number.astype(np.uint64) * ODD) & ~PLACES) | order)

    bins = np.arange(BINS, dtype=np.uint64) << np.uint64(58)
    first = np.searchsorted(hashes, bins)
    size = np.minimum(np.diff(np.append(first, n)), KEPT)
    signature = np.zeros(BINS, np.uint64)
    chosen = hashes[np.minimum(first[:, None] + np.arange(KEPT), n - 1)]
    taken = np.arange(KEPT) < size[:, None]
    in_order = np.argsort(np.where(taken, chosen & PLACES, np.uint64(2**63)), axis=1, kind="stable")
    chosen = np.where(taken, chosen & ~PLACES, np.uint64(0))
    chosen = np.take_along_axis(chosen, in_order, axis=1)
    for i in range(KEPT):
        signature = mixed(signature * ODD + chosen[:, i])
    short = (signature >> np.uint64(48)).astype(np.uint16)
    return np.where(size > 0, np.maximum(short, 1), EMPTY).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of two texts that they have in common, 0 to 1; 1 for two empty texts.

    The share of equal bins estimates the k-mer similarity to the power KEPT, since all k-mers
    of a bin must agree.
    """
    used = (a != EMPTY) | (b != EMPTY)
    if not used.any():
        return 1.0
    jaccard = float((a == b)[used].mean()) ** (1 / KEPT)
    return 2 * jaccard / (1 + jaccard)


def shown(signatures: np.ndarray) -> str:
    return signatures.astype(">u2").tobytes().hex()


def in_id_order(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of doc_id: columns part, ahead, doc_id, text, sorted in each task.

    Behind each range stands a copy of the first document of the next one (`ahead` is 1), and
    the very first behind the last, so that every document's successor is in its task. The
    driver sees one id for each range. Rows that share an id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    bounds = np.unique(bounds)

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        known = np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, known), pa.int32())

    ranged = docs.select("doc_id", whole_text().alias("text"), part_of("doc_id").alias("part"))
    # A null id comes first of all, as in Spark's ascending order.
    first_id = F.min(F.struct("doc_id")).alias("first")
    firsts = docs.select("doc_id", part_of("doc_id").alias("part")).groupBy("part").agg(first_id).collect()
    firsts = sorted((row["part"], row["first"]["doc_id"]) for row in firsts)
    before = [part for part, _ in firsts[-1:] + firsts[:-1]]
    copies = [(first, part) for (_, first), part in zip(firsts, before, strict=True)]
    copies = spark.createDataFrame(copies, f"first {docs.schema['doc_id'].dataType.simpleString()}, before int")
    places = F.array(
        F.struct("part", F.lit(0).alias("ahead")), F.struct(F.col("before").alias("part"), F.lit(1).alias("ahead"))
    )
    return (
        ranged.join(F.broadcast(copies), F.col("doc_id").eqNullSafe(F.col("first")), "left")
        .select("doc_id", "text", F.explode(F.filter(places, lambda p: p["part"].isNotNull())).alias("place"))
        .select("place.*", "doc_id", "text")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "ahead", "doc_id", text_key())
    )


def compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and its successor; rows come as in_id_order gives them."""
    last = None  # the row before, with its fingerprint
    for batch in batches:
        rows = []
        for part, ahead, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = fingerprint(text)
            if last and last[0] == part and not last[1]:
                _, _, last_id, last_text, last_own = last
                cut = len(last_text) // 4
                edited = last_text[: len(last_text) - cut] + text[:cut]
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                near = likeness(last_own, changed), likeness(last_own, own)
                rows.append((last_id, len(last_text), digest, shown(last_own), shown(changed), *near))
            last = part, ahead, doc_id, text, own
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        types = [batch.column(2).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=COLUMNS)


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside that of an edited text, whose last quarter comes from the
    next document by id, and the likeness to the edited text and to the next document.

    Null counts as the empty text. Repeated rows are documents of their own. The last document
    is followed by the first, a single one by itself. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    return in_id_order(docs).mapInArrow(compare_edited, f"{schema}, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document's fingerprint moves when a quarter of its text is replaced."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
