"""SimHash near-duplicates found with BK-trees.

Fingerprints within `radius` bits agree on most blocks of their bits, so they meet in a bucket
for some pair of blocks. Each bucket's distinct fingerprints form a BK-tree (a child hangs on
its parent by their Hamming distance) that is searched by following only the edges within the
radius of the distance to the node. Crowded buckets are dealt into several trees, each searched
by the whole bucket. A task builds all its trees at once, level by level, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import saved, text_key, texts_of, whole_text, words
from transitscope.llm.components import connected

SEED = 42
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit and width
MOST_BITS = 3  # of five blocks, two are free of three differing bits
TREE_SIZE = 1024
EDGES = 65  # possible distances


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes."""
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(found))
    spans = zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit integers; null and wordless texts have fingerprint zero."""

    @F.arrow_udf("long")
    def codes(batch: pa.Array) -> pa.Array:
        found = [simhash(t, shingle_words) for t in texts_of(batch)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return codes(text)


class Forest:
    """BK-trees, one for each bucket, over `codes` whose buckets ascend."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        self.codes = codes
        members, group = np.arange(len(codes)), buckets
        edges, nodes = [], []
        while len(members):
            # The first of a group is its node; the others go on to groups by distance from it.
            head = np.concatenate(([True], group[1:] != group[:-1]))
            nodes.append(members[head])
            edges.append(group[head])
            parent = members[head][np.cumsum(head) - 1][~head]
            members = members[~head]
            group = parent * EDGES + np.bitwise_count(codes[members] ^ codes[parent])
            order = np.argsort(group, kind="stable")
            members, group = members[order], group[order]
        self.buckets, self.roots = (edges[0], nodes[0]) if nodes else (buckets, members)
        edges, nodes = np.concatenate(edges[1:] or [[]]), np.concatenate(nodes[1:] or [[]])
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order].astype(np.int64), nodes[order].astype(np.int64)

    def search(self, codes: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index of a query, index of a code within the radius), level by level."""
        root = np.searchsorted(self.buckets, buckets)
        query, node = np.arange(len(codes)), self.roots[root]
        while len(query):
            distance = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            first = np.searchsorted(self.edges, node * EDGES + np.maximum(distance - radius, 0))
            end = np.searchsorted(self.edges, node * EDGES + np.minimum(distance + radius, EDGES - 1), side="right")
            size = end - first
            query = np.repeat(query, size)
            node = self.nodes[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same label, the smallest position linked to them."""
    while True:
        x, y = labels[a], labels[b]
        if np.array_equal(x, y):
            return
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, higher := labels[labels]):
            labels[:] = higher


def linked(radius: int):
    """Search each bucket's tree; yields one link for each code that is joined to an earlier one."""

    def links(codes: np.ndarray, buckets: np.ndarray, in_tree: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
        held, asking = np.flatnonzero(in_tree), np.flatnonzero(asks)
        asking = asking[np.isin(buckets[asking], buckets[held])]
        forest = Forest(codes[held], buckets[held])
        labels = np.arange(len(codes))
        for at in range(0, len(asking), 4096):
            some = asking[at : at + 4096]
            for query, node in forest.search(codes[some], buckets[some], radius):
                join_labels(labels, some[query], held[node])
        moved = np.flatnonzero(labels != np.arange(len(codes)))
        pair = codes[moved].view(np.int64), codes[labels[moved]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pair], names=["node", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest:
                table = [np.concatenate(pair) for pair in zip(rest, table, strict=True)]
            # The last bucket may go on in the next batch.
            whole = np.searchsorted(table[0], table[0][-1]) if len(table[0]) else 0
            rest = [c[whole:] for c in table]
            if whole:
                yield links(table[1][:whole].view(np.uint64), table[0][:whole], table[2][:whole], table[3][:whole])
        if rest and len(rest[0]):
            yield links(rest[1].view(np.uint64), *(rest[i] for i in (0, 2, 3)))

    return run


def bucket_keys(code: Column) -> Column:
    """One key for each pair of blocks: the pair's number and the bits in both blocks."""
    parts = [F.shiftrightunsigned(code, first).bitwiseAND((1 << width) - 1) for first, width in BLOCKS]
    pairs = combinations(parts, 2)
    return F.array(*[F.lit(i << 26) + F.shiftleft(a, 13) + b for i, (a, b) in enumerate(pairs)])


def near_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links (node, other) that connect all distinct `code`s within `radius` bits of each other."""
    if radius > MOST_BITS:
        raise ValueError(f"buckets are complete up to {MOST_BITS} differing bits")
    members = codes.select("code", F.explode(bucket_keys(F.col("code"))).alias("bucket"))
    crowded = members.groupBy("bucket").count().where(F.col("count") > TREE_SIZE)
    crowded = saved(crowded.select("bucket", F.ceil(F.col("count") / TREE_SIZE).alias("trees")), "crowded")
    # Tree i of a bucket is searched by the members of trees j >= i, each pair in a group of its own.
    own = F.pmod(F.xxhash64("code"), F.col("trees"))
    dealt = (
        members.join(crowded, "bucket", "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .withColumn("own", own)
        .select("code", "bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("to"))
        .select(
            (
                F.shiftleft("bucket", 32) + F.shiftleft(F.least("own", "to"), 16) + F.greatest("own", "to")
            ).alias("bucket"),
            "code",
            (F.col("to") >= F.col("own")).alias("in_tree"),
            (F.col("to") <= F.col("own")).alias("asks"),
        )
    )
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked(radius), "node long, other long")
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, text_key, code (its fingerprint) and component_id, the smallest
    doc_id that links of at most `radius` differing bits lead to, itself included.

    Null counts as the empty text, whose fingerprint is zero like that of any text without words.
    Null ids never name a component unless it has no other. Other columns are ignored.
    """
    rows = saved(
        docs.select("doc_id", text_key().alias("text_key"), simhash_column(whole_text(), shingle_words).alias("code")),
        "simhash",
    )
    codes = saved(rows.groupBy("code").agg(F.min("doc_id").alias("smallest")), "codes")
    parts = saved(connected(near_codes(codes, radius)), "components")
    joined = saved(codes.join(parts, codes["code"] == parts["node"]).select("code", "component", "smallest"), "joined")
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = saved(joined.join(smallest, "component").select("code", "component_id"), "named")
    every = codes.join(named, "code", "left").select("code", F.coalesce("component_id", "smallest").alias("component_id"))
    return rows.join(saved(every, "code-components"), "code").select("doc_id", "text_key", "code", "component_id")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
