"""Where two tokenizers cut a text at the same places, and which of their tokens go together.

Every token points to the token that overlaps it and ends farthest to the right. Following the
pointers leads to the place where both tokenizers end a token, so doubling them, for all tokens
of a batch at once, labels each token with the group it belongs to. Tokens of one group are
linked. How many documents hold a pair of ids linked is counted over the corpus: each task adds
up its own pairs before they are shuffled. The most frequent pairs then travel to the tasks in a
table of fixed size; only documents with rarer pairs meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import saved, texts_of, whole_text
from transitscope.llm.packing import spaced_words
from transitscope.llm.pieces import MARK, piece_table

PAIR_BLOCK = 1 << 20  # links that are spelled out at once
HELD_PAIRS = 1 << 20  # pairs that a task adds up before it passes them on
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def joined_ids(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several texts behind one another, and where each text's ids begin."""
    sizes = np.array([len(ids) // 4 for ids in found], np.int64)
    return np.frombuffer(b"".join(found), "<u4").astype(np.int64), np.concatenate(([0], np.cumsum(sizes)))


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, ascending from 0, of the tokens of two tokenizations of the same bytes, given
    the place where each token ends."""
    size = len(a_ends)
    # The other side's token that holds a token's last byte ends farthest to the right.
    from_a = size + np.searchsorted(b_ends, a_ends)
    from_b = np.searchsorted(a_ends, b_ends)
    ends = np.concatenate((a_ends, b_ends))
    from_a = np.where(ends[from_a] == a_ends, np.arange(size), from_a)  # both end here: a terminal
    pointer = np.concatenate((from_a, from_b))
    while not np.array_equal(pointer, farther := pointer[pointer]):
        pointer = farther
    number = np.cumsum(pointer[:size] == np.arange(size)) - 1
    return number[pointer[:size]], number[pointer[size:]]


def counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in ascending order and how often each occurs."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def linked_pairs(a_group, a_ids, b_group, b_ids) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (group, a << 32 | b, number of links) for the distinct id pairs of each group."""
    a_group, a_ids, a_times = counted(a_group, a_ids)
    b_group, b_ids, b_times = counted(b_group, b_ids)
    first = np.searchsorted(b_group, a_group)
    sizes = np.searchsorted(b_group, a_group, side="right") - first
    total = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        end = max(at + 1, np.searchsorted(total, (total[at - 1] if at else 0) + PAIR_BLOCK, side="right"))
        n = sizes[at:end]
        a = np.repeat(np.arange(at, end), n)
        b = np.repeat(first[at:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield a_group[a], a_ids[a] << 32 | b_ids[b], a_times[a] * b_times[b]
        at = end


class Aligner:
    """Token ids of two tokenizers for the same texts, with the bytes that each token covers."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = spaced_words(byte_file), piece_table(piece_file)
        encoding, model = self.a.encoding, self.b.processor
        self.a_sizes = np.zeros(encoding.n_vocab, np.int64)
        for token in encoding.token_byte_values():
            self.a_sizes[encoding.encode_single_token(token)] = len(token)
        pieces = [model.id_to_piece(i).replace(MARK, " ").encode() for i in range(model.vocab_size())]
        self.b_sizes = np.array([1 if model.is_byte(i) else len(piece) for i, piece in enumerate(pieces)], np.int64)
        most = max(len(self.a_sizes), len(pieces))
        self.names = [[f"{i}{after}" for i in range(most)] for after in ",|;"]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of both tokenizers; none where their tokens don't spell the text with a space before
        it, as with texts that hold the white-space marker itself."""
        texts = ["" if MARK in text else text for text in texts]
        return [self.a.encode(" " + text) if text else b"" for text in texts], self.b.encode(texts)

    def spelled(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> str:
        """A text's groups as `a1,a2|b1;a3|b2,b3`."""
        group = np.concatenate((2 * a_group, 2 * b_group + 1))
        order = np.argsort(group, kind="stable")
        group, ids = group[order], np.concatenate((a, b))[order]
        last = np.concatenate((group[1:] != group[:-1], [True]))
        after = np.where(last, 1 + group % 2, 0)
        names = self.names
        return "".join([names[k][i] for k, i in zip(after.tolist(), ids.tolist(), strict=True)])[:-1]

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """For each text its numbers of tokens, groups and links, the digest of its groups, its
        distinct linked id pairs and how many links each has."""
        (a, a_starts), (b, b_starts) = (joined_ids(side) for side in self.encode(texts))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_group, b_group = groups(a_ends, b_ends)
        for i in range(len(texts)):
            mine_a, mine_b = slice(*a_starts[i : i + 2]), slice(*b_starts[i : i + 2])
            if mine_a.start == mine_a.stop:
                yield [0, 0, 0, 0], "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            own_a, own_b = (g - a_group[mine_a.start] for g in (a_group[mine_a], b_group[mine_b]))
            pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for _, more, times in linked_pairs(own_a, a[mine_a], own_b, b[mine_b]):
                pairs, place = np.unique(np.concatenate((pairs, more)), return_inverse=True)
                links = np.bincount(place, np.concatenate((links, times)), len(pairs)).astype(np.int64)
            text = self.spelled(a[mine_a], b[mine_b], own_a, own_b)
            numbers = [len(own_a), len(own_b), int(own_a[-1]) + 1, int(links.sum())]
            yield numbers, hashlib.sha256(text.encode()).hexdigest(), pairs, links


def aligned(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                numbers, digests, pairs, links = zip(*aligner.align(texts_of(part.column(1))), strict=True)
                columns = [part.column(0), *(pa.array(n, pa.int64()) for n in zip(*numbers, strict=True))]
                columns.append(pa.array(digests, pa.string()))
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))), pa.int32())
                columns += [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (pairs, links)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *NUMBERS, "groups_sha256", "pairs", "links"])
        aligner.a.clear()
        aligner.b.clear()

    return run


def in_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, documents): in how many of a task's rows each pair stands, added up in parts."""
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "documents"])

    for batch in batches:
        more, new = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        pairs, place = np.unique(np.concatenate((pairs, more)), return_inverse=True)
        times = np.bincount(place, np.concatenate((times, new)), len(pairs)).astype(np.int64)
        if len(pairs) > HELD_PAIRS:
            yield counts()
            pairs, times = pairs[:0], times[:0]
    yield counts()


def looked_up(pairs: np.ndarray, documents: np.ndarray, best: np.ndarray):
    """Sum the links over the pairs of a table sorted by pair; others are passed on as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, wanted, links = batch.columns
            starts = np.concatenate(([0], np.cumsum(np.diff(wanted.offsets.to_numpy()))))
            wanted, links = wanted.flatten().to_numpy(), links.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            known = pairs[at] == wanted

            def total(values: np.ndarray, starts=starts) -> pa.Array:
                return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[starts]))

            rest = [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~known)))[starts], pa.int32()), x[~known])
                    for x in (wanted, links)]
            sums = total(links * (best[at] & known)), total(links * documents[at] * known)
            yield pa.RecordBatch.from_arrays([row, *sums, *rest], names=["row", "n_best", "count_sum", "pairs", "links"])

    return run


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, most_pairs: int = 1 << 20) -> DataFrame:
    """One row per row of `docs`: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    `byte_file` is a byte-level vocabulary (A), `piece_file` a SentencePiece model (B). A link joins
    an A token with a B token of the same group; an id pair's count is the number of rows that hold it
    linked, repeated rows each. n_best counts the links whose pair has the highest count of its A id,
    count_sum adds the counts over all links. Null and empty texts, and texts with the white-space
    marker itself, have no tokens: zeros and an empty digest. The table of frequent pairs that goes to
    every task has at most `most_pairs` rows. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(n + ' long' for n in NUMBERS)}, groups_sha256 string, pairs array<long>, links array<long>"
    found = docs.select("doc_id", whole_text().alias("text")).mapInArrow(aligned(byte_file, piece_file), schema)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = found.select("pairs").mapInArrow(in_documents, "pair long, documents long")
    counts = saved(counts.groupBy("pair").agg(F.sum("documents").alias("documents")), "linked-pairs")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best")
    )
    counts = saved(counts, "pair-counts")

    frequent = counts.orderBy(F.desc("documents"), "pair").limit(most_pairs).toArrow().sort_by("pair")
    if not frequent.num_rows:
        return found.select("doc_id", *NUMBERS, *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
    table = [frequent[c].to_numpy() for c in ("pair", "documents", "best")]
    sums = found.select("row", "pairs", "links").mapInArrow(
        looked_up(*table), "row long, n_best long, count_sum long, pairs array<long>, links array<long>"
    )
    sums = saved(sums, "link-sums")
    rare = (
        sums.where(F.size("pairs") > 0)
        .select("row", F.inline(F.arrays_zip("pairs", "links")))
        .join(counts, F.col("pairs") == F.col("pair"))
        .select("row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("links") * F.col("documents")).alias("count_sum"))
    )
    sums = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return found.join(sums, "row").select("doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256")


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
