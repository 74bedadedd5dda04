"""Scoring documents with an n-gram model kept as an Elias-Fano trie.

The trie has a level for each n-gram length, written by Spark tasks as memory-mapped files in
shared storage. A node's children lie together, found by monotone pointers. A child is named by
its place among the words that follow the context without its first word, so its numbers
stay small, and a lookup searches only that context's successors. Probabilities (interpolated
modified Kneser-Ney discounts) and backoff weights take one byte each.

Texts are split into words twice: to count the words, and to write each text as the numbers of
its words. Longer n-grams are counted, and texts scored, from those numbers. Counts come from
every training document. Files grow with the corpus up to a size, then their number does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope import storage
from transitscope.llm.common import saved, texts_of, whole_text, words
from transitscope.llm.elias_fano import EliasFano, open_arrays, write_arrays

END = b""  # stands behind every text, and before the first; no word is empty
STEPS = 16  # a stored byte counts sixteenths of a decade
CHUNK_TOKENS = 800_000
CHUNK_BYTES = 2_000_000
TABLE_WORDS = 250_000
MERGED_ROWS = 500_000
UNMET = -2
FILE_TOKENS, MOST_FILE_TOKENS = 1_000_000, 8_000_000
FILES = 256


def stored(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * log10), 0, 255).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return codes / -float(STEPS)


@dataclass(frozen=True)
class Level:
    """Files of one n-gram length: parents are numbered throughout, `span` of them to a file;
    `first` is the number of the first n-gram of each file."""

    span: int
    first: tuple[int, ...]


@dataclass(frozen=True)
class Model:
    folder: str
    n_tokens: int
    n_words: int
    discount: float  # taken off each word's count for words never met
    word_bits: int  # words are filed by the highest bits of their hash
    first_word: tuple[int, ...]
    levels: tuple[Level, ...] = field(default=())

    @property
    def id_kind(self) -> np.dtype:
        """How the numbers of a text's words are stored."""
        return np.dtype("<i4" if self.n_words < 2**31 else "<i8")

    def file(self, level: int, part: int) -> str:
        return f"{self.folder}/level-{level}/{part}"

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words by hash, -1 for words not in the corpus."""
        ids = np.full(len(hashes), -1)
        part = (hashes >> np.uint64(64 - self.word_bits)).astype(np.int64)
        for i in np.unique(part):
            known, mine = open_arrays(self.file(1, i))["hash"], np.flatnonzero(part == i)
            at = np.searchsorted(known, hashes[mine])
            found = known[np.minimum(at, len(known) - 1)] == hashes[mine] if len(known) else np.zeros(len(mine), bool)
            ids[mine] = np.where(found, at + self.first_word[i], -1)
        return ids

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(ids), np.int64)
        part = np.searchsorted(self.first_word, ids, side="right") - 1
        for i in np.unique(part[ids >= 0]):
            mine = np.flatnonzero((part == i) & (ids >= 0))
            counts[mine] = open_arrays(self.file(1, i))["count"][ids[mine] - self.first_word[i]]
        return counts

    def word_scores(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        unknown = max(self.discount * self.n_words, 1e-3) / self.n_tokens
        known = np.maximum(counts - self.discount, 1e-3) / self.n_tokens
        return np.log10(np.where(ids >= 0, known, unknown))

    def search(
        self, level: int, parents: np.ndarray, children: np.ndarray, places: bool = True
    ) -> tuple[np.ndarray, ...]:
        """Number of each n-gram and its place among its parent's children (-1 if absent or not asked
        for), its log10 probability, and the parent's backoff weight (0 for absent parents)."""
        span, first = self.levels[level - 2].span, self.levels[level - 2].first
        known = np.flatnonzero(parents >= 0)
        # Each distinct n-gram is looked up once, in order, so that neighbours share cache lines.
        order, starts = grouped(parents[known], children[known] + 1)
        parent, child = parents[known][order[starts]], children[known][order[starts]]
        number, place = np.full(len(parent), -1), np.full(len(parent), -1)
        score, backoff = np.zeros(len(parent)), np.zeros(len(parent))
        part = parent // span
        for a, b in runs(part):
            i = int(part[a])
            if first[i] == first[i + 1]:
                continue
            arrays = open_arrays(self.file(level, i))
            own, width = parent[a:b] - i * span, int(arrays["width"][0])
            backoff[a:b] = restored(arrays["backoff"][own])
            likely = np.flatnonzero((child[a:b] >= 0) & (child[a:b] < width))
            at = EliasFano(arrays, "children").find(own[likely] * width + child[a:b][likely])
            likely, at = likely[at >= 0], at[at >= 0]
            number[a + likely] = at + first[i]
            if places:
                place[a + likely] = at - EliasFano(arrays, "pointers")[own[likely]]
            score[a + likely] = restored(arrays["score"][at])

        times = np.diff(np.append(starts, len(order)))

        def everywhere(found: np.ndarray, absent: int) -> np.ndarray:
            values = np.full(len(parents), absent, found.dtype)
            values[known[order]] = np.repeat(found, times)
            return values

        return everywhere(number, -1), everywhere(place, -1), everywhere(score, 0), everywhere(backoff, 0)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))[: len(values)]
    return pairwise([*starts.tolist(), len(values)])


def grouped(parent: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts pairs, and where each distinct pair starts in it."""
    width = int(child.max(initial=0)) + 1
    if int(parent.max(initial=0)) < 2**62 // width:
        order = np.argsort(parent * width + child)
    else:
        order = np.lexsort((child, parent))
    p, c = parent[order], child[order]
    new = np.concatenate(([True], (p[1:] != p[:-1]) | (c[1:] != c[:-1])))
    return order, np.flatnonzero(new[: len(p)])


class WordIds(dict):
    """Word -> its number in the model; words not met before are looked up together."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def of(self, tokens: list[bytes]) -> np.ndarray:
        if len(self) >= TABLE_WORDS:
            self.clear()
        ids = np.fromiter(map(self.get, tokens, repeat(UNMET)), np.int64, len(tokens))
        unmet = np.flatnonzero(ids == UNMET)
        tokens = [tokens[i] for i in unmet.tolist()]
        new = list({*tokens})
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64)
        self.update(zip(new, self.model.word_ids(hashes).tolist(), strict=True))
        ids[unmet] = [self[w] for w in tokens]
        return ids


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """A batch in runs of whole rows, whose sizes add up to about `most`."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    for a, b in runs(np.concatenate(([0], ends[:-1]))[: len(ends)] // most):
        yield batch.slice(a, b - a)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in small slices with their texts, which are the last column."""
    for batch in batches:
        for rows in slices(batch, pc.binary_length(batch.columns[-1]), CHUNK_BYTES):
            yield rows, texts_of(rows.columns[-1])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in counts], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array([*counts.values()], pa.int64())], names=["hash", "n"])

    for _, texts in text_slices(batches):
        for text in texts:
            counts.update(words(text))
        counts[END] += len(texts)
        if len(counts) >= TABLE_WORDS:
            yield flushed()
            counts.clear()
    yield flushed()


def numbered(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with its last column, the text, replaced by `ids`: the numbers of the text's words and
    of the end behind them, -1 for words that the model does not know, as bytes (see id_kind)."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordIds(model)
        for rows, texts in text_slices(batches):
            tokens, ends = [], [0]
            for text in texts:
                tokens += words(text)
                tokens.append(END)
                ends.append(len(tokens))
            places = np.array(ends, np.int32) * model.id_kind.itemsize
            data = table.of(tokens).astype(model.id_kind)
            ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(places), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids], names=[*rows.schema.names[:-1], "ids"])

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema[:-1]]
    return docs.mapInArrow(number, ", ".join([*others, "ids binary"]))


def id_chunks(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in chunks of about CHUNK_TOKENS, with the length of each text and all their ids, which
    are the last column."""
    for batch in batches:
        for rows in slices(batch, pc.binary_length(batch.columns[-1]), CHUNK_TOKENS * kind.itemsize):
            texts = rows.columns[-1]
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1] // kind.itemsize
            ids = np.frombuffer(texts.buffers()[2], kind)[ends[0] : ends[-1]]
            yield rows, np.diff(ends), ids.astype(np.int64)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many n-grams have counts 1 to 4."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5] + 1.0
    share = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.99, 1.9, 2.9])


def nodes(model: Model, level: int, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each place of a token sequence the n-gram of length `level` ending there, as parent and
    child, with the log10 probability by its shorter contexts and the last token's count."""
    end = model_end(model)
    counts = model.word_counts(ids)
    score = model.word_scores(ids, counts)
    parent, child = np.concatenate(([-1], ids[:-1])), ids
    for k in range(2, level):
        number, place, found, backoff = model.search(k, parent, child)
        score = np.where(number >= 0, found, score + backoff)
        # The longer context reaches over a text's start where the word before is END.
        inside = np.concatenate(([False], ids[:-1] != end))
        parent, child = np.where(inside, np.concatenate(([-1], number[:-1])), -1), place
    return parent, child, score, counts


@lru_cache(maxsize=2)
def model_end(model: Model) -> int:
    return int(model.word_ids(np.array([xxhash.xxh64_intdigest(END)], np.uint64))[0])


def count_ngrams(model: Model, level: int, span: int):
    """Distinct n-grams of each chunk with counts, packed into one row for each file of the level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids in id_chunks(batches, model.id_kind):
            parent, child, score, _ = nodes(model, level, np.concatenate(([model_end(model)], ids)))
            real = np.flatnonzero((parent >= 0) & (child >= 0))
            parent, child, score = parent[real], child[real], score[real]
            order, starts = grouped(parent, child)
            n = np.diff(np.append(starts, len(order)))
            parent, child, score = (x[order[starts]] for x in (parent, child, score))
            part = parent // span
            rows = []
            for a, b in runs(part):
                rows.append((int(part[a]), *packed(parent[a:b] - part[a] * span, child[a:b], n[a:b], stored(score[a:b]))))
            yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, row, strict=True)) for row in rows], PACKED)

    return count


PACKED = pa.schema(
    [("part", pa.int64()), ("size", pa.int64()), *[(name, pa.binary()) for name in ("parents", "children", "counts", "lower")]]
)
PACKED_DDL = "part long, size long, parents binary, children binary, counts binary, lower binary"


def packed(parent: np.ndarray, child: np.ndarray, n: np.ndarray, lower: np.ndarray) -> tuple:
    """N-grams in ascending order as one row: their number and compressed columns, with the bytes of
    integers stored by significance."""
    kinds = (np.diff(parent, prepend=0), "<u4"), (child, "<u8" if child.max() >> 32 else "<u4"), (n, "<u4"), (lower, "u1")
    planes = (x.astype(kind).view(np.uint8).reshape(len(x), -1).T.tobytes() for x, kind in kinds)
    return len(parent), *(pa.compress(data, "zstd", asbytes=True) for data in planes)


def unpacked(size: int, data: bytes, widths: tuple[int, ...] = (4,)) -> np.ndarray:
    """Integers whose bytes were stored by significance."""
    for width in widths:
        try:
            raw = pa.decompress(data, size * width, "zstd")
        except (OSError, ValueError):
            continue
        if raw.size == size * width:
            return np.frombuffer(raw, np.uint8).reshape(width, size).T.copy().view(f"<u{width}")[:, 0]
    raise ValueError("a packed column has an unexpected size")


def merged(batches: Iterator[pa.RecordBatch], width: int) -> tuple[np.ndarray, ...]:
    """Distinct n-grams of packed rows as parent * width + child, ascending, with counts and lower
    scores. Rows are merged as soon as they outnumber the n-grams merged before, so that a
    frequent parent takes memory for its distinct children only."""
    held, n_merged, n_new = [], 0, 0

    def merge() -> tuple[np.ndarray, ...]:
        keys, counts, lower = (np.concatenate(columns) for columns in zip(*held, strict=True))
        held.clear()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[starts], np.add.reduceat(counts, starts, dtype=np.int64), lower[order[starts]]

    for batch in batches:
        for at in range(batch.num_rows):
            size, parents, children, counts, lower = (c[at].as_py() for c in batch.select(PACKED.names[1:]).columns)
            keys = np.cumsum(unpacked(size, parents), dtype=np.int64) * width
            keys += unpacked(size, children, (8, 4)).astype(np.int64)
            held.append((keys, unpacked(size, counts), unpacked(size, lower, (1,))))
            n_new += size
            if n_new >= max(n_merged, MERGED_ROWS):
                held.append(merge())
                n_merged, n_new = len(held[0][0]), 0
    return merge()


def smoothed(parent: np.ndarray, n: np.ndarray, lower: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Stored scores of n-grams and backoff weights of their `size` parents."""
    off = discounts(n)[np.minimum(n, 3)]
    total = np.bincount(parent, n, size)
    spared = np.bincount(parent, off, size) / np.maximum(total, 1)
    scores = np.empty(len(n), np.uint8)
    for at in range(0, len(n), MERGED_ROWS):
        some = slice(at, at + MERGED_ROWS)
        mine = parent[some]
        p = (n[some] - off[some]) / total[mine] + spared[mine] * 10 ** restored(lower[some])
        scores[some] = stored(np.log10(np.minimum(p, 1)))
    return scores, stored(np.where(total > 0, np.log10(np.maximum(spared, 1e-9)), 0))


def write_level(folder: str, level: int, span: int, n_parents: int, n_words: int):
    """Merge the counts for one file of the trie, smooth them and write the file."""

    def write(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = key[0].as_py()
        size = min(span, n_parents - part * span)
        ngrams, n, lower = merged(batches, n_words)
        parent = ngrams // n_words
        scores, backoff = smoothed(parent, n, lower, size)
        ngrams -= parent * n_words
        width = int(ngrams.max()) + 1
        write_arrays(
            f"{folder}/level-{level}/{part}",
            {
                "width": np.array([width]),
                "score": scores,
                "backoff": backoff,
                **EliasFano.arrays(np.searchsorted(parent, np.arange(size)), "pointers"),
                **EliasFano.arrays(parent * width + ngrams, "children"),
            },
        )
        yield pa.RecordBatch.from_pydict({"part": [part], "size": [len(n)]})

    return write


def write_words(folder: str):
    def write(table: pa.Table) -> pa.Table:
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        part = table["part"][0].as_py()
        write_arrays(f"{folder}/level-1/{part}", {"hash": hashes[order], "count": table["n"].to_numpy()[order]})
        return pa.table({"part": [part], "size": [len(order)]})

    return write


def _files(rows: DataFrame, write: Callable, n_files: int) -> tuple[int, ...]:
    """Write a level's files; returns each one's first number, and the total behind them."""
    sizes = {r["part"]: r["size"] for r in rows.groupBy("part").applyInArrow(write, "part long, size long").collect()}
    return tuple(np.cumsum([0, *(sizes.get(i, 0) for i in range(n_files))]).tolist())


def tokens_per_file(n_tokens: int) -> int:
    """How many tokens a file of the trie stands for. Every chunk of text looks into nearly every file,
    so files grow with the corpus before their number does, as far as a task's memory allows."""
    return min(max(FILE_TOKENS, ceil(n_tokens / FILES)), MOST_FILE_TOKENS)


def fit_words(texts: DataFrame, file_tokens: int | None = None) -> Model:
    """Count the words of the single text column and write the first level."""
    folder = storage.fresh_dir(texts.sparkSession, "ngram-trie")
    counts = texts.mapInArrow(count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    counts = saved(counts, "word-counts")
    n_tokens, n_words, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    bits = max(1, ceil(n_words / (file_tokens or tokens_per_file(n_tokens))).bit_length())
    filed = counts.withColumn("part", F.shiftrightunsigned("hash", 64 - bits))
    first = _files(filed, write_words(folder), 2**bits) if n_words else (0,) * (2**bits + 1)
    return Model(folder, n_tokens, n_words, (once + 1) / (once + 2 * twice + 2), bits, first)


def fit_levels(ids: DataFrame, model: Model, order: int, file_tokens: int | None = None) -> Model:
    """Count the n-grams of two to `order` words in the single column of numbered texts and write
    their levels. The driver sees sizes only, one number for each file."""
    parents = model.n_words
    file_tokens = file_tokens or tokens_per_file(model.n_tokens)
    for level in range(2, order + 1) if parents else ():
        span = max(1, ceil(parents * min(1, file_tokens / model.n_tokens)))
        ngrams = ids.mapInArrow(count_ngrams(model, level, span), PACKED_DDL)
        first = _files(ngrams, write_level(model.folder, level, span, parents, model.n_words), ceil(parents / span))
        model = replace(model, levels=(*model.levels, Level(span, first)))
        parents = first[-1]
    return model


def score_numbered(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of `docs` with n_tokens, n_known, base_score and score for the last one, `ids`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, ids in id_chunks(batches, model.id_kind):
            starts = np.cumsum(sizes) - sizes
            counts, scores = np.zeros(len(ids)), np.zeros(len(ids))
            if model.n_words:
                order = len(model.levels) + 1
                parent, child, shorter, counts = nodes(model, order, np.concatenate(([model_end(model)], ids)))
                number, _, found, backoff = model.search(order, parent, child, places=False)
                scores, counts = np.where(number >= 0, found, shorter + backoff)[1:], counts[1:]
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, scores)]
            columns = [*rows.columns[:-1], pa.array(sizes.astype(np.int64)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names[:-1], *SCORES])

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema[:-1]]
    return docs.mapInArrow(score, ", ".join([*others, *(f"{name} {kind}" for name, kind in SCORES.items())]))


SCORES = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def score_documents(docs: DataFrame, held_out: Column, order: int = 3, file_tokens: int | None = None) -> DataFrame:
    """Score every row with a model of the rows where `held_out` is false.

    Null counts as the empty text, which is an end alone. Repeated rows count and score each on
    their own. Without training rows every score is 0. Other columns are ignored.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), whole_text().alias("text"))
    model = fit_words(rows.where("not held_out").select("text"), file_tokens)
    rows = saved(numbered(rows, model), "numbered-texts", compression="zstd")
    model = fit_levels(rows.where("not held_out").select("ids"), model, order, file_tokens)
    scored = score_numbered(rows, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, held_out)
