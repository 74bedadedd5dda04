"""A quality classifier on random-indexing word vectors.

Every term (a word, or its shape such as `Aa,` or `A!`) has a fixed random index vector. A term's
word vector is the sum of the index vectors found around it in the labelled sample. A document
is the mean of its terms' vectors, and a two-layer network turns that into the probability of
the good label, calibrated by a temperature fitted on rows that the network has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import WordTable, saved, texts_of, whole_text

ROWS, WIDTH, NEAR = 1 << 14, 64, 2
FIT_TASKS = 8
LETTER, DIGITS, REPEATED = re.compile(r"[^\W\d_]"), re.compile(r"\d+"), re.compile(r"(.)\1+")
SLICE = 100_000


def shape(word: str) -> str:
    """A word with its letters as `A` or `a` and its digits as `0`, runs of a character once."""
    if word.isalpha():
        if word.islower():
            return "a"
        if word[1:].islower():
            return "Aa"
    word = LETTER.sub(lambda c: "A" if c[0].isupper() else "a", word)
    return REPEATED.sub(r"\1", DIGITS.sub("0", word))


def index_vectors() -> np.ndarray:
    """Sparse random vectors, the same in every process: one entry in eight is 1 or -1."""
    draw = np.random.default_rng(7).integers(0, 16, (ROWS, WIDTH))
    return np.where(draw == 0, 1.0, np.where(draw == 1, -1.0, 0.0)).astype(np.float32)


class Terms(WordTable):
    """Word -> its row in the vector tables times ROWS, plus its shape's row."""

    def answer(self, word: str) -> int:
        own, form = (xxhash.xxh64_intdigest(x.encode()) % ROWS for x in (word.lower(), "\0" + shape(word)))
        return own * ROWS + form


TERMS = Terms()  # one for each Python worker; tasks empty it when they end


def terms_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a text's words and of their shapes."""
    return np.divmod(np.array([TERMS[w] for w in text.split()], np.int64), ROWS)


def add_neighbours(total: np.ndarray, index: np.ndarray, pieces: list[np.ndarray]) -> None:
    """Add to each term's row the index vectors up to NEAR places away in the same text."""
    rows = np.concatenate(pieces)
    vectors = np.where(rows[:, None] >= 0, index[rows], 0)
    around = np.zeros_like(vectors)
    for step in range(1, NEAR + 1):
        around[:-step] += vectors[step:]
        around[step:] += vectors[:-step]
    order = np.argsort(rows, kind="stable")
    order = order[np.searchsorted(rows[order], 0) :]
    if len(order):
        used, starts = np.unique(rows[order], return_index=True)
        total[used] += np.add.reduceat(around[order], starts)


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors around every term of a task's rows into one table."""
    index, total = index_vectors(), np.zeros((ROWS, WIDTH), np.float32)
    gap = np.full(NEAR, -1)
    pieces, held = [gap], 0
    for batch in batches:
        for text in texts_of(batch.column(0)):
            for rows in terms_of(text):
                for at in range(0, len(rows), SLICE):
                    pieces += [rows[at : at + SLICE], gap]
                    held += len(pieces[-2])
                    if held >= SLICE:
                        add_neighbours(total, index, pieces)
                        pieces, held = [gap], 0
    add_neighbours(total, index, pieces)
    TERMS.clear()
    yield pa.RecordBatch.from_pydict({"table": pa.array([total.tobytes()], pa.binary())})


def pooled(text: str, index: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean index vector and mean word vector of its words and of its
    shapes, how far few terms make up the text, how often a word repeats the one before, and
    the logarithm of its size."""
    columns = terms_of(text)
    size = max(len(columns[0]), 1)
    parts = [[np.log1p(size) / 10, (columns[0][1:] == columns[0][:-1]).sum() / size]]
    for rows in columns:
        counts = np.bincount(rows, minlength=1)
        used = np.flatnonzero(counts)
        share = (counts[used] / size).astype(np.float32)
        parts += [share @ index[used], share @ vectors[used], [np.sqrt((share**2).sum())]]
    return np.concatenate(parts).astype(np.float32)


@dataclass
class Network:
    """Two layers with a temperature; inputs are scaled by the training rows' mean and spread."""

    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.center) / self.spread @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40) -> Network:
    """Fit the network with Adam on four fifths of the rows, its temperature on the rest."""
    rng = np.random.default_rng(1)
    held = np.arange(len(x)) % 5 == 4
    a, t = x[~held], y[~held]
    center, spread = a.mean(0), a.std(0) + 0.02
    size = x.shape[1]
    layers = [rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    net = Network(vectors, center, spread, layers)
    a = (a - center) / spread
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(a)), max(1, len(a) // 128)):
            h = a[rows] @ layers[0] + layers[1]
            active = np.maximum(h, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ layers[2] + layers[3], -30, 30))) - t[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (h > 0)
            slopes = [a[rows].T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g + 1e-4 * w - m)
                v += 0.001 * (g**2 - v)
                w -= 0.002 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        z = net.logits(x[held])
        options = np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -z, z) / option).mean() for option in options]
        net.temperature = float(options[int(np.argmin(loss))])
    return net


def feature_column(text: Column, vectors: np.ndarray) -> Column:
    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = index_vectors()
        for batch in batches:
            yield pa.array([pooled(t, index, vectors) for t in texts_of(batch)], pa.list_(pa.float32()))
        TERMS.clear()

    return features(text)


def fit(labelled: DataFrame) -> Network | None:
    """Learn from all rows of (text, label); callers bound their number.

    Only fixed-size sums and features reach the driver. With no rows, or one label only, there
    is no network.
    """
    rows = labelled.select(whole_text().alias("text"), "label").repartition(FIT_TASKS)
    tables = rows.select("text").mapInArrow(neighbours, "table binary").collect()  # FIT_TASKS tables of 4 MB
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for row in tables:
        vectors += np.frombuffer(row["table"], np.float32).reshape(ROWS, WIDTH)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6
    found = rows.select(feature_column(F.col("text"), vectors).alias("x"), "label").toArrow()
    labels = found["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    order = np.lexsort((*x[:, :4].T, labels))
    order = order[np.random.default_rng(2).permutation(len(order))]
    return train(vectors, x[order].astype(np.float64), labels[order].astype(np.float64))


def quality_score(text: Column, net: Network | None) -> Column:
    """Probability of the good label for a text of any length, from the text alone; null counts as
    the empty text. Without a network every score is 1, so that nothing is rejected unseen."""
    if net is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = index_vectors()
        for batch in batches:
            x = np.array([pooled(t, index, net.vectors) for t in texts_of(batch)])
            yield pa.array(net.probability(x) if len(x) else [], pa.float64())
        TERMS.clear()

    return score(text)


def learned(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Network | None:
    """A network from labelled documents, apart from the fifth held out for testing.

    It learns from at most `most_rows` labels of 0 or 1, taken by a hash of their id. They are
    chosen before texts are read, and are few enough to send to every task.
    """
    usable = labels.select("doc_id", F.col("quality").alias("label")).where("label IN (0, 1)").where(~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    return fit(saved(sample, "labelled-sample"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: probability of the good label, and the decision at 0.3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    net = learned(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(whole_text(), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
