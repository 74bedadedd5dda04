"""Tokenizing documents and packing them into sequences of fixed length.

Packing is best-fit over a bounded number of open sequences: a bitset marks which amounts of
free space some open sequence has, so the tightest fit is one shift and one lowest-set-bit
away, and when too many are open the fullest closes. Each task packs its own documents; no
rows are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import WordTable, texts_of, whole_text

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that does not start a new token: one before more white space or at the end.
BOUND_SPACE = re.compile(r" (?!\S)")
PIECES = "doc_id {id}, piece int, start long, length long, ids binary, sequence_id long, offset long"


class SpacedWords(WordTable):
    """Word -> ids of the word with a space before it, as little-endian unsigned 32-bit integers.

    A space before a visible character always starts a new token, so texts without other
    spaces are the joined ids of their words; texts with them are tokenized whole.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary = file["model"]["vocab"]
        self.special = {token["content"]: array("I", [token["id"]]).tobytes() for token in file["added_tokens"]}
        byte_of = {shown: byte for byte, shown in enumerate(shown_bytes())}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)
        }
        for token in self.special:
            ranks.pop(token.encode(), None)
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def answer(self, word: str) -> bytes:
        return self.ids(" " + word)

    def encode_marked(self, text: str) -> bytes:
        """Ids of a text in which special tokens stand for themselves."""
        if not any(token in text for token in self.special):
            return self.encode(text)
        parts = re.split(f"({'|'.join(map(re.escape, self.special))})", text)
        return b"".join([self.special.get(part) or self.encode(part) for part in parts])

    def encode(self, text: str) -> bytes:
        """Ids of a text in which special tokens are plain text."""
        if BOUND_SPACE.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join([self[word] for word in rest])


def shown_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file: visible Latin-1
    characters stand for themselves, the others for code points from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


@lru_cache(maxsize=1)
def spaced_words(tokenizer_file: str) -> SpacedWords:
    """One tokenizer per Python worker; tasks empty its table of words when they end."""
    return SpacedWords(tokenizer_file)


class OpenSequences:
    """Best-fit placement into at most `most_open` open sequences of `capacity` tokens."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0  # bit f is set while some open sequence has f tokens free
        self.n_open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the open sequence it fills best, else a new one."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence, self.next_id = self.capacity, self.next_id, self.next_id + 1
        left = free - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences behind one that may be shorter."""
    start, size = 0, length % capacity or capacity
    while start < length:
        yield start, size
        start, size = start + size, capacity


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    most_open: int = 4096,
    window_tokens: int = 8_000_000,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    Every row of `docs` is a document, repeated rows too; null and empty texts are the end id
    alone. The vocabulary's special tokens are recognised in texts. Documents longer than `capacity` are cut, others stay whole. A task takes its
    documents in windows of about `window_tokens` and places the longest pieces of a window
    first. `ids` holds little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = spaced_words(tokenizer_file)
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)

        def placed(window: list[tuple]) -> Iterator[pa.RecordBatch]:
            window.sort(key=lambda piece: -piece[3])
            rows = [(*piece, *sequences.place(piece[3])) for piece in window]
            for at in range(0, len(rows), 10_000):
                columns = list(zip(*rows[at : at + 10_000], strict=True))
                types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=NAMES)

        window, held = [], 0
        for batch in batches:
            id_type = batch.column(0).type
            doc_ids, texts = batch.column(0).to_pylist(), texts_of(batch.column(1))
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = table.encode_marked(text) + end
                for piece, (start, size) in enumerate(cut(len(ids) // 4, capacity)):
                    window.append((doc_id, piece, start, size, ids[4 * start : 4 * (start + size)]))
                held += len(ids) // 4
                if held >= window_tokens:
                    yield from placed(window)
                    window, held = [], 0
        table.clear()
        yield from placed(window)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(pack, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]


def best_fit_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all documents are packed into 1024-token sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, f"{folder}/byte_bpe_50k.json")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
