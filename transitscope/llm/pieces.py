"""SentencePiece encoding that segments each distinct word once.

Where no piece of the vocabulary holds a word's letters on both sides of a white-space marker,
a text falls into marked words that are segmented independently. A task keeps a table of the
distinct marked words it has met with their ids, and a text's ids are its words' ids joined
by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import LONGEST_WORD, TABLE_WORDS, texts_of, whole_text

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceTable(dict):
    """Marked word -> its ids as unsigned 32-bit integers. It holds as many words as other word tables."""

    def __init__(self, processor):
        super().__init__()
        pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this vocabulary has pieces that cross a white-space marker")
        self.processor = processor
        self.mark = processor.piece_to_id(MARK)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids. Words that the table lacks are segmented in one call, each once."""
        split = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        new = list(set().union(*split).difference(self))
        # The library puts one marker in front of any text that is not empty.
        found = self.processor.encode([word[1:] for word in new], num_threads=1)
        for word, ids in zip(new, found, strict=True):
            self[word] = array("I", ids or [self.mark]).tobytes()
        encoded = [b"".join([self[word] for word in words]) for words in split]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self[word]
        if len(self) > TABLE_WORDS:
            self.clear()
        return encoded


@lru_cache(maxsize=1)
def piece_table(model_file: str) -> PieceTable:
    """One model per Python worker; tasks empty its table of words when they end."""
    import sentencepiece

    return PieceTable(sentencepiece.SentencePieceProcessor(model_file=model_file))


def piece_ids(text: Column, model_file: str) -> Column:
    """Struct of a text's ids (little-endian unsigned 32-bit integers in a binary, with begin and
    end ids) and the text that the library decodes from them. Null and empty texts have just
    the two ids."""

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model_file)
        processor = table.processor
        begin, end = (np.array([i], "<u4").tobytes() for i in (processor.bos_id(), processor.eos_id()))
        for batch in batches:
            parts = (texts_of(batch.slice(at, 64)) for at in range(0, len(batch), 64))
            ids = [begin + text + end for part in parts for text in table.encode(part)]
            decoded = [processor.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"]
            )
        table.clear()

    return encode(text)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and decoded text of every row, repeated rows included; other columns are ignored."""
    return docs.select("doc_id", piece_ids(whole_text(), model_file).alias("encoded")).select(
        "doc_id", "encoded.ids", "encoded.decoded"
    )


def encode_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, f"{folder}/piece_bpe_32k.model").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
