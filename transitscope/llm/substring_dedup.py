"""Removing passages that repeat across documents, sentence by sentence.

Runs of consecutive sentences, each as short as it may be, are hashed; the hashes meet in one global
join. The first occurrence of a run, by doc_id and place, stays. Sentences covered by any other
occurrence go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import saved, text_key, texts_of, whole_text

#: A sentence ends with marks or line breaks and owns the white space behind them.
MARKS = ".!?。！？"
SENTENCE = re.compile(rf"[^{MARKS}\n]*[{MARKS}\n]+\s*|[^{MARKS}\n]+")
#: Letters of scripts without spaces between words: Thai to Burmese, Khmer, kana and Han.
LETTERS = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = re.compile(f"[{LETTERS}]")
#: A word, or one letter of a script without spaces, with its end marks and the white space around it.
WORD = re.compile(rf"\s*(?:(?:[{LETTERS}]|[^\s{MARKS}{LETTERS}]+)[{MARKS}]*|[{MARKS}]+)\s*")
STEPS = (1, 2, 4, 8)  # joined one after another they make windows of 16 words


def sentences(text: str) -> list[str]:
    """The sentences of a text, long ones in stretches of up to 16 words; joined they are the text.

    A stretch ends behind the word with the smallest hash of any 16 words in a row. The words alone
    decide, so copies of a passage are cut alike from its 16th word on to the 16th from its end,
    whatever stands around them. A passage of 49 words thus always has two stretches in common.
    """
    words = WORD.findall(text)
    if not words:
        return [text] if text else []
    ends = np.cumsum([len(word) for word in words])
    whole = np.isin(ends, np.cumsum([len(sentence) for sentence in SENTENCE.findall(text)]))
    # The hash above, the place below: of equal words the first counts. Ends of sentences come first.
    hashes = np.array([xxhash.xxh32_intdigest(word.strip()) for word in words], np.int64) >> 2
    least = (np.where(whole, 0, hashes + 1) << 32) + np.arange(len(words))
    for step in STEPS:
        least = np.minimum(least[:-step], least[step:])
    whole[least & 0xFFFFFFFF] = True
    whole[-1] = True
    cuts = [0, *ends[whole].tolist()]
    return [text[a:b] for a, b in pairwise(cuts)]


def n_words(part: str) -> float:
    """Words in a part of a text; where a script has no spaces, two letters count as a word."""
    if part.isascii():
        return len(part.split())
    spaced, letters = UNSPACED.subn(" ", part)
    return len(spaced.split()) + letters / 2


def shortest(held: np.ndarray, length: int, least_words: float) -> tuple[np.ndarray, np.ndarray]:
    """First and end of the shortest runs from each place on and up to each place that have `length`
    parts and `least_words` words, given the words held before each place. Together they cover every
    longer run."""
    at = np.arange(len(held))
    end = np.maximum(np.searchsorted(held, held + least_words), at + length)
    first = np.minimum(np.searchsorted(held, held - least_words, side="right") - 1, at - length)
    onward, back = end < len(held), first >= 0
    return np.concatenate([at[onward], first[back]]), np.concatenate([end[onward], at[back]])


def runs(parts: list[str], length: int, least_words: int) -> Iterator[tuple[int, int, int]]:
    """(first sentence, end, hash) of the runs of at least `length` sentences with enough words to be
    more than a phrase that people happen to share. White space does not count."""
    held = np.cumsum([0, *map(n_words, parts)])
    joined = [" ".join(part.split()) for part in parts]
    for start, end in sorted(set(zip(*(x.tolist() for x in shortest(held, length, least_words)), strict=True))):
        yield start, end, xxhash.xxh3_64_intdigest(" ".join(joined[start:end]))


def _hashed(run_sentences: int, least_words: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, hashes = [], [], [], []
            for row, text in enumerate(texts_of(batch.column(2))):
                for start, end, digest in runs(sentences(text), run_sentences, least_words):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
                    hashes.append(digest)
            at = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(at), batch.column(1).take(at)]
            columns += [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            columns.append(pa.array(np.array(hashes, np.uint64).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "start", "end", "span"])

    return spans


def drop_repeats(docs: DataFrame, run_sentences: int = 2, least_words: int = 10) -> DataFrame:
    """Struct `doc` (the input's columns as they came), `kept` (the text without repeated passages)
    and `n_removed` (sentences, or stretches of long ones, taken out).

    Null and empty texts stay empty. Texts shorter than a run never change. Rows that repeat both
    id and text count as one document and keep the same text. Sentences are compared without
    regard to white space.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), whole_text().alias("text"))
    spans = rows.mapInArrow(
        _hashed(run_sentences, least_words), f"doc_id {id_type}, text_key long, start int, end int, span long"
    )
    spans = saved(spans, "sentence-spans")
    here = F.struct("doc_id", "text_key", "start", "end")
    firsts = spans.groupBy("span").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    firsts = saved(firsts.where(~F.col("first").eqNullSafe(F.col("last"))).select("span", "first"), "repeated-spans")
    # A run that overlaps its own first occurrence, as in "no, no, no", goes from there on only.
    at_home = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    start = F.when(at_home, F.greatest("start", "first.end")).otherwise(F.col("start"))
    repeats = (
        spans.join(firsts, "span")
        .where(~here.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("repeat_key"))
        .agg(F.collect_set(F.shiftleft(start.cast("long"), 32) + F.col("end")).alias("places"))
    )

    @F.arrow_udf("kept string, n_removed int")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, some in zip(texts.to_pylist(), places.to_pylist(), strict=True):
            if some is None:
                kept.append(None)
                removed.append(0)
                continue
            parts, some = sentences(text), np.array(some)
            covered = np.zeros(len(parts) + 1, np.int64)
            start, end = some >> 32, some & 0xFFFFFFFF
            np.add.at(covered, np.minimum(start, end), 1)
            np.add.at(covered, end, -1)
            gone = np.cumsum(covered)[:-1] > 0
            kept.append("".join(part for part, drop in zip(parts, gone, strict=True) if not drop))
            removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["kept", "n_removed"])

    whole = docs.select(F.struct("*").alias("doc"), text_key().alias("text_key"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("repeat_key"))
    # Only texts that lose something go through Python.
    text = F.when(F.col("places").isNotNull(), whole_text("doc.text"))
    return (
        whole.join(repeats.hint("shuffle_hash"), same, "left")
        .select("doc", cut(text, F.col("places")).alias("cut"))
        .select("doc", F.coalesce("cut.kept", whole_text("doc.text")).alias("kept"), "cut.n_removed")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeats(docs).select("doc.doc_id", F.col("kept").alias("text"), "n_removed")
