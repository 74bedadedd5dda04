"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary match that ends at each character; dynamic
programming keeps the best score and its number of pieces for each position, nothing else.
Pieces do not cross white-space markers, so each distinct marked word is counted once in a
task and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscope.llm.common import WordTable, texts_of, whole_text
from transitscope.llm.pieces import MARK, MARKED_WORD

#: What an unknown character scores below the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0


class CountTable(WordTable):
    """Marked word -> (score, number of pieces) of its best segmentation.

    Ties follow the library's unigram encoder: positions are extended from left to right and a
    later candidate must score strictly more, so the match that starts first wins. A character
    without a vocabulary entry is one unknown step, counted as its UTF-8 bytes when the
    vocabulary falls back to bytes.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def matches(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """(last position, (length, score, pieces)) by ascending position, longest match first."""
        found = self.automaton.iter(word)
        if self.single.issuperset(word):
            return found
        steps = [
            (at, (1, self.unknown, len(char.encode()) if self.byte_fallback else 1))
            for at, char in enumerate(word)
            if char not in self.single
        ]
        return sorted([*found, *steps], key=lambda match: (match[0], -match[1][0]))

    def answer(self, word: str) -> tuple[float, int]:
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score, n) in self.matches(word):
            start, end = last + 1 - length, last + 1
            if best[start] + score > best[end]:
                best[end], pieces[end] = best[start] + score, pieces[start] + n
        return best[-1], pieces[-1]


def unigram_scores(model_file: str) -> tuple[dict[str, float], bool]:
    """Ordinary pieces of a SentencePiece model with unigram scores, and whether it falls back to bytes.

    A unigram model's own scores are taken. Other models only rank their pieces; theirs are log
    probabilities by Zipf's law, in steps of 1/64 so that sums are exact.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(model_file, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    pieces = [piece for piece in model.pieces if piece.type == piece.NORMAL]
    if model.trainer_spec.model_type == model.trainer_spec.UNIGRAM:
        scores = {piece.piece: piece.score for piece in pieces}
    else:
        pieces.sort(key=lambda piece: -piece.score)
        scores = {piece.piece: -round(64 * math.log(rank + 2)) / 64 for rank, piece in enumerate(pieces)}
    return scores, model.trainer_spec.byte_fallback


@lru_cache(maxsize=1)
def count_table(model_file: str) -> CountTable:
    """One automaton per Python worker; tasks empty its table of words when they end."""
    return CountTable(*unigram_scores(model_file))


def count_pieces(text: Column, model_file: str) -> Column:
    """Struct of n_tokens (long) and score (double) of a text's best segmentation; 0 for null and
    empty texts."""

    @F.arrow_udf("n_tokens long, score double")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = count_table(model_file)
        for batch in batches:
            counts, scores = [], []
            for text in texts_of(batch):
                marked = MARK + text.replace(" ", MARK) if text else ""
                found = [table[word] for word in MARKED_WORD.findall(marked)]
                counts.append(sum(pieces for _, pieces in found))
                scores.append(sum(score for score, _ in found))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(scores, pa.float64())], ["n_tokens", "score"]
            )
        table.clear()

    return count(text)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, to budget training data before tokenizing it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select("doc_id", count_pieces(whole_text(), f"{folder}/piece_bpe_32k.model").alias("counted"))
    return counted.select("doc_id", "counted.n_tokens", "counted.score")
