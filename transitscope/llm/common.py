"""Small helpers that the text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitscope import storage

#: Tables between steps are written to shared storage: a lost executor costs a re-read only.
saved = storage.saved


def whole_text(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(column: str = "text") -> Column:
    """64-bit hash of a text; with the document's id it tells rows apart when ids repeat."""
    return F.xxhash64(whole_text(column))


#: A word table holds this many words of at most so many characters: some 20 MB, 60 MB at worst.
TABLE_WORDS, LONGEST_WORD = 1 << 17, 64


class WordTable(dict):
    """Answers for words met before. Long words are answered anew each time and a full table
    starts over, so texts without spaces or with ever new words don't fill the memory."""

    def answer(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.answer(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = found
        return found


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8").lower().split()


def texts_of(column: pa.Array) -> list[str]:
    """An Arrow string column as Python strings, null as the empty text."""
    return ["" if t is None else t for t in column.to_pylist()]
