"""Pack token sequences of documents into training sequences of one capacity.

Harmonic packing sorts pieces into classes of length capacity/2, capacity/4, ...
and fills every bin of a class with the same number of pieces, so a bin needs no
search. Documents may be cut, and here they are cut into exactly those lengths:
whole capacities first, then the binary digits of the rest. Full bins therefore
hold no padding. Each task fills its own bins without talking to others; the
pieces left over at its end make further full bins and at most one short
sequence per power of two.

Rules for odd input: a NULL text counts as an empty one, which is packed as its
end token alone; rows are packed one by one, so repeated rows or ids take their
own places; an empty table gives no pieces.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_WORDS_KEPT = 500_000  # per task; the table of encoded words starts anew beyond
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


# How byte-level tokenizers write bytes: printable ones as themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in PRINTABLE)}
LETTERS = re.compile("[a-zß-öø-ÿ]+")


class WordIds(dict):
    """Token ids of a whitespace-separated word as little-endian 32-bit numbers, encoded once.

    Only for tokenizers that drop white space, whose tokens never span it. Where
    a tokenizer also treats lower-case words as one piece of its byte-level
    model, as is tried out first, such words go to the model directly.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.direct = all(self.by_model(w) == self.encoded(w) == self.encoded(w.upper()) for w in ("a", "the", "überprüfung", "señales"))
        self.direct = self.direct and self.encoded("word.,") == self.encoded("word") + self.encoded(".,")

    def encoded(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def by_model(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(".,;:!?").lower() if self.direct else ""
        if LETTERS.fullmatch(stem):
            ids = self.by_model(stem)
            found = struct.pack(f"<{len(ids)}I", *ids)
            if len(stem) < len(text):
                found += self[text[len(stem):].encode()]
        else:
            ids = self.encoded(text)
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MAX_WORDS_KEPT:
            self.clear()
        self[word] = found
        return found


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """Shared by the tasks that a Python worker runs one after another."""
    return WordIds(tokenizer)


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full capacities, then falling powers of two."""
    whole, rest = divmod(tokens, capacity)
    return [capacity] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


class Bins:
    """Open bins of one task, one per class; `place` returns the rows of a bin once it is full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def place(self, piece: tuple) -> list[tuple]:
        length = piece[2]
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length < self.capacity:
            return []
        del self.open[length]
        return self._sequence(waiting)

    def _sequence(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1
        return rows

    def finish(self) -> list[tuple]:
        """Falling powers of two fill sequences exactly; what remains is cut at powers of two as well."""
        left = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        total, rows = sum(p[2] for p in left), []
        for size in cuts(total, self.capacity):
            chosen, filled = [], 0
            while filled < size:
                chosen.append(left.pop(0))
                filled += chosen[-1][2]
            rows += self._sequence(chosen)
        return rows


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of the whole texts of `documents` (doc_id, text).

    `tokenizer` is the JSON of a tokenizer that drops white space; `capacity`
    must be a power of two. `end_id` closes every document. A piece is the ids
    `start` to `start + length` of its document, at `offset` of `sequence_id`.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in names})

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = b"".join(map(words.__getitem__, text.encode("utf-8", "replace").split())) + end
                start, tokens = 0, len(ids) // 4
                for length in cuts(tokens, capacity):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows += bins.place((doc_id, start, length, crc, tokens))
                    start += length
            yield frame(rows)
        yield frame(bins.finish())

    # PIECES lists a piece's own columns first, then its place.
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(packed, PIECES)
