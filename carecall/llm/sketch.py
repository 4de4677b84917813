"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is cut into short paragraphs where its content says so (see `chunks`),
and each paragraph's digest is added to three cells of a table. Tables of two
versions subtract cell by cell, which leaves only the paragraphs they do not
share. A cell left with one digest gives it away; taking it out of its other
cells frees more, until all differing digests are known. A fingerprint has a
power of two of cells, enough to recover all its paragraphs. So two of any size
can be compared: the larger folds onto the smaller, and when too many digests
differ for that, each gives up all its digests by itself. A text whose digests
cannot be peeled is laid out again in twice the size.

Rules for odd input: a NULL text counts as an empty one, whose sketch is all
zero; two texts without paragraphs are fully alike; a repeated paragraph counts
once.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from operator import sub, xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.llm.chunks import boundaries

LEAST_CELLS = 8  # per table
CHECK = 0x9E3779B97F4B


def digest(paragraph: bytes) -> int:
    """48 bits of hash above 16 bits that check them, so that a mixture of digests gives itself away."""
    hashed = xxhash.xxh3_64_intdigest(paragraph) >> 16
    return hashed << 16 | hashed * CHECK >> 40 & 0xFFFF


def paragraphs(text: str, mean_bytes: int = 40, least_bytes: int = 8) -> set[int]:
    """Digests of a text's paragraphs: lines, long ones cut where their content says so."""
    if not text:
        return set()
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    cuts = sorted({*(np.flatnonzero(data == 10) + 1).tolist(), *boundaries(data, mean_bytes, least_bytes, 1 << 20)})
    return {digest(raw[a:b]) for a, b in zip([0, *cuts], cuts)}


class Sketch:
    """Three tables of cells; each cell has a count and the XOR of its digests."""

    def __init__(self, digests: Iterable[int], cells: int):
        """`cells` per table, a power of two; a digest's bits name its cell in each."""
        self.cells, self.count, self.mixed = cells, [0] * (3 * cells), [0] * (3 * cells)
        count, mixed, last, second, third = self.count, self.mixed, cells - 1, cells, 2 * cells
        for value in digests:
            for place in (value >> 16 & last, second + (value >> 28 & last), third + (value >> 40 & last)):
                count[place] += 1
                mixed[place] ^= value

    def __len__(self) -> int:
        """The number of digests."""
        return sum(self.count[:self.cells])

    def folded(self, cells: int) -> Sketch:
        """The sketch of the same digests with fewer cells: cells that would share a place are joined."""
        if cells == self.cells:
            return self
        found = Sketch((), cells)
        for table in range(3):
            for start in range(table * self.cells, (table + 1) * self.cells, cells):
                for i in range(cells):
                    found.count[table * cells + i] += self.count[start + i]
                    found.mixed[table * cells + i] ^= self.mixed[start + i]
        return found

    def minus(self, other: Sketch) -> Sketch:
        found = Sketch((), self.cells)
        found.count = list(map(sub, self.count, other.count))
        found.mixed = list(map(xor, self.mixed, other.mixed))
        return found

    def peel(self) -> tuple[list[int], list[int]] | None:
        """The digests left with count 1 and with count -1; None if some cells cannot be resolved."""
        count, mixed, last, second, third = self.count[:], self.mixed[:], self.cells - 1, self.cells, 2 * self.cells
        found: dict[int, list[int]] = {1: [], -1: []}
        alone, most = [i for i, n in enumerate(count) if n in found], 3 * self.cells
        while alone:
            cell = alone.pop()
            times, value = count[cell], mixed[cell]
            if times not in found or (value >> 16) * CHECK >> 40 & 0xFFFF != value & 0xFFFF:
                continue
            places = value >> 16 & last, second + (value >> 28 & last), third + (value >> 40 & last)
            if cell not in places:
                continue  # a mixture hardly ever passes the check and names the very cell it is in
            found[times].append(value)
            most -= 1
            if most < 0:
                return None  # a mixture did pass, and now comes and goes
            for place in places:
                count[place] -= times
                mixed[place] ^= value
                if count[place] in found:
                    alone.append(place)
        return None if any(mixed) or any(count) else (found[1], found[-1])

    def written(self) -> str:
        """Every cell's count (32 bits) and digests (64 bits), little-endian, in base64."""
        return base64.b64encode(struct.pack(f"<{len(self.count)}i{len(self.mixed)}Q", *self.count, *self.mixed)).decode()

    @classmethod
    def read(cls, text: str) -> Sketch:
        raw = base64.b64decode(text)
        found = cls((), len(raw) // 36)
        values = struct.unpack(f"<{3 * found.cells}i{3 * found.cells}Q", raw)
        found.count, found.mixed = list(values[:3 * found.cells]), list(values[3 * found.cells:])
        return found


@lru_cache(maxsize=2)  # a text is often asked for again as the next one's neighbour
def fingerprint(text: str) -> str:
    """The written sketch of a text's paragraphs, in the smallest size from which all of them can be recovered."""
    found, cells = sorted(paragraphs(text)), LEAST_CELLS
    while 2 * cells < len(found):
        cells *= 2
    while (sketch := Sketch(found, cells)).peel() is None:
        cells *= 2
    return sketch.written()


def difference(old: Sketch, new: Sketch) -> tuple[list[int], list[int]]:
    """Paragraph digests only in `old` and only in `new`.

    The larger sketch is folded onto the smaller one. When too many digests differ
    for that size, each sketch is peeled alone, which its own size allows.
    """
    cells = min(old.cells, new.cells)
    found = old.folded(cells).minus(new.folded(cells)).peel()
    if found is None:
        a, b = set(old.peel()[0]), set(new.peel()[0])
        found = list(a - b), list(b - a)
    return found


def likeness(old: str, new: str) -> float:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1."""
    a, b = Sketch.read(old), Sketch.read(new)
    total = len(a) + len(b)
    return 1 - sum(map(len, difference(a, b))) / total if total and old != new else 1.0


def with_successor(documents: DataFrame, visit: Callable[[str, str], tuple], schema: str) -> DataFrame:
    """(doc_id, *visit(text, next text)) for each row, next being the row of the next larger doc_id.

    The row after the last is the first; NULL ids come before all others, and
    rows that share an id follow each other in the order of their texts. Ranges
    of ids start at ids that occur, and the row at each start is also sent to
    the range before it. So texts move once, and a task reads its range in order
    with two rows in hand.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    bounds = documents.agg(F.min(rank), F.percentile_approx(rank, shares, 100 * parts)).first()
    starts = np.unique(np.array([bounds[0], *bounds[1]] if bounds[1] else [0], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """The row's own range, and the one before if the row starts its range."""
        ids = ids.to_numpy(np.int64)
        at = np.searchsorted(starts, ids, "right") - 1
        return pd.Series([[a, (a - 1) % len(starts)] if starts[a] == i else [a] for a, i in zip(at.tolist(), ids.tolist())])

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", *re.findall(r"(\w+) \w+", schema)]
        before = None
        for batch in batches:
            rows = []
            for part, lent, doc_id, text in zip(batch["part"], batch["lent"], batch["doc_id"].astype("Int64"), batch["text"]):
                if before and before[0] == part and not before[1]:
                    rows.append((before[2], *visit(before[3], text)))
                before = (part, lent, doc_id, text)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    dealt = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rank.alias("rank"))
             .select("*", F.posexplode(ranges("rank")).alias("lent", "part")))
    return (dealt.repartitionById(len(starts), F.col("part")).sortWithinPartitions("part", "lent", "rank", "text")
            .select("part", "lent", "doc_id", "text").mapInPandas(visited, f"doc_id long, {schema}"))
