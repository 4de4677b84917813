"""Benchmark questions in training documents, also with other numbers and names.

Texts are reduced to templates: numbers, the units behind them and names become
typed placeholders, other words lose case and punctuation. Windows of template
words are hashed and joined with those of the benchmark. A filter of fixed size
keeps windows no benchmark item can have out of the shuffle; it lets some
others through but loses none, whatever the benchmark's size. A document holds
an item when enough windows match in one region and the slots agree: each value
of the item stands for one value of the document throughout. Added, missing or
split words shift the alignment, so a region spans neighbouring alignments.

A capitalised word where a sentence starts may be a name or not, so windows
with one are hashed a second time with the name's placeholder there. Items with
too few words for a window, or hardly any ordinary ones, must match word by
word; a benchmark whose items are single words thus marks every document with
one of them.

Rules for odd input: NULL and empty texts match nothing; rows without an id are left out, as nothing could name
them; repeated rows count once; an empty benchmark gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecall.llm.tables import saved

WINDOW = 8
FILTER_SIZE = 1 << 23
MAX_WORDS_KEPT = 500_000  # per task; the table of words starts anew beyond
MOST_SHIFT = 4  # words that one edit adds or takes away within a region
WINDOWS = "id long, place int, hash long, slots array<string>, values array<string>, windows int, way int"
AS_WRITTEN, WITH_OPENING_NAMES = 0, -1  # ways to hash a window; a positive one counts the words of an exact match
UNITS = set("""mm cm m km g kg mg t l ml s h min hz kb mb gb c f k inch inches foot feet mile miles yard yards pound
pounds ounce ounces gram grams meter meters metre metres litre litres liter liters second seconds minute minutes hour
hours day days week weeks month months year years dollar dollars euro euros cent cents degree degrees percent""".split())
EDGE = string.punctuation + "«»“”„‘’‚…–—·•¡¿°€£"
ENDS = (".", "!", "?", ":", "|")
DROPPED, PLAIN, NAME, NUMERIC, UNIT = range(5)
PLACEHOLDERS = np.array([0, 0, 11, 12, 13], np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class Templates(dict):
    """Hash of each whitespace-separated word; its last four bits hold the word's kind and whether a sentence ends."""

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGE)
        lower = word.lower()
        if not word:
            kind = DROPPED
        elif word[0].isdigit():
            kind = NUMERIC
        elif lower in UNITS:
            kind = UNIT
        else:
            kind = NAME if len(word) > 1 and word[0] != lower[0] and word[1:] == lower[1:] else PLAIN
        ends = raw.endswith(ENDS) or not word or raw.rstrip("\"')»”").endswith(ENDS)
        if len(self) >= MAX_WORDS_KEPT:
            self.clear()
        self[raw] = found = xxhash.xxh64_intdigest(lower.encode("utf-8", "replace")) & ~15 | kind | ends << 3
        return found

    def of(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Words, their hashes, slot kinds (PLAIN for ordinary words), and which may be names that open a sentence."""
        words = text.split()
        found = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        kind = (found & np.uint64(7)).astype(np.int8)
        if (kind == DROPPED).any():
            kept = np.flatnonzero(kind != DROPPED)
            words, found, kind = [words[i] for i in kept], found[kept], kind[kept]
        starts = np.ones(len(words), bool)  # any word may be capitalised where a sentence starts
        starts[1:] = found[:-1] & np.uint64(8)
        after_number = np.zeros(len(words), bool)
        after_number[1:] = kind[:-1] == NUMERIC
        opening = (kind == NAME) & starts
        kind[opening | (kind == UNIT) & ~after_number] = PLAIN
        return words, found & ~np.uint64(15), kind, opening


@lru_cache(maxsize=1)
def known_templates() -> Templates:
    """Shared by the tasks that a Python worker runs one after another."""
    return Templates()


def rolled(values: np.ndarray, window: int) -> np.ndarray:
    """A hash of each run of `window` values."""
    count = max(len(values) - window + 1, 0)
    found = np.zeros(count, np.uint64)
    for i in range(window):
        found = found * np.uint64(0x100000001B3) + values[i:i + count]
    return found ^ found >> np.uint64(29)


def sums(marks: np.ndarray, window: int) -> np.ndarray:
    """How many of each run of `window` places are marked."""
    total = np.r_[0, np.cumsum(marks)]
    return total[window:] - total[:-window] if len(marks) >= window else total[:0]


def template_windows(hashes: np.ndarray, kind: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows in which ordinary words prevail."""
    places = np.flatnonzero(2 * sums(kind == PLAIN, window) >= window)
    return places, rolled(np.where(kind == PLAIN, hashes, PLACEHOLDERS[kind]), window)[places]


def text_windows(text: str, templates: Templates, window: int, exact: Iterable[int] | None) -> tuple[int, list[str], list[tuple]]:
    """Number of template windows, words, and (way, slot kinds, places, hashes) for each way to hash the text.

    `exact` are the lengths of exact matches to look for; None chooses one for a text without template windows.
    """
    words, hashes, kind, opening = templates.of(text)
    found = [(AS_WRITTEN, kind, *template_windows(hashes, kind, window))]
    total = len(found[0][2])
    if opening.any():
        named = np.where(opening, np.int8(NAME), kind)
        places, second = template_windows(hashes, named, window)
        with_name = sums(opening, window)[places] > 0
        found.append((WITH_OPENING_NAMES, named, places[with_name], second[with_name]))
    if exact is None:
        exact = [min(len(words), window)] if words and not total else []
    for length in exact:
        same = rolled(hashes, length) ^ np.uint64(length)
        total = total or len(same)
        found.append((length, np.full(len(words), PLAIN, np.int8), np.arange(len(same)), same))
    return total, words, found


def whole_values(words: list[str], kind: np.ndarray, start: int, end: int) -> list[str]:
    """For each slot from `start` to `end`, all neighbouring words of its kind, as in 'Maria Lopez' or '1 200'."""
    found = []
    for i in range(start, end):
        if kind[i] != PLAIN:
            a, b = i, i + 1
            while a and i - a < MOST_SHIFT and kind[a - 1] == kind[i]:
                a -= 1
            while b < len(words) and b - i <= MOST_SHIFT and kind[b] == kind[i]:
                b += 1
            found.append(" ".join(w.strip(EDGE).lower() for w in words[a:b]))
    return found


def windows_of(texts: DataFrame, window: int, wanted: np.ndarray | None = None, exact: list[int] | None = None) -> DataFrame:
    """The windows of `texts` (id, text), as WINDOWS; `wanted` marks hashes by their last bits."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = known_templates()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                total, words, ways = text_windows(text, templates, window, exact)
                for way, kind, places, hashes in ways:
                    if wanted is not None:
                        chosen = wanted[hashes & np.uint64(FILTER_SIZE - 1)]
                        places, hashes = places[chosen], hashes[chosen]
                    size = way if way > 0 else window
                    for place, hashed in zip(places.tolist(), hashes.view(np.int64).tolist()):
                        slots = [words[i].strip(EDGE).lower() for i in range(place, place + size) if kind[i] != PLAIN]
                        rows.append((key, place, hashed, slots, whole_values(words, kind, place, place + size), total, way))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in WINDOWS.split(", ")])

    return texts.where("id is not null and text <> ''").mapInPandas(found, WINDOWS)


def contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, place, windows, share) for each item a document holds, in its best region.

    `documents` has doc_id and text, `benchmark` item_id and text. `share` is
    the part of the item's windows that match with agreeing slots, `place` the
    template word of the document where the item would begin.
    """
    items = saved(windows_of(benchmark.select(F.col("item_id").alias("id"), "text").distinct(), window), "benchmark-windows")
    marks = items.select(F.col("hash").bitwiseAND(F.lit(FILTER_SIZE - 1)).alias("mark")).distinct().toPandas()["mark"]
    wanted = np.zeros(FILTER_SIZE, bool)
    wanted[marks.to_numpy(np.int64)] = True
    exact = [r["way"] for r in items.where("way > 0").select("way").distinct().collect()]  # at most `window` lengths
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    # Opening names count in a second judgement, as they may disagree where the words as written agree.
    with_names = (F.col("d.way") == WITH_OPENING_NAMES) | (F.col("b.way") == WITH_OPENING_NAMES)
    judged = F.explode(F.when(with_names, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True))))
    pairs = windows_of(texts, window, wanted, exact).alias("d").join(items.alias("b"), "hash").select(
        judged.alias("named"),
        F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), (F.col("d.place") - F.col("b.place")).alias("place"),
        F.col("b.place").alias("window"), F.col("b.windows").alias("of"),
        *[F.arrays_zip(F.col(f"b.{c}").alias("item"), F.col(f"d.{c}").alias("document")).alias(c) for c in ("slots", "values")])

    def united(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)

    aligned = saved(pairs.groupBy("doc_id", "item_id", "named", "place").agg(
        F.collect_set("window").alias("found"), F.max("of").alias("of"), united("slots"), united("values")), "alignments")
    order = Window.partitionBy("doc_id", "item_id", "named").orderBy("place")
    apart = F.when(F.col("place") - F.lag("place").over(order) <= MOST_SHIFT, 0).otherwise(1)
    regions = (aligned.withColumn("apart", apart).withColumn("region", F.sum("apart").over(order)).groupBy("doc_id", "item_id", "named", "region")
               .agg(F.min_by("place", F.array_min("found")).alias("place"), united("found"), F.max("of").alias("of"),
                    united("slots"), united("values")).drop("region"))

    def agree(column: str) -> Column:
        return F.size(column) == F.size(F.array_distinct(F.col(f"{column}.item")))

    # An alignment also counts alone, as a chance match beside it may disagree.
    agreeing = aligned.unionByName(regions).where(agree("slots") | agree("values")).withColumn("windows", F.size("found").cast("long"))
    best = F.max(F.struct("windows", (-F.col("place")).alias("before"), "of"))
    return (agreeing.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("place"), "best.windows",
                    (F.col("best.windows") / F.col("best.of")).alias("share"))
            .where(F.col("share") >= least_share))
