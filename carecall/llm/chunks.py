"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes of each text, and a chunk ends wherever the
hash is the smallest of some window of places. Cuts depend on the nearby bytes
only, so an insertion moves the chunks around it and no others, and a repeated
passage longer than two windows always holds a whole chunk. Chunks are
deduplicated by digest over all documents; neighbouring chunks that another
document holds side by side too form the core of a passage, which is then
extended byte by byte to where the two texts part.

Rules for odd input: NULL and empty texts have no chunks; rows that repeat a
doc_id count as one document, so they do not repeat each other; rows without id
are left out, as nothing could name them; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecall.llm.tables import saved

WINDOW_BYTES = 96  # chunks are half as long on average
HASHED_BYTES = 32  # what the rolling hash sees
REACH = 384  # how far a core is extended; without chunks that others hold too, its passage ends within 224 bytes
INSIDE = 64  # bytes of the core that are looked at to end a passage between words
CHUNKS = "doc_id long, copy int, first_byte int, end_byte int, words int, digest long"
# One random 32-bit number per byte value, from a fixed seed.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, np.uint64).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: every step shifts by one bit and adds the byte's number.

    Bits older than 32 bytes have left, so five doublings give all positions at once.
    """
    rolled = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        rolled[span:] += rolled[:-span] << np.uint32(span)
    return rolled


def boundaries(data: np.ndarray, mean_bytes: int, least_bytes: int, most_bytes: int) -> list[int]:
    """End of each chunk; cuts closer than `least_bytes` are passed over, longer chunks are cut."""
    found, last = [], 0
    for cut in [*(np.flatnonzero(gear_hash(data) < (1 << 32) // mean_bytes) + 1).tolist(), len(data)]:
        while cut - last > most_bytes:
            last += most_bytes
            found.append(last)
        if cut - last >= least_bytes or cut == len(data) > last:
            found.append(cut)
            last = cut
    return found


def smallest_places(data: np.ndarray, window: int) -> list[int]:
    """End of each chunk: after the places whose hash is the smallest of any `window` places in a row.

    In text that repeats itself within a few bytes every place ties; of those only each 16th counts.
    """
    if len(data) <= window:
        return [len(data)] if len(data) else []
    hashes = gear_hash(data)
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    found = np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    tied = np.r_[False, (hashes[found[1:]] == hashes[found[:-1]]) & (np.diff(found) < 16)]
    if tied.any():
        order = np.arange(len(found))
        found = found[(order - np.maximum.accumulate(np.where(tied, 0, order))) % 16 == 0]
    ends = (found + 1).tolist()
    return ends if ends[-1] == len(data) else [*ends, len(data)]


def chunk(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The chunks of each whole text of `documents` (doc_id, text), with the words that begin in them.

    `copy` tells texts apart that share a doc_id. A digest includes the bytes that the cut before the chunk depends on.
    """

    def chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"]):
                raw = text.encode("utf-8", "surrogatepass")
                data = np.frombuffer(raw, np.uint8)
                space = (data == 32) | ((data >= 9) & (data <= 13))
                begun = np.r_[0, np.cumsum(~space & np.r_[True, space[:-1]])]
                ends = smallest_places(data, window)
                words = np.diff(begun[[0, *ends]]).tolist()
                for last, end, n in zip([0, *ends], ends, words):
                    digest = xxhash.xxh3_64_intdigest(raw[max(last - HASHED_BYTES, 0):end])
                    rows.append((doc_id, copy, last, end, n, digest - (1 << 63)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNKS.split(", ")])

    return _texts(documents).mapInPandas(chunked, CHUNKS)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.where("doc_id is not null and text <> ''").select("doc_id", F.hash("text").alias("copy"), "text")


def common_start(a: bytes, b: bytes) -> int:
    """Number of bytes that two strings begin with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def extended_left(own: bytes, at: int, other: bytes, other_at: int) -> tuple[int, int]:
    """How many bytes before `at` the passage begins, at a whole word, and the words this adds."""
    start = at - common_start(own[:at][::-1][:REACH], other[:other_at][::-1])
    if start and not own[start - 1:start].isspace():
        while start < len(own) and not own[start:start + 1].isspace():
            start += 1
    start = len(own) - len(own[start:].lstrip())
    return at - start, len(own[start:at].split())


def extended_right(own: bytes, at: int, other: bytes, other_at: int) -> tuple[int, int]:
    """How many bytes after `at` the passage ends, with a whole word, and the words this adds."""
    end = at + common_start(own[at:at + REACH], other[other_at:])
    goes_on = 0 < at < end and len(own[at - 1:at + 1].strip()) == 2  # the first of these words began before
    begun = len(own[at:end].split()) - goes_on
    if end < len(own) and not own[end:end + 1].isspace():
        begun -= end > 0 and not own[end - 1:end].isspace()
        while end and not own[end - 1:end].isspace():
            end -= 1
    return len(own[:end].rstrip()) - at, begun


def extensions(left: pd.Series, own: pd.Series, at: pd.Series, other: pd.Series, other_at: pd.Series) -> pd.DataFrame:
    found = [(extended_left if a else extended_right)(*rest) for a, *rest in zip(left, own, at, other, other_at)]
    return pd.DataFrame(found, columns=["reach", "words"])


def surroundings(documents: DataFrame, places: DataFrame) -> DataFrame:
    """`places` (doc_id, copy, left, byte) with the `near` bytes there, most of them on the outer side.

    One byte more than REACH tells whether a text ends there or goes on.
    """
    wanted = places.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("left", "byte")).alias("places"))
    raw, before = F.col("text").cast("binary"), _bytes_before(F.col("p.left"), F.col("p.byte"))
    after = F.when(F.col("p.left"), INSIDE).otherwise(REACH + 1)
    return (_texts(documents).join(wanted, ["doc_id", "copy"]).select("doc_id", "copy", "text", F.explode("places").alias("p"))
            .select("doc_id", "copy", "p.left", "p.byte", F.substring(raw, F.col("p.byte") - before + 1, before + after).alias("near"))
            .dropDuplicates(["doc_id", "copy", "left", "byte"]))


def _bytes_before(left: Column, byte: Column) -> Column:
    return F.least(byte, F.when(left, REACH + 1).otherwise(INSIDE))


def repeated_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, first_byte, end_byte, words, first_doc_id) for each passage that another document holds too.

    Each repeated chunk is lined up with the documents with the smallest and the
    largest id that hold it. Neighbouring chunks that stand side by side in the
    same other document form a run, which is extended at both ends as far as
    these two texts go on alike. So every passage stands in full in one other
    document. It begins and ends with whole words, at least `least_words` of
    them, and lies in no longer passage of its text. `first_doc_id` is the
    smallest id found to hold it: where it equals `doc_id` the passage is the
    copy to keep.
    """
    chunks = saved(chunk(documents), "chunks")
    place = F.struct("doc_id", "copy", "end_byte")
    shared = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first.doc_id <> last.doc_id"))
    # Both sides of the join are files, so adaptive execution can split a chunk that very many documents hold.
    repeated = saved(chunks.join(saved(shared, "shared-chunks"), "digest").drop("digest"), "repeated-chunks")
    pair = ["doc_id", "copy", "other_id", "other_copy", "shift"]
    lined_up = (repeated.dropDuplicates(["doc_id", "copy", "first_byte"]).repartition("doc_id", "copy")
                .select("doc_id", "copy", "first_byte", "end_byte", "words", F.explode(F.array("first", "last")).alias("o"))
                .where("o.doc_id <> doc_id")
                .select("*", F.col("o.doc_id").alias("other_id"), F.col("o.copy").alias("other_copy"),
                        (F.col("o.end_byte") - F.col("end_byte")).alias("shift")))
    text = Window.partitionBy(pair).orderBy("first_byte")
    begins = F.when(F.lag("end_byte").over(text) == F.col("first_byte"), 0).otherwise(1)
    runs = (lined_up.withColumn("begins", begins).withColumn("run", F.sum("begins").over(text)).groupBy(*pair, "run")
            .agg(F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.sum("words").alias("words")))
    run = [*pair, "first_byte", "end_byte", "words"]
    sides = F.explode(F.array(F.struct(F.lit(True).alias("left"), F.col("first_byte").alias("byte")),
                              F.struct(F.lit(False).alias("left"), F.col("end_byte").alias("byte"))))
    ends = saved(runs.select(*run, sides.alias("s")).select(*run, "s.left", "s.byte", (F.col("s.byte") + F.col("shift")).alias("other_byte")),
                 "passage-ends")
    own = ends.select("doc_id", "copy", "left", "byte")
    others = ends.select(F.col("other_id").alias("doc_id"), F.col("other_copy").alias("copy"), "left", F.col("other_byte").alias("byte"))
    near = saved(surroundings(documents, own.unionByName(others)), "surroundings")
    other_near = near.select(F.col("doc_id").alias("other_id"), F.col("copy").alias("other_copy"), "left",
                             F.col("byte").alias("other_byte"), F.col("near").alias("other_near"))
    extended = F.pandas_udf(extensions, "reach int, words int")
    reached = (ends.join(near, ["doc_id", "copy", "left", "byte"]).join(other_near, ["other_id", "other_copy", "left", "other_byte"])
               .select(*run, "left", extended("left", "near", _bytes_before(F.col("left"), F.col("byte")), "other_near",
                                              _bytes_before(F.col("left"), F.col("other_byte"))).alias("more")))
    passages = (reached.groupBy(run).agg(F.max(F.when(F.col("left"), F.col("more"))).alias("l"), F.max(F.when(~F.col("left"), F.col("more"))).alias("r"))
                .select("doc_id", "copy", (F.col("first_byte") - F.col("l.reach")).alias("first_byte"),
                        (F.col("end_byte") + F.col("r.reach")).alias("end_byte"),
                        (F.col("words") + F.col("l.words") + F.col("r.words")).alias("words"), F.least("doc_id", "other_id").alias("holder"))
                .where(F.col("words") >= least_words)
                .groupBy("doc_id", "copy", "first_byte", "end_byte").agg(F.max("words").alias("words"), F.min("holder").alias("first_doc_id")))
    earlier = Window.partitionBy("doc_id", "copy").orderBy("first_byte", F.desc("end_byte")).rowsBetween(Window.unboundedPreceding, -1)
    return (passages.withColumn("covered", F.coalesce(F.max("end_byte").over(earlier), F.lit(0))).where("end_byte > covered")
            .select("doc_id", "first_byte", "end_byte", "words", "first_doc_id").distinct())
