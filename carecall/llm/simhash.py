"""Near duplicates by SimHash, found with a Gray-order hierarchical index.

Two 64-bit fingerprints within `max_distance` bits agree on some choice of
`SHARED` out of `max_distance + SHARED` blocks of bits. Each choice deals the
distinct fingerprints into small groups, which spread over the cluster. Inside
a task, each group is sorted by Gray rank, so that neighbours differ in few
bits. Runs of neighbours form nodes that hold only the bits all members share,
and nodes form higher nodes. A search compares nodes from the top down: bits
known to differ add up, and a pair of nodes over the limit is dropped with
everything below it. Node pairs that are already linked are skipped, so a large
group of near copies costs no work per pair.

Rules for odd input: NULL and blank texts have fingerprint zero and are linked
like any other; a row without id joins the component of its fingerprint but
never names one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.llm.components import connected_components
from carecall.llm.tables import saved

SHARED = 2
FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """The majority bit over the XXH64 of all word shingles, as an unsigned number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    if len(words) <= shingle_words:
        hashes = [digest(joined, seed)]
    else:
        hashes = [digest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[shingle_words - 1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each whole text as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each number in the sequence of Gray codes."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over groups of fingerprints; links those within the limit inside each group."""

    def __init__(self, group: np.ndarray, prints: np.ndarray, limit: int):
        """`group` must be sorted, and `prints` sorted by Gray rank inside each group."""
        self.limit, self.labels = limit, np.arange(len(prints))
        everything = np.full(len(prints), ~np.uint64(0))
        # Per level: shared bits, their values, first child and end of children.
        self.levels = [(everything, prints, None, None)]
        while True:
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(starts) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            first = np.flatnonzero(place % FANOUT == 0)
            shared, values = self.levels[-1][:2]
            ones = np.bitwise_and.reduceat(values | ~shared, first)
            zeros = np.bitwise_or.reduceat(values & shared, first)
            shared = np.bitwise_and.reduceat(shared, first) & ~(ones ^ zeros)
            self.levels.append((shared, zeros & shared, first, np.r_[first[1:], len(group)]))
            group = group[first]

    def link(self) -> np.ndarray:
        """For each fingerprint the position of the first one of its component."""
        top = np.arange(len(self.levels[-1][0]))
        work = [(len(self.levels) - 1, part, part) for part in np.array_split(top, len(top) // PAIRS_AT_ONCE + 1)]
        same = self._labels_by_level()
        while work:
            level, a, b = work.pop()
            one = (same[level][a] >= 0) & (same[level][a] == same[level][b])
            a, b = a[~one], b[~one]
            if not len(a):
                continue
            if level == 0:
                self._merge(a, b)
                same = self._labels_by_level()
                continue
            first, end = self.levels[level][2:]
            wide, high = end[a] - first[a], end[b] - first[b]
            sizes = wide * high
            if len(a) > 1 and sizes.sum() > PAIRS_AT_ONCE:
                half = len(a) // 2
                work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            pair = np.repeat(np.arange(len(a)), sizes)
            k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            x, y = first[a][pair] + k // high[pair], first[b][pair] + k % high[pair]
            shared, values = self.levels[level - 1][:2]
            near = np.bitwise_count((values[x] ^ values[y]) & shared[x] & shared[y]) <= self.limit
            near &= (x < y) | ((x == y) & (level > 1))
            x, y = x[near], y[near]
            apart = x != y  # nodes are searched within themselves before they are compared with others
            work += [(level - 1, x[m], y[m]) for m in (apart, ~apart) if m.any()]
        return self.labels

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        labels = self.labels
        while True:
            x, y = labels[a], labels[b]
            if (x == y).all():
                return
            np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
            while (labels[labels] != labels).any():
                labels[:] = labels[labels]

    def _labels_by_level(self) -> list[np.ndarray]:
        """The label all members of a node share, or -1."""
        found = [self.labels]
        for _, _, first, _ in self.levels[1:]:
            low, high = np.minimum.reduceat(found[-1], first), np.maximum.reduceat(found[-1], first)
            found.append(np.where(low == high, low, -1))
        return found


def block_masks(limit: int) -> list[int]:
    """For each choice of SHARED blocks the mask of their bits."""
    cuts = [round(64 * i / (limit + SHARED)) for i in range(limit + SHARED + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SHARED)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut batches that are sorted by `keys` anew, between groups only; holds one group and one batch at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        found = batch[keys].to_numpy()
        if held and (held[-1][keys].to_numpy()[-1] != found[0]).any():
            yield pd.concat(held)
            held = []
        last = int((found == found[-1]).all(axis=1).argmax())  # where the group begins that may go on in the next batch
        if last:
            yield pd.concat([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pd.concat(held)


def near_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect all `nodes` (node, print; distinct prints) within `max_distance` bits."""
    masks = [_signed(m) for m in block_masks(max_distance)]
    dealt = nodes.select("node", "print", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")).select(
        "node", "print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("bits"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["choice", "bits"]):
            node, prints, choice, bits = (rows[c].to_numpy(np.int64) for c in ("node", "print", "choice", "bits"))
            prints = prints.view(np.uint64)
            order = np.lexsort((gray_rank(prints), bits, choice))
            node, prints, choice, bits = node[order], prints[order], choice[order], bits[order]
            group = np.cumsum(np.r_[False, (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])])
            labels = GrayIndex(group, prints, max_distance).link()
            other = labels != np.arange(len(labels))
            yield pd.DataFrame({"a": node[other], "b": node[labels[other]]}).drop_duplicates()

    return dealt.repartition("choice", "bits").sortWithinPartitions("choice", "bits").mapInPandas(linked, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, print, component_id) for each row of `documents` (doc_id, text).

    Fingerprints link when they differ in at most `max_distance` bits; the
    component is named by the smallest doc_id that links reach.
    """
    prints = saved(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "simhash")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprints")
    known = nodes.where("node is not null")
    found = connected_components(near_links(known, max_distance))
    named = saved(nodes.join(found, "node", "left")
                  .select("print", F.coalesce("component", "node").alias("component_id")), "components")
    return prints.join(named, "print").select("doc_id", "print", "component_id")
