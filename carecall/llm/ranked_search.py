"""The best documents for each of many queries by their words, from an index stratified by length.

A word that occurs tf times in a document scores `weight * (10^9 tf div (1000 tf
+ 20 m))`: the weight falls with the number of documents that hold the word, and
the normaliser m grows with the document's length. Documents with the same m
form a stratum, where a word's impact depends on tf alone. So the index keeps
each stratum's postings by word and tf, and computes an impact once per tf. The
largest tf of each query word bounds what a stratum can give. Strata are
visited from the highest bound down, until the bound falls below the worst of
the best documents so far; no other document can be among them.

Tasks search their own strata. What meets in the end is one short list per task
and query. Queries are worked on in groups with a limited number of words, so
what every task holds of them has a fixed size.

Rules for odd input: NULL and empty texts have no words and are never found;
documents without an id count in the statistics but are not returned; rows
that share a doc_id are separate documents; query rows that share an item_id are
one query, and those without one are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.llm.tables import saved
from carecall.llm.words import plain_words

QUERY_WORDS = 200_000  # (query, word) pairs that are searched for at once
STRATUM_DOCUMENTS = 4096  # larger strata are cut into several
TASKS_MERGED = 256
COUNTS = "doc_id long, words long, terms array<int>, times array<int>"
STRATA = "m long, documents array<long>, terms array<int>, times array<int>, members array<int>"
HITS = "item_id long, doc_id long, score long"


def query_words(queries: DataFrame) -> DataFrame:
    """The distinct (item_id, word) of `queries` (item_id, text)."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(i, w) for i, t in zip(batch["item_id"], batch["text"]) for w in set(plain_words(t))],
                               columns=["item_id", "word"])

    return (queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
            .mapInPandas(listed, "item_id long, word binary").distinct())


def count_words(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Length of each whole text of `documents` (doc_id, text), and how often it holds each of `terms`."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = plain_words(text)
                times = Counter(map(terms.get, words))
                times.pop(None, None)
                sizes.append(len(words))
                found.append(times)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "words": sizes, "terms": [list(t) for t in found],
                                "times": [list(t.values()) for t in found]})

    return documents.select("doc_id", "text").mapInPandas(counted, COUNTS)


def stratified(counts: DataFrame, documents: int, words: int) -> DataFrame:
    """The index, as STRATA: postings in order of term and tf, with places in the stratum's `documents`."""

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for m, same in batch.groupby("m", sort=False):
                for first in range(0, len(same), STRATUM_DOCUMENTS):
                    part = same.iloc[first:first + STRATUM_DOCUMENTS]
                    terms, times = np.concatenate(part["terms"].to_list()), np.concatenate(part["times"].to_list())
                    members = np.repeat(np.arange(len(part)), part["terms"].map(len))
                    order = np.lexsort((members, times, terms))
                    rows.append((m, part["doc_id"].to_numpy(), terms[order], times[order], members[order]))
            yield pd.DataFrame(rows, columns=["m", "documents", "terms", "times", "members"])

    normaliser = F.expr(f"100 - 50 + (50 * words * {documents}L) div {words}L")
    return (counts.where("doc_id is not null and size(terms) > 0").select(normaliser.alias("m"), "doc_id", "terms", "times")
            .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id").mapInPandas(gathered, STRATA))


class Stratum:
    """One stratum of the index, with the impact of each posting."""

    def __init__(self, m: int, documents: np.ndarray, terms: np.ndarray, times: np.ndarray, members: np.ndarray):
        self.documents, self.terms, self.members = documents, terms, members
        distinct, place = np.unique(times.astype(np.int64), return_inverse=True)
        self.impacts = (1_000_000_000 * distinct // (1000 * distinct + 20 * m))[place]

    def bounds(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most that a document here can score in each query, given all queries' terms one after another."""
        last = np.searchsorted(self.terms, terms, "right") - 1
        held = (last >= 0) & (self.terms[last] == terms)
        return np.add.reduceat(np.where(held, self.impacts[last] * weights, 0), starts)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each document for one query."""
        total = np.zeros(len(self.documents), np.int64)
        for a, b, weight in zip(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right"), weights):
            total[self.members[a:b]] += weight * self.impacts[a:b]
        return total


class Best:
    """The `top` highest-scoring documents so far; equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.scores, self.documents = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score has no place any more."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        kept = scores >= self.least
        if kept.any():
            scores, documents = np.r_[self.scores, scores[kept]], np.r_[self.documents, documents[kept]]
            order = np.lexsort((documents, -scores))[:self.top]
            self.scores, self.documents = scores[order], documents[order]


def visited(index: DataFrame, queries: pd.DataFrame, top: int) -> DataFrame:
    """Each task's best documents for each query; `queries` has item_id, term and weight."""
    queries = queries.sort_values(["item_id", "term"])
    items, starts = np.unique(queries["item_id"].to_numpy(np.int64), return_index=True)
    terms, weights = queries["term"].to_numpy(np.int32), queries["weight"].to_numpy(np.int64)
    ranges = list(zip(starts, [*starts[1:], len(terms)]))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(top) for _ in items]
        for batch in batches:
            strata = [Stratum(*row) for row in batch.itertuples(index=False)]
            bounds = np.array([s.bounds(terms, weights, starts) for s in strata])
            for i, (found, (a, b)) in enumerate(zip(best, ranges)):
                for nth in np.argsort(-bounds[:, i], kind="stable"):
                    if bounds[nth, i] < found.least:
                        break
                    found.add(strata[nth].scores(terms[a:b], weights[a:b]), strata[nth].documents)
        for item, found in zip(items, best):
            yield pd.DataFrame({"item_id": item, "doc_id": found.documents, "score": found.scores})

    return index.mapInPandas(searched, HITS)


def ranked(hits: DataFrame, top: int, *within: str) -> DataFrame:
    """The `top` highest-scoring hits of each query, numbered from 1."""
    order = Window.partitionBy("item_id", *within).orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `top` documents (doc_id, text) for each query (item_id, text)."""
    wanted = saved(query_words(queries), "query-words")
    groups = wanted.count() // QUERY_WORDS + 1
    return reduce(DataFrame.unionByName, [
        _search(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g).toPandas(), top) for g in range(groups)])


def _search(documents: DataFrame, queries: pd.DataFrame, top: int) -> DataFrame:
    queries["term"], words = pd.factorize(queries["word"].map(bytes))
    counts = saved(count_words(documents, {w: i for i, w in enumerate(words)}), "word-counts")
    size, total = counts.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
    queries["weight"] = [math.floor(1000 * math.log((2 * size + 2) / (2 * holding.get(t, 0) + 1))) for t in queries["term"]]
    useful = queries[(queries["weight"] > 0) & queries["term"].isin(list(holding))]
    hits = visited(stratified(counts, size, max(total, 1)), useful, top)
    merged = ranked(hits.withColumn("part", F.spark_partition_id() % TASKS_MERGED), top, "part")
    return ranked(merged.drop("rank", "part"), top).select("item_id", "rank", "doc_id", "score")
