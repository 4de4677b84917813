"""Toxic passages: maximum-scoring segments over word log-odds.

A word's evidence is its log-odds between toxic and clean documents. Its
Dirichlet prior is what its longest shorter prefix showed, so unseen compounds
inherit from the stems they begin with. Words without evidence cost a little,
and one linear scan finds every maximal segment of a text. Segment scores of
clean documents follow an extreme-value law whose parameters are fitted on a
part of the sample that the words were not learned from; segments beyond it are
the toxic passages. A logistic curve turns their summed excess into a score.

Rules for odd input: a NULL text counts as an empty one and gets the score of a
text without passages; rows are scored one by one, so repeated rows get equal
scores; an empty or one-sided label table gives a model that scores 0 throughout.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
STEMS = (3, 4, 5, 6, 7, 8)
PRIOR_DOCUMENTS = 5.0  # weight of the prefix's evidence in a word's log-odds
GAP_COST = 0.3  # what a word without evidence takes from a segment
ERRORS = 1.5  # standard errors taken off a word's log-odds
LEAST_EVIDENCE = 1.0  # weaker words count as having none
LEAST_DOCUMENTS = 3  # rarer words and stems rely on their prefix
ROWS_AT_ONCE = 10_000
LEAST_EXCESS = 1.0  # about a third of clean texts have such a segment
MAX_WORDS_KEPT = 500_000  # per task; the table of scored words starts anew beyond

RESULT = "score double, passages array<struct<first_word:int,last_word:int,score:double>>"


@dataclass
class ToxicityModel:
    """What scoring needs; its size is bounded by the sample it was learned from."""

    evidence: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0  # lambda of the extreme-value law
    space: float = 1.0  # its K
    slope: float = 0.0
    offset: float = -50.0


def units(word: str) -> list[str]:
    """Stems of a lower-case word from short to long, then the word itself."""
    return [word[:n] for n in STEMS if n < len(word)] + [word + "$"]


class WordScores(dict):
    """Score by whitespace-separated word, worked out once per distinct word."""

    def __init__(self, evidence: dict[str, float]):
        super().__init__()
        self.evidence = evidence

    def __missing__(self, raw: str) -> float:
        best = 0.0
        for word in WORD.findall(raw.lower()):
            for unit in reversed(units(word)):
                if unit in self.evidence:
                    best = max(best, self.evidence[unit])
                    break
        if len(self) >= MAX_WORDS_KEPT:
            self.clear()
        self[raw] = best
        return best


def segments(text: str, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and every maximal scoring segment as (first word, last word, score).

    One pass with a stack of candidate segments (left and right are the running
    totals before and after a segment); only words with evidence are visited.
    Each segment knows the last one before it that began lower, so none is
    looked at again and again, and the time grows in line with the text.
    """
    words = text.split()
    values = np.fromiter(map(scores.__getitem__, words), float, len(words))
    stack: list[tuple[int, int, float, float, int]] = []
    total, last, lowest, seen = 0.0, -1, 0.0, Counter()
    for at in np.flatnonzero(values):
        left = total - GAP_COST * (at - last - 1)
        if left <= lowest:  # no segment reaches over this gap
            lowest = left
            seen.clear()
        seen[words[at]] += 1  # the n-th time a word counts 1/n² within a segment
        total = right = left + values[at] / seen[words[at]] ** 2
        last = first = int(at)
        j = len(stack) - 1
        while j >= 0 and stack[j][2] >= left:
            j = stack[j][4]
        while j >= 0 and stack[j][3] < right:
            first, _, left, _, lower = stack[j]
            del stack[j:]
            j = lower
        stack.append((first, last, left, right, j))
    return len(words), [(a, b, right - left) for a, b, left, right, _ in stack]


def significant(found: list[float], words: float, model: ToxicityModel) -> np.ndarray:
    """How far each segment score lies beyond what a clean text of this length reaches by chance; 0 if hardly."""
    excess = model.scale * np.asarray(found, float) - math.log1p(model.space * words)
    return np.where(excess > LEAST_EXCESS, excess, 0.0)


def document_scores(model: ToxicityModel, words: np.ndarray, found: list[list[float]]) -> np.ndarray:
    """Scores from 0 to 1 of texts with these numbers of words and segment scores."""
    excess = np.array([significant(s, n, model).sum() for n, s in zip(words, found)], float)
    return 1 / (1 + np.exp(-np.clip(model.slope * np.log1p(excess) + model.offset, -500, 500)))


def _unit_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = {u for w in set(WORD.findall(text.lower())) for u in units(w)}
            (toxic if label else clean).update(found)
    names = list(toxic.keys() | clean.keys())
    for at in range(0, len(names), ROWS_AT_ONCE):
        part = names[at:at + ROWS_AT_ONCE]
        yield pd.DataFrame({"unit": part, "toxic": [toxic[u] for u in part], "clean": [clean[u] for u in part]})


def learn_evidence(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log-odds less their standard errors, prefix by prefix; 0 where there is no evidence of toxicity."""
    base = toxic / (toxic + clean)
    means: dict[str, float] = {}
    evidence: dict[str, float] = {}
    order = counts.assign(size=counts["unit"].str.len(), whole=counts["unit"].str.endswith("$"))
    for unit, t, c in order.sort_values(["whole", "size"])[["unit", "toxic", "clean"]].itertuples(index=False):
        stem = unit[:-1] if unit.endswith("$") else unit
        prior = next((means[stem[:n]] for n in reversed(STEMS) if n < len(stem) and stem[:n] in means), base)
        t, c = t + PRIOR_DOCUMENTS * prior, c + PRIOR_DOCUMENTS * (1 - prior)
        means[unit] = t / (t + c)
        t, c = t + 0.5, c + 0.5
        score = math.log(t / c) - math.log(base / (1 - base)) - ERRORS * math.sqrt(1 / t + 1 / c)
        evidence[unit] = score if score > LEAST_EVIDENCE else 0.0
    return evidence


def fit_extremes(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Lambda and K of the best segment score in clean texts, by moments; 0 marks a text without segments."""
    some = best > 0
    if some.sum() < 20 or best[some].std() < 1e-6:
        return 1.0, (some.sum() + 1) / (words.sum() + 1)
    best, words = best[some], words[some]
    scale = math.pi / (math.sqrt(6) * best.std())
    for _ in range(20):  # the mean grows with the logarithm of the length
        rest = best - np.log(np.maximum(words, 1)) / scale
        scale = 0.5 * scale + 0.5 * min(max(math.pi / (math.sqrt(6) * max(rest.std(), 1e-6)), 0.2), 5.0)
    rest = best - np.log(np.maximum(words, 1)) / scale
    return scale, math.exp(scale * rest.mean() - 0.5772)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps with a small ridge."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([1e-3, 1e-3])
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * weights)
        weights += np.clip(step, -2, 2)
    return max(float(weights[0]), 0.0), float(weights[1])


def calibrate(model: ToxicityModel, words: np.ndarray, found: list[list[float]], toxic: np.ndarray) -> None:
    """Set the extreme-value law by the clean ones of these texts, and the curve by all."""
    best = np.array([max(x, default=0.0) for x in found])
    model.scale, model.space = fit_extremes(best[toxic == 0], words[toxic == 0])
    excess = np.array([significant(s, n, model).sum() for n, s in zip(words, found)], float)
    model.slope, model.offset = fit_logistic(np.log1p(excess), toxic)


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 15_000) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0/1) and the texts of `documents` (doc_id, text).

    At most `sample_rows` labelled rows are used, chosen by a hash of their id.
    Two thirds teach the words, the rest the extreme-value law and the curve.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(order, "toxic").limit(sample_rows))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(sample), "doc_id").dropDuplicates(["text"]).withColumn("part", F.pmod(order, F.lit(3))))
    words = rows.where("part > 0").select("text", "toxic")
    sizes = {r["toxic"] != 0: r["count"] for r in sample.where(F.pmod(order, F.lit(3)) > 0).groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    counts = (words.mapInPandas(_unit_counts, "unit string, toxic long, clean long").groupBy("unit")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS).toPandas())
    model = ToxicityModel(learn_evidence(counts, sizes[True], sizes[False]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.evidence)
        for batch in batches:
            found = [segments(t, scores) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [n for n, _ in found],
                                "segments": [[s for _, _, s in x] for _, x in found]})

    held = (rows.where("part = 0").select("text", "toxic")
            .mapInPandas(measure, "toxic int, words long, segments array<double>").toPandas())
    if held["toxic"].nunique() < 2:
        return ToxicityModel()
    calibrate(model, held["words"].to_numpy(float), list(held["segments"]), (held["toxic"] != 0).to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of `score` (0 to 1) and the toxic `passages` of each whole text."""

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.evidence)
        for texts in batches:
            found = [segments(t, scores) for t in texts]
            kept = [[s for s, x in zip(f, significant([s for _, _, s in f], n, model)) if x] for n, f in found]
            yield pd.DataFrame({
                "score": document_scores(model, np.array([n for n, _ in found]), [[s for _, _, s in f] for _, f in found]),
                "passages": [[{"first_word": a, "last_word": b, "score": s} for a, b, s in f] for f in kept]})

    return scored(F.coalesce(text, F.lit("")))
