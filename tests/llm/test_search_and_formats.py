"""License notices, ranked search and fill-in-middle texts against plain versions on small made-up tables."""

import io
import math
import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from carecall.llm import frames, notices, ranked_search

WORDS = "alder birch cedar dune ember fjord grove heath inlet juniper the of and".split()
ODD = [(1, None), (2, ""), (None, "no id here"), (3, "alder birch"), (3, "alder birch"), (4, "cedar " * 30_000), (5, " \n\t "),
       (6, "ends 𝒳 é퟿ 😀\n")]


def docs(spark, rows):
    """Rows with extra columns that operators might use for themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' score", "1L words", "2 rank", "'y' frames", "3L m", "'z' notices")


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_every_misspelled_notice_is_found():
    notice = notices.Notice("mit", "under the mit license", 2)
    finder, r = notices.NoticeFinder((notice,)), random.Random(3)
    for _ in range(400):
        wording = list(notice.wording)
        for _ in range(r.randrange(5)):
            at = r.randrange(1, len(wording) - 1)
            wording[at:at + r.randrange(2)] = r.choice(["", "x", "q"])
        text = f"alder {''.join(wording)} birch"
        distance = min(edits(" ".join(text.split()[a:b]), notice.wording) for a in range(8) for b in range(a + 1, 9))
        found = finder.find(text)[1]
        assert [f["edits"] for f in found] == ([distance] if distance <= 2 else []), text


def test_notice_places():
    finder = notices.NoticeFinder(notices.NOTICES)
    words, found = finder.find("CC-BY nc; cc by NC. Released under the MIT\nLicense, not undr the MIT licence")
    assert words == 16
    assert [(f["label"], f["first_word"], f["last_word"], f["edits"]) for f in found] == [
        ("cc-by-nc", 0, 2, 0), ("cc-by-nc", 3, 5, 0), ("mit", 7, 10, 0), ("mit", 12, 15, 2)]
    assert not finder.find("apache license version 1, cc by nd, permit under themit licenses")[1]


def test_notices_of_odd_rows(spark):
    for rows in ([], ODD):
        found = docs(spark, rows).select(notices.notices(F.col("text")).alias("n")).select("n.*").collect()
        assert sorted(r.words for r in found) == ([0, 0, 0, 2, 2, 3, 4, 30_000] if rows else [])
        assert all(r.notices == [] for r in found)


def plain_search(rows, queries, top):
    held = [(d, Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower()))) for d, t in rows]
    size, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update((text or "").split())
    for item, words in asked.items():
        scored = []
        for doc, c in held:
            m = 50 + 50 * c.total() * size // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        yield from ((item, nth, doc, -score) for nth, (score, doc) in enumerate(sorted(scored)[:top], 1))


@pytest.mark.parametrize("query_words", [200_000, 10])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_words):
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", query_words)
    monkeypatch.setattr(ranked_search, "STRATUM_DOCUMENTS", 7)
    r = random.Random(5)
    rows = ODD + [(i, " ".join(r.choices(WORDS, range(1, 14), k=r.choice([1, 3, 20, r.randrange(60)])))) for i in range(10, 400)]
    queries = [(i, " ".join(r.sample(WORDS, 4))) for i in range(12)] + [(3, "fjord unheard"), (None, "alder"), (20, None), (21, "")]
    found = ranked_search.search(docs(spark, rows), spark.createDataFrame(queries, "item_id long, text string"), 9)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, queries, 9))


@pytest.mark.parametrize("rows, queries", [([], []), ([], [(1, "alder")]), (ODD, []), ([(1, None)], [(1, "alder")])])
def test_search_in_or_for_nothing(spark, rows, queries):
    assert ranked_search.search(docs(spark, rows), spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_outputs_read_back_for_every_cut():
    unit, text = re.compile(frames.LINE), "one\n\ntwo 😀\nthree is longer than a frame\nlast"
    lines = unit.findall(text)
    stored = frames.framed(text, unit, frame_chars=8)
    assert len(stored) == 3 and "".join(frames.texts(stored)) == text
    for a in range(len(lines) + 1):
        for b in range(len(lines) + 1):
            prefix, middle, suffix = ("".join(lines[x:y]) for x, y in ((0, min(a, b)), (min(a, b), max(a, b)), (max(a, b), None)))
            for form, output in ((frames.PREFIX_FIRST, f"<P>{prefix}<S>{suffix}<M>{middle}"),
                                 (frames.SUFFIX_FIRST, f"<S>{suffix}<P>{prefix}<M>{middle}")):
                used, units, before, inside, out = frames.rearranged(stored, (a, b), form, frames.Markers(), unit)
                assert (used, units, before, inside) == (form, 5, len(prefix), len(middle))
                file = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(b"".join(f.data for f in out)), read_across_frames=True)
                assert file.read().decode() == output
                assert "".join(frames.texts(frames.restored(out, used))) == text
                assert [f.first_char for f in out] == [sum(g.chars for g in out[:i]) for i in range(len(out))]


def test_fill_in_middle_of_odd_rows(spark):
    for rows in ([], [*ODD, (7, "holds <S> itself\n"), (8, "a\nb\nc")]):
        stored = docs(spark, rows).select("doc_id", frames.store(F.col("text")).alias("kept"))
        made = stored.select("doc_id", frames.unit_count(F.col("kept")).alias("n"), frames.fill_in_middle(
            F.col("kept"), F.lit(2), F.lit(1), F.lit(frames.SUFFIX_FIRST)).alias("f"))
        found = {r.doc_id: (r.n, r.f.form, r.f.prefix_chars, r.f.middle_chars) for r in made.collect()}
        assert not rows or (found[1], found[2], found[7], found[8]) == (
            (0, "plain", None, None), (0, "plain", None, None), (1, "plain", None, None), (3, "spm", 2, 2))
