"""Short license notices in texts, also with misspelled, missing or added words.

A notice with k allowed edits is split into k + 1 pieces. However the edits
fall, they leave one piece as it is, so an automaton that looks for all pieces
at once finds every place where a notice may stand. The bounded-error matching
of the `regex` library then verifies each place and reports the span and its
edits. Words that tell one license from another allow no edits.

Texts are compared as words in lower case (A to Z only) with one space between
them, so line breaks and punctuation don't matter.

Rules for odd input: NULL counts as an empty text, which has no words and no
notices; each row is judged alone, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from carecall.llm.words import plain_words

FOUND = "words long, notices array<struct<label: string, wording: string, first_word: long, last_word: long, edits: int>>"


class Notice(NamedTuple):
    """What a notice says, in lower-case words with single spaces, and how far a text may depart from it."""

    label: str
    wording: str
    edits: int = 0  # characters added, missing or changed
    exact: str = ""  # the part of the wording that allows no edits


NOTICES = (
    Notice("mit", "under the mit license", 2, " mit "),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache-2", "apache license version 2", 2, " 2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3, " non"),
    Notice("gpl", "gnu general public license", 3, "gnu "),
    Notice("bsd", "under the bsd license", 2, " bsd "),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl-2", "mozilla public license version 2", 3, " 2"),
    Notice("all-rights-reserved", "all rights reserved", 1),
)


class NoticeFinder:
    """Finds the given notices in one text after another."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices, self.patterns = notices, [self._pattern(n) for n in notices]
        self.pieces = ahocorasick.Automaton()
        for i, notice in enumerate(notices):
            size = len(notice.wording)
            self._add(f" {notice.wording} ", i, -1)
            cuts = [size * j // (notice.edits + 1) for j in range(notice.edits + 2)] if notice.edits else []
            for a, b in zip(cuts, cuts[1:]):
                self._add(notice.wording[a:b], i, a)
        self.pieces.make_automaton()

    def _add(self, piece: str, notice: int, offset: int) -> None:
        """`offset` is where the piece stands in the wording; -1 marks a whole notice between spaces."""
        uses = self.pieces.get(piece, None) or (len(piece), [])
        uses[1].append((notice, offset))
        self.pieces.add_word(piece, uses)

    @staticmethod
    def _pattern(notice: Notice) -> regex.Pattern:
        before, exact, after = notice.wording.partition(notice.exact) if notice.exact else (notice.wording, "", "")
        parts = [f"(?:{regex.escape(p)}){{e<={notice.edits}}}" if p else "" for p in (before, after)]
        return regex.compile(f"(?b)(?<= ){parts[0]}{regex.escape(exact)}{parts[1]}(?= )")

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and every place of a notice by first word.

        Exact places are all reported, also where they overlap. A place with edits
        overlaps no other place of the same notice.
        """
        words = plain_words(text)
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        exact: dict[int, list[int]] = {}
        maybe: dict[int, dict[int, None]] = {}
        for last, (size, uses) in self.pieces.iter(line):
            for i, offset in uses:
                if offset < 0:
                    exact.setdefault(i, []).append(last + 2 - size)
                else:
                    maybe.setdefault(i, {})[last + 1 - size - offset] = None
        places = [(at, at + len(self.notices[i].wording), 0, i) for i, found in exact.items() for at in found]
        for i, starts in maybe.items():
            places += self._with_edits(line, i, sorted(starts), exact.get(i, []))
        found, seen, word = [], 0, -1
        for start, end, edits, i in sorted(places):
            word += line.count(" ", seen, start)
            seen = start
            found.append({"label": self.notices[i].label, "wording": self.notices[i].wording, "first_word": word,
                          "last_word": word + line.count(" ", start, end), "edits": edits})
        return len(words), found

    def _with_edits(self, line: str, i: int, starts: list[int], exact: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Verified places (start, end, edits, notice) near `starts`, apart from the exact ones."""
        notice, size, free, nth = self.notices[i], len(self.notices[i].wording), 0, 0
        for start in starts:
            while nth < len(exact) and exact[nth] + size < start:
                nth += 1
            if start < free or nth < len(exact) and exact[nth] < start + size:
                continue
            a, b = max(free - 1, start - notice.edits - 1, 0), start + size + 2 * notice.edits + 1
            if notice.exact and line.find(notice.exact, a, b) < 0:
                continue
            match = self.patterns[i].search(line, a, b)
            if match and 0 < sum(match.fuzzy_counts) <= notice.edits:
                free = match.end()
                yield match.start(), match.end(), sum(match.fuzzy_counts), i


def notices(text: Column, wanted: tuple[Notice, ...] = NOTICES) -> Column:
    """A struct of the number of `words` in each whole text and the `notices` found there."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(wanted)
        for texts in batches:
            yield pd.DataFrame([finder.find(t) for t in texts], columns=["words", "notices"])

    return found(text)
