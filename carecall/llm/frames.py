"""Fill-in-middle training texts, built from texts stored as seekable compressed frames.

`store` cuts a text into units (lines by default) and packs runs of whole units
into independent zstandard frames. Each frame notes how many units and
characters come before it, so a cut after any unit decompresses one frame only.
`fill_in_middle` moves a text's middle part to the end and marks the three
parts. Frames that lie within a part are taken over as they are, and only
those with a cut are packed anew. The result is again a row of frames:
joined, they are one zstandard file of the whole output. `restore` reads such
an output back into the text; digests stream through frames in order, so at
most one frame is decompressed at a time.

Rules for odd input: NULL counts as an empty text, which has no frames and
stays plain, as does a text that holds one of the markers; a unit longer than a
frame gets a frame of its own; each row is worked on alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
FRAME_CHARS = 1 << 16
PACK, UNPACK = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()  # a Python worker runs one task at a time
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FRAMES = "array<struct<first_unit: long, first_char: long, units: long, chars: long, data: binary>>"
OUTPUT = f"form string, units long, prefix_chars long, middle_chars long, frames {FRAMES}, output_sha256 string, restored_sha256 string"
OUTPUT_NAMES = ["form", "units", "prefix_chars", "middle_chars", "frames", "output_sha256", "restored_sha256"]


class Frame(NamedTuple):
    first_unit: int
    first_char: int
    units: int
    chars: int
    data: bytes


class Markers(NamedTuple):
    """What stands before each part. No marker may hold a line break or the beginning of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def packed(parts: Iterable[tuple[str, int]]) -> list[Frame]:
    """One frame for each (text, number of units), numbered from the start."""
    frames, unit, char = [], 0, 0
    for text, units in parts:
        frames.append(Frame(unit, char, units, len(text), PACK.compress(text.encode("utf-8", "surrogatepass"))))
        unit, char = unit + units, char + len(text)
    return frames


def texts(frames: Iterable[Frame]) -> Iterator[str]:
    """The text of one frame after another."""
    return (UNPACK.decompress(f.data).decode("utf-8", "surrogatepass") for f in frames)


def digest(frames: Iterable[Frame]) -> str:
    """SHA-256 of the text that the frames hold in their order, in UTF-8."""
    found = hashlib.sha256()
    for frame in frames:
        found.update(UNPACK.decompress(frame.data))
    return found.hexdigest()


def framed(text: str | None, unit: re.Pattern, frame_chars: int = FRAME_CHARS) -> list[Frame]:
    """A text as frames of whole units, each closed once it has `frame_chars` characters."""

    def runs() -> Iterator[tuple[str, int]]:
        start = end = units = 0
        for match in unit.finditer(text or ""):
            end, units = match.end(), units + 1
            if end - start >= frame_chars:
                yield text[start:end], units
                start, units = end, 0
        if units:
            yield text[start:end], units

    return packed(runs())


def split(frames: list[Frame], cut: int, unit: re.Pattern) -> tuple[list[Frame], list[Frame]]:
    """The frames before and after the first `cut` units; a frame with the cut inside is decompressed and parted."""
    before = [f for f in frames if f.first_unit + f.units <= cut]
    rest = frames[len(before):]
    if not rest or rest[0].first_unit >= cut:
        return before, rest
    hit = rest[0]
    text, inside = next(texts([hit])), cut - hit.first_unit
    at = next(islice(unit.finditer(text), inside - 1, None)).end()
    left, right = packed([(text[:at], inside), (text[at:], hit.units - inside)])
    return ([*before, left._replace(first_unit=hit.first_unit, first_char=hit.first_char)],
            [right._replace(first_unit=cut, first_char=hit.first_char + at), *rest[1:]])


def joined(*parts: list[Frame]) -> list[Frame]:
    """Frames in a new order, numbered anew; their data stays as it is."""
    found, unit, char = [], 0, 0
    for frame in (f for part in parts for f in part):
        found.append(frame._replace(first_unit=unit, first_char=char))
        unit, char = unit + frame.units, char + frame.chars
    return found


def chars(frames: list[Frame]) -> int:
    return sum(f.chars for f in frames)


def rearranged(frames: list[Frame], cuts: tuple[int, int], form: str, markers: Markers, unit: re.Pattern) -> tuple:
    """(form, units, prefix_chars, middle_chars, output frames) of one stored text."""
    units = sum(f.units for f in frames)
    if form == PLAIN or not frames or any(m in text for text in texts(frames) for m in markers):
        return PLAIN, units, None, None, frames
    prefix, rest = split(frames, min(cuts), unit)
    middle, suffix = split(rest, max(cuts), unit)
    p, s, m = (packed([(marker, 0)]) for marker in markers)
    order = [p, prefix, s, suffix] if form == PREFIX_FIRST else [s, suffix, p, prefix]
    return form, units, chars(prefix), chars(middle), joined(*order, m, middle)


def restored(frames: list[Frame], form: str, markers: Markers = Markers()) -> list[Frame]:
    """The frames of the text that an output was made from, told by its markers alone."""
    if form == PLAIN:
        return frames
    parts: dict[str, list[Frame]] = {m: [] for m in markers}
    part = None
    for frame, text in zip(frames, texts(frames)):
        if text in parts:
            part = text
        else:
            parts[part].append(frame)
    return joined(parts[markers.prefix], parts[markers.middle], parts[markers.suffix])


def as_frames(rows: Iterable) -> list[Frame]:
    return [Frame(*(row[name] for name in Frame._fields)) for row in rows]


def as_rows(frames: list[Frame]) -> list[dict]:
    return [f._asdict() for f in frames]


def store(text: Column, unit: str = LINE, frame_chars: int = FRAME_CHARS) -> Column:
    """Each whole text as frames; `unit` is a pattern whose matches make up a text without gaps."""
    pattern = re.compile(unit)

    @F.pandas_udf(FRAMES)
    def stored(values: pd.Series) -> pd.Series:
        return pd.Series([as_rows(framed(t, pattern, frame_chars)) for t in values], dtype=object)

    return stored(text)


def unit_count(frames: Column) -> Column:
    """The number of units of a stored text."""
    last = F.try_element_at(frames, F.lit(-1))
    return F.coalesce(last["first_unit"] + last["units"], F.lit(0).cast("long"))


def fill_in_middle(frames: Column, first_cut: Column, second_cut: Column, form: Column, markers: Markers = Markers(),
                   unit: str = LINE) -> Column:
    """Stored texts with the middle part last, as OUTPUT; the cuts are numbers of units, in any order.

    `form` asks for PREFIX_FIRST, SUFFIX_FIRST or PLAIN; the returned one is what the text allowed.
    `output_sha256` is the digest of the output, `restored_sha256` that of the text read back from it.
    """
    pattern = re.compile(unit)

    def output(rows: Iterable, a: int, b: int, wanted: str) -> tuple:
        used, units, prefix, middle, out = rearranged(as_frames(rows), (a, b), wanted, markers, pattern)
        return used, units, prefix, middle, as_rows(out), digest(out), digest(restored(out, used, markers))

    @F.pandas_udf(OUTPUT)
    def transformed(stored: pd.Series, a: pd.Series, b: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(list(map(output, stored, a, b, wanted)), columns=OUTPUT_NAMES)
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return transformed(frames, first_cut, second_cut, form)
