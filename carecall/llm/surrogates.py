"""Replace personal data by keyed surrogates of the same type and format.

Finds e-mail addresses, phone, card, bank-account and social-security numbers,
IPv4 addresses, and names after a form of address or with a known given name.
Every other mention of a name found in a text is replaced too. Each type has one keyed
permutation per format: characters keep their class (digit, upper or lower case,
vowel or consonant, script), everything else stays in place. As a permutation
maps different originals of one format to different surrogates, people stay
distinct, and the same person gets the same surrogate in every document, with
no table of names to share. Known given names turn into given names of the same
gender and script. A surrogate that breaks a check its original passes (the last
digit of a card number) is permuted again.

Rules for odd input: NULL stays NULL and an empty text stays empty; texts
without personal data are returned unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "text string, entities map<string,int>"

# Characters that may stand for each other: same script, case and sound.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áàâäãéèêëíìîïóòôöõúùûü",
             "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
             "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "".join(map(chr, range(0x4E00, 0x9FA6))), "".join(map(chr, range(0xAC00, 0xD7A4))),
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
CLASS_OF = {c: a for a in ALPHABETS for c in a}

# Given names by gender and script; a name is exchanged within its list.
GIVEN_NAMES = [
    ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Marie", "Sarah", "Sophie"],
    ["Daniel", "David", "Jean", "John", "Jose", "Lukas", "Michael", "Paul", "Peter", "Thomas"],
    ["Анна", "Елена", "Мария", "Ольга"],
    ["Андрей", "Иван", "Павел", "Сергей"],
]
NAME_LIST = {name: names for names in GIVEN_NAMES for name in names}
TITLES = r"Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sra?|Señora?|Г-н|Г-жа"


def _number(key: bytes, *parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\x1f".join(parts).encode(), key=key, digest_size=32).digest(), "big")


def permuted(key: bytes, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
    """A keyed permutation of mixed-radix numbers: two halves take turns shifting each other."""
    half = len(digits) // 2 or 1
    values, limits = [], []
    for part in (slice(0, half), slice(half, None)):
        value, limit = 0, 1
        for d, size in zip(digits[part], sizes[part]):
            value, limit = value * size + d, limit * size
        values.append(value)
        limits.append(limit)
    form = f"{kind}:{sizes}"
    for turn in range(8):
        side = turn % 2
        values[side] = (values[side] + _number(key, form, str(turn), str(values[1 - side]))) % limits[side]
    found = []
    for part, value in zip((slice(0, half), slice(half, None)), values):
        out = []
        for size in reversed(sizes[part]):
            value, d = divmod(value, size)
            out.append(d)
        found += reversed(out)
    return found


def same_format(key: bytes, kind: str, text: str) -> str:
    """Permute the letters and digits of `text` within their classes."""
    places = [i for i, c in enumerate(text) if c in CLASS_OF]
    if not places:
        return text
    form = kind + ":" + "".join("\0" if c in CLASS_OF else c for c in text)
    classes = [CLASS_OF[text[i]] for i in places]
    out = list(text)
    for i, alphabet, d in zip(places, classes, permuted(key, form, [a.index(text[i]) for i, a in zip(places, classes)],
                                                        [len(a) for a in classes])):
        out[i] = alphabet[d]
    return "".join(out)


def luhn_valid(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _email(key: bytes, text: str) -> str:
    name, _, host = text.rpartition("@")
    labels, _, top = host.rpartition(".")
    return f"{same_format(key, 'mailbox', name)}@{same_format(key, 'host', labels)}.{top}"


def _phone(key: bytes, text: str) -> str:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
    return code + same_format(key, "phone" + code, text[len(code):])


def _address(key: bytes, text: str) -> str:
    return ".".join(map(str, permuted(key, "ip", [int(x) for x in text.split(".")], [256] * 4)))


def _name_word(key: bytes, word: str) -> str:
    """Given names change within their list, others by their letters."""
    if known := NAME_LIST.get(word):
        turn = 1 + _number(key, "given", known[0]) % (len(known) - 1)
        return known[(known.index(word) + turn) % len(known)]
    return same_format(key, "surname", word)


def _name(key: bytes, text: str) -> str:
    """A title shows the gender and stays."""
    return "".join(w if not w.strip() or TITLE.fullmatch(w.rstrip(".")) else _name_word(key, w) for w in re.split(r"(\s+)", text))


def _kind(name: str) -> Callable[[bytes, str], str]:
    return lambda key, text: same_format(key, name, text)


# Type, what a text must contain to be searched, pattern, surrogate, check that original and surrogate share.
TYPES: list[tuple[str, str, re.Pattern, Callable[[bytes, str], str], Callable[[str], object]]] = [
    ("email", "@", re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}"), _email, bool),
    ("iban", "", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
     lambda key, text: text[:2] + same_format(key, "iban" + text[:2], text[2:]), bool),
    ("ip", ".", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
     _address, bool),
    ("card", "", re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"), _kind("card"), luhn_valid),
    ("ssn", "-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), _kind("ssn"), bool),
    ("phone", "", re.compile(r"(?<![\w.])(?!\d{4}-\d\d-\d\d\b)(?=(?:\D{0,2}\d){9})(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{2,4}|\d{2,4}[ .-]\d{2,4})(?:[ .-]?\d{2,4}){1,3}(?![\w])"
                         r"|(?<![\w.])\+\d{8,15}(?!\w)"), _phone, bool),
]
_CAPITALISED = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+"
NAMES = re.compile(rf"\b(?:{TITLES})\.?(?:\s{_CAPITALISED}){{1,3}}|\b(?:{'|'.join(NAME_LIST)})\s{_CAPITALISED}")
DIGIT_RUN = re.compile(r"\d\D{0,3}\d\D{0,3}\d")
TITLE = re.compile(rf"\b(?:{TITLES})\b")
NAMED = re.compile(rf"\b(?:{TITLES}|{'|'.join(NAME_LIST)})\b")  # a text with a name has one of these


def surrogate(key: bytes, make: Callable[[bytes, str], str], check: Callable[[str], object], text: str) -> str:
    """Walk the permutation on until the surrogate passes the same check as the original."""
    found = make(key, text)
    while found != text and check(found) != check(text):
        found = make(key, found)
    return found


def replace_entities(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many entities of each type it held."""
    counts: dict[str, int] = {}
    spans: list[tuple[int, int, str]] = []
    taken = bytearray(len(text)) if "@" in text or DIGIT_RUN.search(text) or NAMED.search(text) else None
    if taken is None:
        return text, counts
    for kind, needs, pattern, make, check in [*TYPES, ("name", "", NAMES, _name, bool)]:
        if needs not in text:
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if any(taken[a:b]):
                continue
            taken[a:b] = b"\1" * (b - a)
            counts[kind] = counts.get(kind, 0) + 1
            spans.append((a, b, surrogate(key, make, check, m[0])))
    people = {w for a, b, _ in spans if (m := NAMES.fullmatch(text, a, b)) for w in m[0].split() if not TITLE.fullmatch(w.rstrip("."))}
    if people:
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(people)))})\b", text):
            if not any(taken[m.start():m.end()]):
                counts["name"] += 1
                spans.append((*m.span(), _name_word(key, m[0])))
    out, last = [], 0
    for a, b, new in sorted(spans):
        out += [text[last:a], new]
        last = b
    return "".join([*out, text[last:]]), counts


def pseudonymized(text: Column, key: str) -> Column:
    """A struct of the whole `text` with surrogates and the number of `entities` by type."""
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf(RESULT)
    def replaced(texts: pd.Series) -> pd.DataFrame:
        found = [(None, {}) if t is None else replace_entities(t, secret) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in found], "entities": [c for _, c in found]})

    return replaced(text)
