"""Secrets in texts, in DataFrame operations only.

Three patterns find credentials by their form. A battery of randomness tests
adds strings that no pattern names: each long run of key characters gets the
alphabet of its apparent encoding, and three tests of its symbols.

* Chi-squared: how uniformly the alphabet is used. Ordinary words use it by the
  frequencies of letters, which gives the statistic a known mean and spread for
  each length, and so a p-value for "this is ordinary text".
* Runs above and below the middle of the alphabet, and serial correlation:
  counters, ladders and repeated words use symbols evenly, but in an order that
  no random key has.

The p-values of one text are tested together, weighted by length, so that the
share of false finds stays limited however many strings a text holds, and short
strings need stronger evidence.

Rules for odd input: a NULL text counts as an empty one, with no spans; rows are
scanned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, group whose length counts, least length. Runs of a class have one longest match, so these can ask for it.
KINDS = [("assign", ASSIGNED, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32)]
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Encodings from narrow to wide, each with its alphabet in order.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = [("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+=*$", UPPER + "234567"),
             ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Z]+$", DIGITS + UPPER), ("", UPPER + LOWER + DIGITS + "+/-_")]
# Relative frequency of letters in English text, in per cent, from a to z.
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0,
           2.4, 0.2, 2.0, 0.1]
FALSE_FINDS = 0.01
ORDER_LIMIT = 3.3  # standard deviations


def spans_of(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, end, kind) of the pattern's matches, in code points, whose group is long enough."""
    regex = F.lit(pattern)
    whole, part = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.arrays_zip(between.alias("before"), F.transform(whole, F.length).alias("long"),
                        F.transform(part, F.length).alias("counted"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = F.aggregate(
        F.slice(rows, F.lit(1), F.size(whole)), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["before"] + m["long"]).alias("at"),
            F.when(m["counted"] >= least, F.array_append(a["spans"], F.struct(
                (a["at"] + m["before"]).alias("start"), (a["at"] + m["before"] + m["long"]).alias("end"), F.lit(kind).alias("kind"))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def ordinary_moments(alphabet: str) -> tuple[float, float]:
    """Sums of squared and cubed frequencies of letters written in this alphabet."""
    shares = [f for c, f in zip(LOWER, LETTERS) if c in alphabet.lower()]
    return tuple(sum((f / sum(shares)) ** k for f in shares) for k in (2, 3))


def normal_tail(z: Column) -> Column:
    """Probability below z, within about a per cent."""
    return 1 / (1 + F.exp(F.least(-1.5976 * z - 0.07056 * z * z * z, F.lit(500.0))))


def ordinary_chance(token: Column) -> Column:
    """P-value of a string under "ordinary text"; 1 if its symbols stand in an order that keys do not have."""

    def tested(alphabet: str) -> Column:
        k, (squares, cubes) = len(alphabet), ordinary_moments(alphabet)
        symbols = F.transform(F.regexp_extract_all(F.rtrim(token, F.lit("=")), F.lit("."), F.lit(0)),
                              lambda c: F.instr(F.lit(alphabet), c) - F.lit(1.0))

        def judged(u: Column) -> Column:
            n = F.size(u).cast("double")
            counts = F.transform(F.array(*[F.lit(float(i)) for i in range(k)]), lambda s: F.size(F.filter(u, lambda x: x == s)))
            chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * k / n - n
            spread = F.sqrt(4 * n * k * k * (cubes - squares * squares) + 2 * (k - 1))
            p = normal_tail((chi - (k - 1) - n * (k * squares - 1)) / spread)
            mean = F.aggregate(u, F.lit(0.0), lambda a, x: a + x) / n
            pairs = F.arrays_zip(F.slice(u, 1, F.size(u) - 1).alias("a"), F.slice(u, 2, F.size(u)).alias("b"))
            power = F.aggregate(u, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
            serial = F.aggregate(pairs, F.lit(0.0), lambda a, x: a + (x["a"] - mean) * (x["b"] - mean)) / F.greatest(power, F.lit(1e-9))
            middle = (k - 1) / 2
            high = F.size(F.filter(u, lambda x: x > middle)).cast("double")
            runs = 1 + F.size(F.filter(pairs, lambda x: (x["a"] > middle) != (x["b"] > middle)))
            expected = 2 * high * (n - high) / n
            uneven = F.abs(runs - 1 - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
            random_order = (uneven < ORDER_LIMIT) & (F.abs(serial) * F.sqrt(n) < ORDER_LIMIT) & (n >= 16)
            return F.when(random_order, p).otherwise(1.0)

        return F.element_at(F.transform(F.array(symbols), judged), 1)

    chosen = F.when(token.rlike(ENCODINGS[0][0]), tested(ENCODINGS[0][1]))
    for pattern, alphabet in ENCODINGS[1:-1]:
        chosen = chosen.when(token.rlike(pattern), tested(alphabet))
    return chosen.otherwise(tested(ENCODINGS[-1][1]))


def random_strings(text: Column, known: Column) -> Column:
    """Spans of kind `random` that pass the battery and touch no `known` span."""
    spans = spans_of(text, "random", CANDIDATE, 0, 20)
    apart = F.filter(spans, lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    tested = F.transform(apart, lambda s: F.struct(
        ordinary_chance(F.substring(text, s["start"] + 1, s["end"] - s["start"])).alias("p"), s.alias("span")))

    def discovered(rows: Column) -> Column:
        total = F.aggregate(rows, F.lit(0.0), lambda a, r: a + r["span"]["end"] - r["span"]["start"])
        weighted = F.array_sort(F.transform(rows, lambda r: F.struct(
            (r["p"] * total / (F.size(rows) * (r["span"]["end"] - r["span"]["start"]))).alias("p"), r["span"].alias("span"))))
        # The last rank whose p-value lies below its share of the allowed false finds admits all before it.
        ranks = F.transform(weighted, lambda r, i: F.when(r["p"] <= (i + 1) * FALSE_FINDS / F.size(rows), i + 1).otherwise(0))
        return F.transform(F.slice(weighted, F.lit(1), F.coalesce(F.array_max(ranks), F.lit(0))), lambda r: r["span"])

    found = F.element_at(F.transform(F.array(tested), discovered), 1)
    return F.when(text.rlike(CANDIDATE), found).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string>>"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of `documents` (doc_id, text).

    Both are arrays of (start, end, kind) in code points, end exclusive, by
    start and then in the order of KINDS: `base` what the patterns find, `spans`
    that and the random strings.
    """
    order = {kind: i for i, (kind, *_) in enumerate(KINDS)}

    def sort(spans: Column) -> Column:
        place = lambda s: F.when(s["kind"] == "assign", order["assign"]).when(s["kind"] == "access", order["access"]).when(
            s["kind"] == "hex", order["hex"]).otherwise(len(order))
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda s: s["span"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    based = texts.withColumn("base", sort(F.concat(*[spans_of(F.col("text"), *kind) for kind in KINDS])))
    return based.select("doc_id", "base", sort(F.concat("base", random_strings(F.col("text"), F.col("base")))).alias("spans"))
