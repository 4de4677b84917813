"""The event payload: JSON text typed as a map from data-element uid to its entry.

A payload is a JSON object such as
``{"Sy2bNk5WqPe": {"value": "143", "created": "...", "lastUpdated": "...",
"providedElsewhere": false}}``. It is parsed once, JVM-side, into
``map<string, struct<value, created, lastUpdated, providedElsewhere>>``:

* a value that is a JSON number or other non-string token keeps its JSON text,
  digit by digit; JSON ``null`` becomes NULL;
* when a key is repeated inside one object, the last copy counts;
* NULL text, anything that is not strict JSON (truncated, single-quoted, with
  text behind it) and JSON that is not an object give a NULL map, while ``{}``
  gives an empty map.

Payloads are changed as text (`merged_text`), because the typed map has neither
the members it does not know nor the difference between 143 and "143".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("lastUpdated", T.StringType()),
        T.StructField("providedElsewhere", T.BooleanType()),
    ]
)
PAYLOAD_TYPE = T.MapType(T.StringType(), ELEMENT_TYPE)
_LOOSE_TYPE = T.MapType(T.StringType(), T.StringType())


# A bare number, after everything since the last one that is not part of a number: complete strings and other characters.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = "\ue0f1"  # a private-use character that tells numbers quoted here from strings


def bind_once(value: Column, body) -> Column:
    """`body(value)` with `value` computed once.

    Binding an intermediate to a lambda variable keeps it a single node in the
    expression tree, so when Catalyst inlines the expression elsewhere (for
    example a filter pushed below the projection) the JSON is not parsed once
    per reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _last_copy_wins(m: Column) -> Column:
    """Drop every entry whose key appears again later in the map."""
    def dedup(m: Column) -> Column:
        keys = F.map_keys(m)
        kept = F.filter(
            F.map_entries(m),
            lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"]),
        )
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(F.map_from_entries(kept))
    return bind_once(m, dedup)


def quoted_numbers(text: Column, mark: str = "") -> Column:
    """JSON text with bare numbers as strings; Spark's parser would round or rewrite them."""
    return F.regexp_replace(text, _BARE_NUMBER, f'$1"{mark}$2"')


def is_json_object(text: Column) -> Column:
    """Whether a text is one strict JSON object and nothing else. Only inside an array does the parser read to the end."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(items) == 1), F.lit(False))


def merged_text(text: Column, patch: Column) -> Column:
    """Payload text with the members of `patch` (key to JSON text) added or replaced; the others stay as written.

    NULL and malformed text count as an empty object.
    """
    def joined(members: Column) -> Column:
        kept = F.map_filter(members, lambda k, _v: ~F.map_contains_key(patch, k))
        written = F.transform(F.map_entries(F.map_concat(kept, patch)), lambda e: F.concat(
            F.regexp_replace(F.to_json(F.array(e["key"])), r"^\[|\]$", ""), F.lit(":"), e["value"]))
        return F.concat(F.lit("{"), F.array_join(written, ","), F.lit("}"))
    return bind_once(F.coalesce(members_text(text), F.create_map().cast(_LOOSE_TYPE)), joined)


def members_text(text: Column) -> Column:
    """A payload's members as a map from key to JSON text, the last copy of a repeated key; NULL when not an object."""
    def as_json(value: Column) -> Column:
        bare = value.isNull() | value.rlike(rf"^([{{\[{_MARK}]|(true|false)$)")
        whole = F.when(bare, F.coalesce(value, F.lit("null"))).otherwise(
            F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", ""))
        return F.regexp_replace(F.regexp_replace(whole, f'"{_MARK}([^"]*)"', "$1"), _MARK, "")
    members = F.from_json(quoted_numbers(text, _MARK), _LOOSE_TYPE)
    return F.when(is_json_object(text), F.transform_values(_last_copy_wins(members), lambda _k, v: as_json(v)))


def _typed(text: Column) -> Column:
    def choose(strict: Column) -> Column:
        # An object whose members are not all objects: type each member on its own.
        loose = F.transform_values(F.from_json(text, _LOOSE_TYPE), lambda _k, v: F.from_json(v, ELEMENT_TYPE))
        return F.when(strict.isNotNull(), strict).when(text.isNotNull(), loose)
    return bind_once(F.from_json(text, PAYLOAD_TYPE), choose)


def parse_payload(text: Column | str) -> Column:
    """JSON payload text to the typed payload map (NULL when not a JSON object)."""
    text = F.col(text) if isinstance(text, str) else text
    return bind_once(text, lambda t: F.when(is_json_object(t), _last_copy_wins(_typed(quoted_numbers(t)))))


def with_parsed_payload(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the typed payload map parsed from a JSON text column."""
    return df.withColumn(name, parse_payload(F.col(text_column)))


def payload_element(payload: Column | str, uid: str) -> Column:
    """The entry of one data element, or NULL when absent."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.try_element_at(payload, F.lit(uid))


def data_value(payload: Column | str, uid: str) -> Column:
    """The text value of one data element; NULL when absent, JSON null or no payload."""
    return payload_element(payload, uid)["value"]


def has_element(payload: Column | str, uid: str) -> Column:
    """True when the payload has the element (even with a NULL value); false without a payload."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.map_contains_key(payload, F.lit(uid)), F.lit(False))


def merge_payloads(left: Column, right: Column) -> Column:
    """Shallow merge where the right side wins; a NULL left counts as empty."""
    left = F.coalesce(left, F.create_map().cast(PAYLOAD_TYPE))
    right_keys = F.map_keys(right)
    return F.map_concat(F.map_filter(left, lambda k, _v: ~F.array_contains(right_keys, k)), right)


def sorted_keys(payload: Column) -> Column:
    """The payload's element uids in ascending order."""
    return F.array_sort(F.map_keys(payload))


def element_entry(text: Column, uid: str) -> Column:
    """Whether a payload text has an element (`held`), and its text value; NULL for NULL text.

    Texts that don't name the element are not parsed; a backslash may hide the name.
    """
    found = bind_once(parse_payload(text), lambda p: F.struct(has_element(p, uid).alias("held"), data_value(p, uid).alias("value")))
    absent = F.struct(F.lit(False).alias("held"), F.lit(None).cast("string").alias("value"))
    return F.when(text.contains(uid) | text.contains("\\u"), found).when(text.isNotNull(), absent)
