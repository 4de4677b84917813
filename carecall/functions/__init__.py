"""Column expressions: payload access, time formatting and the status rules."""

from carecall.functions.payload import (
    ELEMENT_TYPE,
    PAYLOAD_TYPE,
    data_value,
    has_element,
    merge_payloads,
    parse_payload,
    payload_element,
    sorted_keys,
)
from carecall.functions.time import (
    arrival_key,
    iso_text,
    month_index,
    month_start,
    stamp_day,
    to_day,
)

__all__ = [
    "ELEMENT_TYPE",
    "PAYLOAD_TYPE",
    "arrival_key",
    "data_value",
    "has_element",
    "iso_text",
    "merge_payloads",
    "month_index",
    "month_start",
    "parse_payload",
    "payload_element",
    "sorted_keys",
    "stamp_day",
    "to_day",
]
