"""Step-by-step replays of the change log in plain Python, used to check the Spark replays."""

from __future__ import annotations

import datetime as dt
import json
import re

VISIT_UID, CALL_UID = "Vb7nQe2RtLk", "Cr4mZp8WsYd"
FIRST_CALL = "Fc6dLq2NzKe"
_DAY = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$")


def parse(text):
    if text is None:
        return None
    try:
        value = json.loads(text)  # a repeated key keeps its last copy
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_text(entry):
    if not isinstance(entry, dict) or entry.get("value") is None:
        return None
    v = entry["value"]
    return v if isinstance(v, str) else json.dumps(v)


def stamp_state(payload):
    if payload is None or FIRST_CALL not in payload:
        return "none", None
    text = value_text(payload[FIRST_CALL])
    if text is None:
        return "null", None
    m = _DAY.match(text)
    try:
        return ("valid", dt.date.fromisoformat(m.group(1))) if m else ("invalid", None)
    except ValueError:
        return "invalid", None


def iso(t):
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return base + ("." + f"{t.microsecond:06d}".rstrip("0") if t.microsecond else "")


def merged_log(changes):
    """One row per seq; a field one copy lost is taken from the earliest copy that has it."""
    by_seq = {}
    for row in sorted(changes, key=lambda r: r["captured_at"]):
        seen = by_seq.setdefault(row["seq"], {})
        for k, v in row.items():
            if seen.get(k) is None:
                seen[k] = v
    return [by_seq[s] for s in sorted(by_seq)]


def first_call_model(snapshot, changes, stage_ids):
    """The stamps at the end, visit id to (call id, date), and one (seq, call id, visit id, outcome) per inserted call."""
    visit, call = stage_ids[VISIT_UID], stage_ids[CALL_UID]
    events = {r["event_id"]: dict(r, payload=parse(r["data"]), job=None) for r in snapshot}
    log = []
    for ch in merged_log(changes):
        events[ch["event_id"]] = dict(ch, payload=parse(ch["data"]), job=None)
        if not (ch["op"] == "INSERT" and ch["stage_id"] == call):
            continue
        day = ch["occurred_at"].date() if ch["occurred_at"] else dt.date.min
        cands = [e for e in events.values() if e["stage_id"] == visit and e["enrollment_id"] == ch["enrollment_id"]
                 and not e["deleted"] and e["status"] == "SCHEDULE" and e["due_at"] is not None
                 and e["due_at"].date() < day]
        if not cands:
            log.append((ch["seq"], ch["event_id"], None, "skipped"))
            continue
        v = max(cands, key=lambda e: (e["due_at"], e["event_id"]))
        state, current = ("valid", v["job"][1].date()) if v["job"] else stamp_state(v["payload"])
        later = current is not None and (day.year, day.month) > (current.year, current.month)
        outcome = "invalid" if state == "invalid" else "ignored"
        if state == "none" or (state == "valid" and (day < current or later)):
            v["job"], outcome = (ch["event_id"], ch["occurred_at"]), "updated"
        log.append((ch["seq"], ch["event_id"], v["event_id"], outcome))
    return {e["event_id"]: (e["job"][0], iso(e["job"][1])) for e in events.values() if e["job"]}, log


def enrichment_model(snapshot, changes, stage_ids):
    visit, call = stage_ids[VISIT_UID], stage_ids[CALL_UID]
    events = {r["event_id"]: dict(r) for r in snapshot}
    result = {}
    for ch in merged_log(changes):
        events[ch["event_id"]] = dict(ch)
        if ch["stage_id"] != visit:
            continue
        result.pop(ch["event_id"], None)
        t = ch["occurred_at"]
        if ch["status"] not in ("ACTIVE", "COMPLETED") or t is None:
            continue
        same = [e for e in events.values() if e["enrollment_id"] == ch["enrollment_id"]]
        earlier = [e["occurred_at"] for e in same if e["stage_id"] == visit and e["occurred_at"] is not None
                   and e["occurred_at"] < t]
        if not earlier:
            continue
        prev = max(earlier)
        calls = [e for e in same if e["stage_id"] == call and e["occurred_at"] is not None
                 and prev <= e["occurred_at"] < t]
        if not calls:
            continue
        best = min(calls, key=lambda e: (-(e["occurred_at"].year * 12 + e["occurred_at"].month),
                                         e["occurred_at"], e["event_id"]))
        call_payload = parse(best["data"])
        if call_payload is None:
            continue
        keys = set(parse(ch["data"]) or {}) | set(call_payload) | {FIRST_CALL}
        result[ch["event_id"]] = (best["event_id"], iso(best["occurred_at"]), tuple(sorted(keys)))
    return result
