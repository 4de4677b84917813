"""Small hand-made tracker tables for scenario tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from carecall.sources.tables import SCHEMAS, TrackerTables

VISIT, CALL, LAB = 4821, 4822, 4823
STATUS_ATTR, LIST_ATTR = 7301, 7302
RESULT, REASON, FIRST_CALL = "Cq7rTy4BsMw", "Rm3pXv9GjHa", "Fc6dLq2NzKe"
T0 = dt.datetime(2023, 11, 1)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def payload(**values) -> str:
    """A payload JSON text with the given element values."""
    return json.dumps({k: {"value": v, "created": "2024-01-01T00:00:00.000", "lastUpdated": "2024-01-01T00:00:00.000",
                           "providedElsewhere": False} for k, v in values.items()})


def call_payload(result: str, reason: str | None = None) -> str:
    values = {RESULT: result}
    if reason is not None:
        values[REASON] = reason
    return payload(**values)


def event(event_id, enrollment_id, stage_id, status, due=None, occurred=None, created=None, data="{}",
          deleted=False, updated=None):
    created_at = ts(created) if created else (ts(occurred) or ts(due) or T0)
    return (event_id, enrollment_id, stage_id, status, ts(due), ts(occurred), created_at,
            ts(updated) if updated else created_at, deleted, data)


def change(seq, op, old_status, ev, captured=None):
    return (seq, op, old_status, ts(captured) if captured else dt.datetime(2024, 10, 1), *ev)


def tables(spark, events, enrollments=None, patients=None, values=None, changes=None, documents=None):
    enrollments = enrollments if enrollments is not None else [(1, 100, "ACTIVE", T0), (2, 200, "ACTIVE", T0)]
    patients = patients if patients is not None else [(100, "PatientAa01", "FacilityX01", T0),
                                                      (200, "PatientBb02", "FacilityX01", T0)]
    stages = [(VISIT, "Vb7nQe2RtLk", "visit", "prog"), (CALL, "Cr4mZp8WsYd", "call", "prog"),
              (LAB, "Lx9aTf3HgUo", "lab", "prog"), (4824, "Rf2kWn6JqEs", "referral", "prog")]
    attrs = [(STATUS_ATTR, "Ps3tUw7YbNa", "status"), (LIST_ATTR, "Wl5gHc1MxVr", "list"),
             (7303, "Cn2dRf8KzQp", "consent"), (7304, "Lg6vBn4TsWe", "language")]

    def df(name, rows):
        return spark.createDataFrame(rows or [], SCHEMAS[name])

    return TrackerTables(events=df("tracker_events", events), changes=df("event_changes", changes),
                         documents=df("event_documents", documents), enrollments=df("enrollments", enrollments),
                         patients=df("patients", patients), attribute_values=df("attribute_values", values),
                         stages=df("program_stages", stages), attributes=df("tracked_attributes", attrs))


def write_tables(built: TrackerTables, root: str) -> str:
    """Write tables under the names the readers expect; returns the folder."""
    for name, df in {"tracker_events": built.events, "event_changes": built.changes, "event_documents": built.documents,
                     "enrollments": built.enrollments, "patients": built.patients, "attribute_values": built.attribute_values,
                     "program_stages": built.stages, "tracked_attributes": built.attributes}.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
