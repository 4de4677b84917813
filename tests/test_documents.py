"""Posted event documents: quarantine reasons, typing, and an export -> ingest round trip."""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import CALL, T0, VISIT, call_payload, event, payload, tables
from carecall.sources import documents as docs
from carecall.sources.tables import with_payload

A, B, C = "PatientAa01", "PatientBb02", "Zz9noActive"


def body(**fields):
    base = {"program": "prog", "programStage": "Vb7nQe2RtLk", "trackedEntityInstance": A, "orgUnit": "FacilityX01",
            "status": "COMPLETED", "eventDate": "2024-03-10", "dueDate": "2024-03-10",
            "dataValues": [{"dataElement": "SysBpElem01", "value": 143}]}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not None})


def test_reasons_dates_and_values(spark):
    at = dt.datetime(2024, 3, 11, 9)
    documents = [  # made-up posted documents, one per case
        (1, at, body()),
        (2, at + dt.timedelta(seconds=5), body()),                                # retry of 1
        (3, at, body(eventDate="2024-11-31")),                                    # impossible day
        (4, at, body(programStage="nope")),
        (5, at, body(trackedEntityInstance=A.lower())),                           # uids are case-sensitive
        (6, at, body(trackedEntityInstance=C)),                                   # only a closed enrollment
        (7, at, body()[:40]),                                                     # truncated
        (8, at, body(dueDate=None, eventDate="2024-04-02T10:15:00.5",
                     dataValues=[{"dataElement": "X", "value": "a"}, {"dataElement": "X", "value": "b"}])),
        (9, at, body(dueDate=None, eventDate=None)),
        (10, at, body(eventDate=None, dueDate="2024-05-01", status="SCHEDULE")),
        (11, at, "[1, 2]"),
    ]
    patients = [(100, A, "o", T0), (200, B, "o", T0), (300, C, "o", T0)]
    enrollments = [(1, 100, "COMPLETED", T0), (2, 100, "ACTIVE", T0 + dt.timedelta(days=1)), (3, 300, "CANCELLED", T0)]
    t = tables(spark, [], enrollments=enrollments, patients=patients, documents=documents)
    classified = docs.classify_documents(t.documents, t.stages, t.patients, t.enrollments)
    reasons = {r.document_id: r.reason for r in docs.rejected_event_documents(classified).collect()}
    assert reasons == {2: "retry", 3: "bad_date", 4: "unknown_stage", 5: "unknown_patient",
                       6: "no_active_enrollment", 7: "malformed", 9: "bad_date", 11: "malformed"}
    rows = {r.document_id: r for r in docs.ingest_event_documents(classified).collect()}
    assert set(rows) == {1, 8, 10}
    assert rows[1].event_id == -1 and rows[8].event_id == -8
    assert rows[1].enrollment_id == 2 and rows[1].stage_id == VISIT
    assert rows[1].data_values == {"SysBpElem01": "143"}
    assert rows[8].occurred_at == dt.datetime(2024, 4, 2, 10, 15, 0, 500000) == rows[8].due_at
    assert rows[8].data_values == {"X": "b"}
    assert rows[10].occurred_at is None and rows[10].status == "SCHEDULE"
    assert rows[1].created_at == at == rows[1].updated_at and rows[1].deleted is False


def test_export_then_ingest_round_trip(spark):
    events = [event(1, 1, VISIT, "COMPLETED", "2024-03-10", "2024-03-10", data=payload(Sy2bNk5WqPe="143")),
              event(2, 1, VISIT, "SCHEDULE", "2024-04-10"),
              event(3, 2, CALL, "COMPLETED", "2024-04-11", "2024-04-11", data=call_payload("REMOVE_FROM_OVERDUE", "MOVED"))]
    t = tables(spark, events)
    exported = docs.export_event_documents(with_payload(t.events), t.stages, t.enrollments, t.patients)
    bodies = exported.select(
        (F.col("event_id") + 100).alias("document_id"), F.lit(dt.datetime(2024, 6, 1)).alias("received_at"),
        F.to_json(F.struct(F.col("program_stage").alias("programStage"),
                           F.col("tracked_entity_instance").alias("trackedEntityInstance"), "status",
                           F.col("event_date").alias("eventDate"), F.col("due_date").alias("dueDate"),
                           F.col("data_values").alias("dataValues"))).alias("body"))
    back = docs.ingest_event_documents(docs.classify_documents(bodies, t.stages, t.patients, t.enrollments))
    got = {r.document_id - 100: (r.enrollment_id, r.stage_id, r.status, r.due_at, r.occurred_at, r.data_values)
           for r in back.collect()}
    want = {r.event_id: (r.enrollment_id, r.stage_id, r.status, r.due_at, r.occurred_at,
                         {k: v.value for k, v in (r.payload or {}).items()})
            for r in with_payload(t.events).collect()}
    assert got == want


def test_export_does_not_sort_documents_by_enrollment(spark):
    t = tables(spark, [event(1, 1, VISIT, "COMPLETED", "2024-03-10", "2024-03-10"), event(2, 9, VISIT, "SCHEDULE", "2024-04-10")])
    exported = docs.export_event_documents(with_payload(t.events), t.stages, t.enrollments, t.patients)
    assert "ShuffledHashJoin [enrollment_id" in exported._jdf.queryExecution().executedPlan().toString()
    assert {r.event_id: r.tracked_entity_instance for r in exported.collect()} == {1: "PatientAa01", 2: None}
