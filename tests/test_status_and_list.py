"""Patient status and the working list: the rules' edge cases."""

import datetime as dt

from builders import CALL, LIST_ATTR, T0, VISIT, change, event, tables
from carecall.operators import changes as feed
from carecall.plans import working_list
from carecall.plans.context import program_ids

AUDIT = dt.datetime(2023, 12, 1)


def list_after(spark, changes, values=None):
    t = tables(spark, [], values=values, changes=changes)
    nxt, _ = working_list.apply_working_list_rules(t, feed.clean_change_feed(t.changes), program_ids(t),
                                                   dt.datetime(2025, 1, 1))
    return {r.patient_id: r for r in working_list.working_list_rows(nxt, program_ids(t)).collect()}


def test_scheduled_then_overdue_then_called(spark):
    visit = event(1, 1, VISIT, "SCHEDULE", "2024-10-05")
    changes = [change(10, "INSERT", None, visit),
               change(11, "UPDATE", "SCHEDULE", event(1, 1, VISIT, "OVERDUE", "2024-10-05")),
               change(12, "INSERT", None, event(2, 1, CALL, "COMPLETED", "2024-10-06", "2024-10-06")),
               change(12, "INSERT", None, event(2, 1, CALL, "COMPLETED", "2024-10-06", "2024-10-06"),
                      captured="2024-10-03T00:00:00")]
    rows = list_after(spark, changes)
    assert rows[100].value == "CALLED" and rows[100].created_at == T0 and rows[100].stored_by == "trigger"


def test_overdue_on_insert_or_from_null_writes_nothing(spark):
    changes = [change(10, "INSERT", None, event(1, 1, VISIT, "OVERDUE", "2024-10-05")),
               change(11, "UPDATE", None, event(1, 1, VISIT, "OVERDUE", "2024-10-05"))]
    assert list_after(spark, changes) == {}


def test_last_write_by_seq_wins_whatever_the_delivery_order(spark):
    changes = [change(20, "INSERT", None, event(2, 1, CALL, "COMPLETED", "2024-10-06", "2024-10-06")),
               change(10, "INSERT", None, event(1, 1, VISIT, "SCHEDULE", "2024-10-05"))]
    values = [(100, LIST_ATTR, "OVERDUE_PENDING_CALL", AUDIT, AUDIT, None)]
    row = list_after(spark, changes, values)[100]
    assert (row.value, row.created_at, row.updated_at) == ("CALLED", AUDIT, dt.datetime(2025, 1, 1))


AS_OF = dt.datetime(2024, 9, 30, 23, 0, 0)


def sweep(spark, events, values, enrollments=None):
    t = tables(spark, events, values=values, enrollments=enrollments)
    _nxt, written = working_list.sweep_overdue(t, t.events, program_ids(t), AS_OF)
    return {r.patient_id: (r.old_value, r.value) for r in written.collect()}


def test_sweep_cutoff_is_strict(spark):
    values = [(100, LIST_ATTR, "CALLED", AUDIT, AUDIT, None), (200, LIST_ATTR, "CALLED", AUDIT, AUDIT, None)]
    events = [event(1, 1, VISIT, "SCHEDULE", "2024-10-01T01:00:00"),
              event(2, 2, VISIT, "SCHEDULE", "2024-10-01T00:59:59")]
    assert sweep(spark, events, values) == {200: ("CALLED", "OVERDUE_PENDING_CALL")}


def test_a_future_visit_hides_a_missed_one(spark):
    values = [(100, LIST_ATTR, "UPCOMING_VISIT", AUDIT, AUDIT, None)]
    events = [event(1, 1, VISIT, "SCHEDULE", "2024-08-01"), event(2, 1, VISIT, "SCHEDULE", "2024-11-01")]
    assert sweep(spark, events, values) == {}


def test_seed_adds_a_patient_once_and_fills_null_values(spark):
    enrollments = [(1, 100, "ACTIVE", T0), (2, 100, "ACTIVE", T0), (3, 200, "ACTIVE", T0), (4, 300, "COMPLETED", T0)]
    values = [(200, LIST_ATTR, None, AUDIT, AUDIT, "import")]
    events = [event(1, 1, VISIT, "SCHEDULE", "2024-08-01"), event(2, 2, VISIT, "OVERDUE", "2024-08-02"),
              event(3, 3, VISIT, "SCHEDULE", "2024-08-01"), event(4, 4, VISIT, "SCHEDULE", "2024-08-01")]
    t = tables(spark, events, values=values, enrollments=enrollments)
    ids = program_ids(t)
    _nxt, written = working_list.seed_working_list(t, t.events, ids, AS_OF)
    rows = {r.patient_id: r for r in written.collect()}
    assert set(rows) == {100, 200}
    assert rows[100].created_at == AS_OF and rows[200].created_at == AUDIT
    decisions = {r.patient_id: r.outcome for r in working_list.seed_decisions(t, t.events, ids, AS_OF).collect()}
    assert decisions == {100: "inserted", 200: "updated"}
