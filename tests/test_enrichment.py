"""Visit enrichment and the history backfill: interval edges and payload precedence."""

import json

from builders import CALL, FIRST_CALL, LAB, RESULT, VISIT, call_payload, event, payload, tables
from carecall.plans import attribution
from carecall.plans.context import program_ids
from carecall.sources.tables import with_payload


def attributed(spark, visits, calls):
    """Visits are (id, time); calls (id, time); all in enrollment 1. Returns visit id -> call id."""
    events = [event(v, 1, VISIT, "COMPLETED", at, at) for v, at in visits]
    events += [event(c, 1, CALL, "COMPLETED", at, at, data=call_payload("AGREE_TO_VISIT")) for c, at in calls]
    t = tables(spark, events)
    rows = attribution.visit_call_attribution(with_payload(t.events), program_ids(t)).collect()
    return {r.visit_id: r.call_id for r in rows}


def test_first_call_of_the_latest_month(spark):
    got = attributed(spark, [(1, "2024-03-10"), (2, "2024-06-01")],
                     [(11, "2024-04-11"), (12, "2024-05-03"), (13, "2024-05-20")])
    assert got == {2: 12}


def test_calls_before_the_previous_visit_do_not_count(spark):
    got = attributed(spark, [(1, "2024-04-10"), (2, "2024-04-30")], [(11, "2024-04-02"), (12, "2024-04-15")])
    assert got == {2: 12}


def test_call_at_a_visit_instant_belongs_to_the_next_visit(spark):
    got = attributed(spark, [(1, "2024-03-10"), (2, "2024-04-10"), (3, "2024-05-10")], [(11, "2024-04-10")])
    assert got == {3: 11}


def test_visits_at_one_instant_share_the_call(spark):
    got = attributed(spark, [(1, "2024-03-10"), (2, "2024-04-20"), (3, "2024-04-20")], [(11, "2024-04-11")])
    assert got == {2: 11, 3: 11}


def test_call_entries_win_and_stamp_is_added_and_rerun_changes_nothing(spark):
    events = [event(1, 1, VISIT, "COMPLETED", "2024-03-10", "2024-03-10"),
              event(2, 1, VISIT, "COMPLETED", "2024-04-20", "2024-04-20", data=payload(**{RESULT: "visit", "Sy2bNk5WqPe": "140"})),
              event(3, 1, VISIT, "OVERDUE", "2024-05-01"),
              event(4, 1, LAB, "OVERDUE", "2024-05-01"),
              event(11, 1, CALL, "COMPLETED", "2024-04-11T10:30:00", "2024-04-11T10:30:00",
                    data=call_payload("AGREE_TO_VISIT"))]
    t = tables(spark, events)
    ids = program_ids(t)
    enriched = attribution.enrich_visits(with_payload(t.events), ids)
    report = {r.event_id: r for r in attribution.enrichment_changes(enriched).collect()}
    assert set(report) == {2, 3}
    assert report[3].status == "SCHEDULE" and report[3].call_id is None
    assert report[2].data_keys == sorted([FIRST_CALL, RESULT, "Sy2bNk5WqPe"])
    nxt = attribution.events_with_calls(t.events, attribution.with_call_data(attribution.enrichment_changes(enriched), t.events))
    data = {r.event_id: r for r in nxt.collect()}
    visit = json.loads(data[2].data)
    assert visit[RESULT]["value"] == "AGREE_TO_VISIT" and visit[FIRST_CALL]["value"] == "2024-04-11T10:30:00"
    assert data[4].status == "OVERDUE"  # only the backfill normalises other stages
    again = attribution.enrich_visits(with_payload(nxt), ids)
    assert attribution.enrichment_changes(again).count() == 0
    backfill = attribution.enrich_visits(with_payload(t.events), ids, all_stages=True)
    assert {r.event_id for r in attribution.enrichment_changes(backfill).collect()} == {2, 3, 4}


def test_call_without_a_json_payload_leaves_the_visit(spark):
    events = [event(1, 1, VISIT, "COMPLETED", "2024-03-10", "2024-03-10"),
              event(2, 1, VISIT, "COMPLETED", "2024-04-20", "2024-04-20"),
              event(11, 1, CALL, "COMPLETED", "2024-04-11", "2024-04-11", data='{"Cq7rTy4BsMw": {"val')]
    t = tables(spark, events)
    ids = program_ids(t)
    decisions = {r.visit_id: r.outcome for r in attribution.backfill_decisions(with_payload(t.events), ids).collect()}
    assert decisions == {1: "no_call", 2: "no_call"}
    enriched = attribution.enrich_visits(with_payload(t.events), ids)
    assert attribution.enrichment_changes(enriched).count() == 0


def test_attribution_needs_no_payload(spark):
    events = [event(1, 1, VISIT, "COMPLETED", "2024-03-10", "2024-03-10"), event(2, 1, VISIT, "COMPLETED", "2024-04-20", "2024-04-20"),
              event(11, 1, CALL, "COMPLETED", "2024-04-11", "2024-04-11")]
    t = tables(spark, events)
    found = attribution.attributed_calls(t.events.drop("data"), program_ids(t)).collect()
    assert [(r.visit_id, r.call_id) for r in found] == [(2, 11)]
