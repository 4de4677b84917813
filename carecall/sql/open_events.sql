-- Events of any stage that are SCHEDULE or OVERDUE.
SELECT event_id, enrollment_id, stage_id, status, due_at FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE')
