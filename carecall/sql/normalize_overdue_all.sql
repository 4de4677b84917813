-- Every OVERDUE event rewritten as SCHEDULE.
SELECT event_id, stage_id, status AS old_status, 'SCHEDULE' AS status FROM tracker_events WHERE status = 'OVERDUE'
