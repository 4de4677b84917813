-- Events whose enrollment is ACTIVE.
SELECT event_id, enrollment_id, stage_id, status, due_at FROM tracker_events
WHERE enrollment_id IN (SELECT enrollment_id FROM enrollments WHERE status = 'ACTIVE')
