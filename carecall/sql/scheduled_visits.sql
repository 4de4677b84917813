-- Visit-stage events with status exactly SCHEDULE that are not deleted.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
)
SELECT event_id, enrollment_id, due_at FROM visits WHERE status = 'SCHEDULE' AND NOT deleted
