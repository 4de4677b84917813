-- Visit-stage events with status exactly ACTIVE or COMPLETED.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
)
SELECT event_id, enrollment_id, status, occurred_at, deleted FROM visits WHERE status IN ('ACTIVE', 'COMPLETED')
