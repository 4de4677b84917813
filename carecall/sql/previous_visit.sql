-- Each attended visit with the latest strictly earlier occurred time of any visit-stage event.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
)
SELECT a.event_id AS visit_id, a.enrollment_id, a.occurred_at AS visit_at,
       (SELECT max(v.occurred_at) FROM visits v
        WHERE v.enrollment_id = a.enrollment_id AND v.occurred_at < a.occurred_at) AS previous_visit_at
FROM visits a WHERE a.status IN ('ACTIVE', 'COMPLETED') AND a.occurred_at IS NOT NULL
