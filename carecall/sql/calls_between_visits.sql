-- Range join: calls with previous visit time <= call time < visit time.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
prev AS (
    SELECT a.event_id AS visit_id, a.enrollment_id, a.occurred_at AS visit_at,
           (SELECT max(v.occurred_at) FROM visits v
            WHERE v.enrollment_id = a.enrollment_id AND v.occurred_at < a.occurred_at) AS previous_visit_at
    FROM visits a WHERE a.status IN ('ACTIVE', 'COMPLETED') AND a.occurred_at IS NOT NULL
)
SELECT p.visit_id, c.event_id AS call_id, c.occurred_at AS call_at,
       CAST(date_trunc('month', c.occurred_at) AS DATE) AS call_month
FROM prev p JOIN calls c ON c.enrollment_id = p.enrollment_id
 AND c.occurred_at >= p.previous_visit_at AND c.occurred_at < p.visit_at
