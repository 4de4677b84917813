-- For each call, the scheduled visit of its enrollment due on the latest day strictly before the call's day.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
matched AS (
    SELECT c.event_id AS call_id, c.enrollment_id, c.occurred_at AS call_at, c.created_at AS call_created_at,
           c.updated_at AS call_updated_at,
           (SELECT v.event_id FROM visits v
            WHERE v.enrollment_id = c.enrollment_id AND v.status = 'SCHEDULE' AND NOT v.deleted
              AND CAST(v.due_at AS DATE) < CAST(c.occurred_at AS DATE)
            ORDER BY v.due_at DESC, v.event_id DESC LIMIT 1) AS visit_id
    FROM calls c
)
SELECT m.call_id, m.enrollment_id, m.call_at, m.visit_id, v.due_at AS visit_due_at
FROM matched m JOIN visits v ON v.event_id = m.visit_id
