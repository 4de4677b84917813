-- The first call of the latest month among the calls between each attended visit and the one before it.
WITH obj AS (
    SELECT event_id, CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END AS j
    FROM tracker_events
),
all_entries AS (
    SELECT o.event_id, e.key, e.value AS elem, e.id AS pos FROM obj o, json_each(o.j) e WHERE o.j IS NOT NULL
),
entries AS (
    SELECT event_id, key, elem FROM all_entries
    QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY pos DESC) = 1
),
element AS (
    SELECT event_id, key, json_extract_string(elem, '$.value') AS value FROM entries
),
visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
attended AS (
    SELECT event_id AS visit_id, enrollment_id, occurred_at AS visit_at FROM visits
    WHERE status IN ('ACTIVE', 'COMPLETED') AND occurred_at IS NOT NULL
),
prev AS (
    SELECT a.*, (SELECT max(v.occurred_at) FROM visits v
                 WHERE v.enrollment_id = a.enrollment_id AND v.occurred_at < a.visit_at) AS previous_visit_at
    FROM attended a
),
in_interval AS (
    SELECT p.*, c.event_id AS call_id, c.occurred_at AS call_at, date_trunc('month', c.occurred_at) AS m
    FROM prev p JOIN calls c ON c.enrollment_id = p.enrollment_id
     AND c.occurred_at >= p.previous_visit_at AND c.occurred_at < p.visit_at
),
month_firsts AS (
    SELECT * FROM in_interval QUALIFY row_number() OVER (PARTITION BY visit_id, m ORDER BY call_at, call_id) = 1
),
winners AS (
    SELECT * FROM month_firsts QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY m DESC) = 1
)
SELECT w.visit_id, w.enrollment_id, w.previous_visit_at, w.visit_at, w.call_id, w.call_at, r.value AS call_result
FROM winners w LEFT JOIN element r ON r.event_id = w.call_id AND r.key = 'Cq7rTy4BsMw'
