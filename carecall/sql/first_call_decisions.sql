-- Calls applied one at a time in arrival order to their visit's stamp, by recursion.
WITH RECURSIVE obj AS (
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
matched AS (
    SELECT c.event_id AS call_id, c.enrollment_id, c.occurred_at AS call_at, c.created_at AS call_created_at,
           c.updated_at AS call_updated_at,
           (SELECT v.event_id FROM visits v
            WHERE v.enrollment_id = c.enrollment_id AND v.status = 'SCHEDULE' AND NOT v.deleted
              AND CAST(v.due_at AS DATE) < CAST(c.occurred_at AS DATE)
            ORDER BY v.due_at DESC, v.event_id DESC LIMIT 1) AS visit_id
    FROM calls c
),
stamps AS (
    SELECT v.event_id AS visit_id, el.value AS stamp_value,
           CASE WHEN regexp_matches(el.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(el.value, 1, 10) AS DATE) END AS stamp_day,
           TRUE AS has_stamp
    FROM visits v JOIN element el ON el.event_id = v.event_id AND el.key = 'Fc6dLq2NzKe'
),
ordered AS (
    SELECT m.*, CAST(m.call_at AS DATE) AS d,
           row_number() OVER (PARTITION BY m.visit_id ORDER BY m.call_created_at IS NULL, m.call_created_at, m.call_id) AS rn
    FROM matched m WHERE m.visit_id IS NOT NULL AND m.call_at IS NOT NULL
),
starts AS (
    SELECT DISTINCT o.visit_id,
           CASE WHEN s.has_stamp IS NULL THEN 'none' WHEN s.stamp_value IS NULL THEN 'null'
                WHEN s.stamp_day IS NULL THEN 'invalid' ELSE 'valid' END AS state,
           s.stamp_day AS cur_day
    FROM ordered o LEFT JOIN stamps s ON s.visit_id = o.visit_id
),
fold AS (
    SELECT visit_id, 0 AS rn, CAST(NULL AS BIGINT) AS call_id, state, cur_day, CAST(NULL AS VARCHAR) AS outcome,
           CAST(NULL AS BIGINT) AS holder
    FROM starts
    UNION ALL
    SELECT f.visit_id, o.rn, o.call_id,
           CASE WHEN step.upd THEN 'valid' ELSE f.state END,
           CASE WHEN step.upd THEN o.d ELSE f.cur_day END,
           CASE WHEN f.state = 'invalid' THEN 'invalid' WHEN step.upd THEN 'updated' ELSE 'ignored' END,
           CASE WHEN step.upd THEN o.call_id ELSE f.holder END
    FROM fold f JOIN ordered o ON o.visit_id = f.visit_id AND o.rn = f.rn + 1,
    LATERAL (SELECT f.state = 'none' OR (f.state = 'valid' AND (o.d < f.cur_day
             OR year(o.d) * 12 + month(o.d) > year(f.cur_day) * 12 + month(f.cur_day)))) AS step(upd)
)
SELECT call_id, visit_id, outcome FROM fold WHERE rn > 0
UNION ALL
SELECT call_id, visit_id, 'skipped' FROM matched WHERE visit_id IS NULL OR call_at IS NULL
