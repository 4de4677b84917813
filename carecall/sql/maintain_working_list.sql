-- Seed on the snapshot, replay the feed's working-list rules, then sweep the updated events.
WITH wl0 AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Wl5gHc1MxVr'
),
due1 AS (
    SELECT enrollment_id FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
    HAVING max(due_at) < TIMESTAMP '2024-09-30 23:00:00' + INTERVAL 2 HOUR
),
seeded AS (
    SELECT DISTINCT n.patient_id FROM due1 d JOIN enrollments n ON n.enrollment_id = d.enrollment_id
    WHERE n.status = 'ACTIVE'
),
wl1 AS (
    SELECT w.patient_id, CASE WHEN w.value IS NULL AND s.patient_id IS NOT NULL THEN 'OVERDUE_PENDING_CALL' ELSE w.value END AS value,
           w.created_at,
           CASE WHEN w.value IS NULL AND s.patient_id IS NOT NULL THEN TIMESTAMP '2024-09-30 23:00:00' ELSE w.updated_at END AS updated_at,
           CASE WHEN w.value IS NULL AND s.patient_id IS NOT NULL THEN 'trigger' ELSE w.stored_by END AS stored_by
    FROM wl0 w LEFT JOIN seeded s ON s.patient_id = w.patient_id
    UNION ALL
    SELECT patient_id, 'OVERDUE_PENDING_CALL', TIMESTAMP '2024-09-30 23:00:00', TIMESTAMP '2024-09-30 23:00:00', 'trigger'
    FROM seeded WHERE patient_id NOT IN (SELECT patient_id FROM wl0)
),
clean AS (
    SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op,
           arg_min(old_status, captured_at) FILTER (WHERE old_status IS NOT NULL) AS old_status,
           arg_min(event_id, captured_at) FILTER (WHERE event_id IS NOT NULL) AS event_id,
           arg_min(enrollment_id, captured_at) FILTER (WHERE enrollment_id IS NOT NULL) AS enrollment_id,
           arg_min(stage_id, captured_at) FILTER (WHERE stage_id IS NOT NULL) AS stage_id,
           arg_min(status, captured_at) FILTER (WHERE status IS NOT NULL) AS status,
           arg_min(due_at, captured_at) FILTER (WHERE due_at IS NOT NULL) AS due_at,
           arg_min(occurred_at, captured_at) FILTER (WHERE occurred_at IS NOT NULL) AS occurred_at,
           arg_min(created_at, captured_at) FILTER (WHERE created_at IS NOT NULL) AS created_at,
           arg_min(updated_at, captured_at) FILTER (WHERE updated_at IS NOT NULL) AS updated_at,
           arg_min(deleted, captured_at) FILTER (WHERE deleted IS NOT NULL) AS deleted,
           arg_min(data, captured_at) FILTER (WHERE data IS NOT NULL) AS data,
           min(captured_at) AS captured_at
    FROM event_changes GROUP BY seq
),
writes AS (
    SELECT c.seq, n.patient_id, n.created_at AS enr_created,
           CASE WHEN c.op = 'UPDATE' THEN 'OVERDUE_PENDING_CALL' WHEN s.uid = 'Vb7nQe2RtLk' THEN 'UPCOMING_VISIT' ELSE 'CALLED' END AS value
    FROM clean c LEFT JOIN program_stages s ON s.stage_id = c.stage_id
    JOIN enrollments n ON n.enrollment_id = c.enrollment_id
    WHERE (c.op = 'UPDATE' AND c.status = 'OVERDUE' AND c.old_status IS NOT NULL AND c.old_status <> 'OVERDUE')
       OR (c.op = 'INSERT' AND s.uid = 'Vb7nQe2RtLk' AND c.status = 'SCHEDULE')
       OR (c.op = 'INSERT' AND s.uid = 'Cr4mZp8WsYd')
),
last_write AS (
    SELECT patient_id, arg_max(value, seq) AS value, arg_min(enr_created, seq) AS first_created
    FROM writes GROUP BY patient_id
),
wl2 AS (
    SELECT w.patient_id, coalesce(l.value, w.value) AS value, w.created_at,
           CASE WHEN l.patient_id IS NULL THEN w.updated_at ELSE TIMESTAMP '2025-01-01 00:00:00' END AS updated_at,
           CASE WHEN l.patient_id IS NULL THEN w.stored_by ELSE 'trigger' END AS stored_by
    FROM wl1 w LEFT JOIN last_write l ON l.patient_id = w.patient_id
    UNION ALL
    SELECT patient_id, value, first_created, TIMESTAMP '2025-01-01 00:00:00', 'trigger'
    FROM last_write WHERE patient_id NOT IN (SELECT patient_id FROM wl1)
),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1),
merged_events AS (
    SELECT event_id, enrollment_id, status, due_at FROM tracker_events WHERE event_id NOT IN (SELECT event_id FROM latest)
    UNION ALL
    SELECT event_id, enrollment_id, status, due_at FROM latest
),
due3 AS (
    SELECT enrollment_id FROM merged_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
    HAVING max(due_at) < TIMESTAMP '2024-12-31 23:00:00' + INTERVAL 2 HOUR
),
swept AS (SELECT DISTINCT n.patient_id FROM due3 d JOIN enrollments n ON n.enrollment_id = d.enrollment_id)
SELECT w.patient_id, CASE WHEN s.patient_id IS NOT NULL THEN 'OVERDUE_PENDING_CALL' ELSE w.value END AS value,
       w.created_at,
       CASE WHEN s.patient_id IS NOT NULL THEN TIMESTAMP '2024-12-31 23:00:00' ELSE w.updated_at END AS updated_at,
       CASE WHEN s.patient_id IS NOT NULL THEN 'trigger' ELSE w.stored_by END AS stored_by
FROM wl2 w LEFT JOIN swept s ON s.patient_id = w.patient_id
