-- Working-list rows written by one change rule over the committed feed.
WITH clean AS (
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
wl AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Wl5gHc1MxVr'
),
writes AS (
    SELECT c.seq, n.patient_id, n.created_at AS enr_created, 'CALLED' AS value
    FROM clean c JOIN program_stages s ON s.stage_id = c.stage_id
    JOIN enrollments n ON n.enrollment_id = c.enrollment_id
    WHERE c.op = 'INSERT' AND s.uid = 'Cr4mZp8WsYd'
    UNION ALL
    SELECT c.seq, n.patient_id, n.created_at, 'CALLED'
    FROM clean c JOIN enrollments n ON n.enrollment_id = c.enrollment_id
    WHERE c.stage_id NOT IN (SELECT stage_id FROM program_stages) AND c.op = 'UPDATE' AND c.status = 'OVERDUE'
      AND c.old_status IS NOT NULL AND c.old_status <> 'OVERDUE' AND 'CALLED' = 'OVERDUE_PENDING_CALL'
),
last_write AS (
    SELECT patient_id, arg_max(value, seq) AS value, arg_min(enr_created, seq) AS first_created
    FROM writes GROUP BY patient_id
)
SELECT l.patient_id, l.value, coalesce(w.created_at, l.first_created) AS created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at, 'trigger' AS stored_by
FROM last_write l LEFT JOIN wl w ON w.patient_id = l.patient_id
