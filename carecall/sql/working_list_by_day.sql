-- Every patient's state at the end of every day, by looking through the writes known by then.
WITH clean AS (
    SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op,
           arg_min(old_status, captured_at) FILTER (WHERE old_status IS NOT NULL) AS old_status,
           any_value(enrollment_id) AS enrollment_id, any_value(stage_id) AS stage_id,
           arg_min(status, captured_at) FILTER (WHERE status IS NOT NULL) AS status, min(captured_at)::DATE AS day
    FROM event_changes GROUP BY seq
),
writes AS (
    SELECT c.seq, c.day, n.patient_id,
           CASE WHEN c.op = 'UPDATE' THEN 'OVERDUE_PENDING_CALL' WHEN s.uid = 'Vb7nQe2RtLk' THEN 'UPCOMING_VISIT' ELSE 'CALLED' END AS value
    FROM clean c LEFT JOIN program_stages s ON s.stage_id = c.stage_id JOIN enrollments n ON n.enrollment_id = c.enrollment_id
    WHERE (c.op = 'UPDATE' AND c.status = 'OVERDUE' AND c.old_status IS NOT NULL AND c.old_status <> 'OVERDUE')
       OR (c.op = 'INSERT' AND s.uid = 'Vb7nQe2RtLk' AND c.status = 'SCHEDULE')
       OR (c.op = 'INSERT' AND s.uid = 'Cr4mZp8WsYd')
    UNION ALL
    SELECT -1, (SELECT min(captured_at)::DATE FROM event_changes), v.patient_id, v.value
    FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id WHERE a.uid = 'Wl5gHc1MxVr'
),
days AS (SELECT unnest(generate_series(min(captured_at)::DATE, max(captured_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM event_changes),
states AS (
    SELECT d.day, w.patient_id, w.value FROM days d JOIN writes w ON w.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, w.patient_id ORDER BY w.seq DESC) = 1
)
SELECT s.day, p.org_unit_uid, s.value, count(*) AS patients FROM states s LEFT JOIN patients p ON p.patient_id = s.patient_id GROUP BY ALL
