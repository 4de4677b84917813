-- Every write of the working list's cycle, numbered per patient, with the value the write before it left.
WITH clean AS (
    SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op,
           arg_min(old_status, captured_at) FILTER (WHERE old_status IS NOT NULL) AS old_status,
           any_value(event_id) AS event_id, any_value(enrollment_id) AS enrollment_id, any_value(stage_id) AS stage_id,
           arg_min(status, captured_at) FILTER (WHERE status IS NOT NULL) AS status
    FROM event_changes GROUP BY seq
),
start AS (
    SELECT v.patient_id, v.value FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Wl5gHc1MxVr'
),
changes AS (
    SELECT n.patient_id, c.seq, c.event_id,
           CASE WHEN c.op = 'UPDATE' THEN 'mark_overdue' WHEN s.uid = 'Vb7nQe2RtLk' THEN 'mark_upcoming' ELSE 'mark_called' END AS rule
    FROM clean c LEFT JOIN program_stages s ON s.stage_id = c.stage_id JOIN enrollments n ON n.enrollment_id = c.enrollment_id
    WHERE (c.op = 'UPDATE' AND c.status = 'OVERDUE' AND c.old_status IS NOT NULL AND c.old_status <> 'OVERDUE')
       OR (c.op = 'INSERT' AND s.uid = 'Vb7nQe2RtLk' AND c.status = 'SCHEDULE')
       OR (c.op = 'INSERT' AND s.uid = 'Cr4mZp8WsYd')
),
past_due AS (
    SELECT enrollment_id FROM {apply_event_changes} WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
    HAVING max(due_at) < TIMESTAMP '2025-01-01 01:00:00'
),
writes AS (
    SELECT patient_id, 1 AS step, NULL AS seq, NULL AS event_id, 'seed' AS rule, 'OVERDUE_PENDING_CALL' AS value FROM {seed_working_list}
    UNION ALL
    SELECT patient_id, 2, seq, event_id, rule,
           CASE rule WHEN 'mark_overdue' THEN 'OVERDUE_PENDING_CALL' WHEN 'mark_upcoming' THEN 'UPCOMING_VISIT' ELSE 'CALLED' END FROM changes
    UNION ALL
    SELECT DISTINCT n.patient_id, 3, NULL::BIGINT, NULL::BIGINT, 'sweep', 'OVERDUE_PENDING_CALL'
    FROM past_due d JOIN enrollments n ON n.enrollment_id = d.enrollment_id WHERE n.patient_id IN (SELECT patient_id FROM {maintain_working_list})
)
SELECT w.patient_id, w.rule, w.seq, w.event_id,
       coalesce(lag(w.value) OVER (PARTITION BY w.patient_id ORDER BY w.step, w.seq), s.value) AS old_value, w.value
FROM writes w LEFT JOIN start s ON s.patient_id = w.patient_id
