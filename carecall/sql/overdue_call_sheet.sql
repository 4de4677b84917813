-- Each waiting patient's missed visit and last call, looked up one patient at a time.
WITH after_feed AS (
    SELECT e.*, s.uid AS stage, n.patient_id FROM {apply_event_changes} e
    JOIN program_stages s ON s.stage_id = e.stage_id JOIN enrollments n ON n.enrollment_id = e.enrollment_id
),
calls AS (SELECT * FROM after_feed WHERE stage = 'Cr4mZp8WsYd' AND occurred_at IS NOT NULL),
missed AS (
    SELECT * FROM after_feed WHERE stage = 'Vb7nQe2RtLk' AND NOT deleted AND status IN ('SCHEDULE', 'OVERDUE') AND due_at::DATE < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY due_at DESC, event_id DESC) = 1
),
last_call AS (SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY occurred_at DESC, event_id DESC) = 1),
results AS (
    SELECT l.event_id, json_extract_string(e.value, '$.value') AS result
    FROM (SELECT event_id, CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END AS j FROM last_call) l, json_each(l.j) e
    WHERE l.j IS NOT NULL AND e.key = 'Cq7rTy4BsMw' QUALIFY row_number() OVER (PARTITION BY l.event_id ORDER BY e.id DESC) = 1
),
statuses AS (
    SELECT v.patient_id, coalesce(c.new_value, v.value) AS patient_status FROM attribute_values v
    JOIN tracked_attributes a ON a.attribute_id = v.attribute_id LEFT JOIN {stream_patient_status} c ON c.patient_id = v.patient_id
    WHERE a.uid = 'Ps3tUw7YbNa'
)
SELECT w.patient_id, p.uid AS patient_uid, p.org_unit_uid, s.patient_status, m.event_id AS visit_id, m.due_at,
       l.occurred_at AS last_call_at, r.result AS last_call_result,
       (SELECT count(*) FROM calls c WHERE c.patient_id = w.patient_id AND c.occurred_at::DATE > m.due_at::DATE) AS calls_since_due
FROM {maintain_working_list} w LEFT JOIN patients p ON p.patient_id = w.patient_id LEFT JOIN statuses s ON s.patient_id = w.patient_id
LEFT JOIN missed m ON m.patient_id = w.patient_id LEFT JOIN last_call l ON l.patient_id = w.patient_id LEFT JOIN results r ON r.event_id = l.event_id
WHERE w.value = 'OVERDUE_PENDING_CALL'
