-- Each patient's list state beside what their events say.
WITH after_feed AS (
    SELECT e.*, s.uid AS stage, n.patient_id FROM {apply_event_changes} e
    JOIN program_stages s ON s.stage_id = e.stage_id JOIN enrollments n ON n.enrollment_id = e.enrollment_id
),
everyone AS (SELECT patient_id FROM enrollments UNION SELECT patient_id FROM {maintain_working_list}),
facts AS (
    SELECT o.patient_id, w.value,
           (SELECT coalesce(c.new_value, v.value) FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
            LEFT JOIN {stream_patient_status} c ON c.patient_id = v.patient_id WHERE a.uid = 'Ps3tUw7YbNa' AND v.patient_id = o.patient_id) AS patient_status,
           (SELECT max(due_at) FROM after_feed e WHERE e.patient_id = o.patient_id AND stage = 'Vb7nQe2RtLk' AND NOT deleted
             AND status IN ('SCHEDULE', 'OVERDUE') AND due_at::DATE < DATE '2025-01-01') AS due_at,
           (SELECT max(occurred_at) FROM after_feed e WHERE e.patient_id = o.patient_id AND stage = 'Vb7nQe2RtLk' AND NOT deleted
             AND status IN ('ACTIVE', 'COMPLETED')) AS last_visit_at
    FROM everyone o LEFT JOIN {maintain_working_list} w ON w.patient_id = o.patient_id
),
judged AS (
    SELECT f.*, coalesce(patient_status IN ('DIED', 'TRANSFER'), FALSE) AS gone, coalesce(last_visit_at::DATE >= due_at::DATE, FALSE) AS returned,
           EXISTS (SELECT 1 FROM after_feed c WHERE c.patient_id = f.patient_id AND stage = 'Cr4mZp8WsYd' AND c.occurred_at::DATE > f.due_at::DATE) AS called
    FROM facts f
),
named AS (
    SELECT *, CASE WHEN value = 'OVERDUE_PENDING_CALL' THEN CASE WHEN gone THEN 'left_care' WHEN due_at IS NULL THEN 'nothing_missed'
                                                                 WHEN returned THEN 'returned' END
                   WHEN due_at IS NOT NULL AND NOT returned AND NOT called AND NOT gone THEN 'not_listed' END AS problem
    FROM judged
)
SELECT patient_id, problem, value, patient_status, due_at, last_visit_at FROM named WHERE problem IS NOT NULL
