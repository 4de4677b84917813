-- Patient status from removal calls inserted on the feed (highest seq per patient wins).
WITH clean AS (
    SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op,
           arg_min(enrollment_id, captured_at) FILTER (WHERE enrollment_id IS NOT NULL) AS enrollment_id,
           arg_min(stage_id, captured_at) FILTER (WHERE stage_id IS NOT NULL) AS stage_id,
           arg_min(data, captured_at) FILTER (WHERE data IS NOT NULL) AS data
    FROM event_changes GROUP BY seq
),
obj AS (
    SELECT c.seq, c.enrollment_id, CASE WHEN json_valid(c.data) THEN CASE WHEN json_type(c.data) = 'OBJECT' THEN c.data END END AS j
    FROM clean c JOIN program_stages s ON s.stage_id = c.stage_id WHERE s.uid = 'Cr4mZp8WsYd' AND c.op = 'INSERT'
),
entries AS (
    SELECT o.seq, e.key, json_extract_string(e.value, '$.value') AS v FROM obj o, json_each(o.j) e WHERE o.j IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.seq, e.key ORDER BY e.id DESC) = 1
),
mapped AS (
    SELECT o.seq, n.patient_id,
           CASE WHEN m.v = 'DIED' THEN 'DIED'
                WHEN m.v IN ('TRANSFERRED_TO_PRIVATE_PRACTITIONER', 'TRANSFERRED_TO_ANOTHER_FACILITY', 'MOVED')
                THEN 'TRANSFER' END AS status
    FROM obj o JOIN entries r ON r.seq = o.seq AND r.key = 'Cq7rTy4BsMw' AND r.v = 'REMOVE_FROM_OVERDUE'
    JOIN entries m ON m.seq = o.seq AND m.key = 'Rm3pXv9GjHa'
    JOIN enrollments n ON n.enrollment_id = o.enrollment_id
),
last AS (SELECT patient_id, arg_max(status, seq) AS status FROM mapped WHERE status IS NOT NULL GROUP BY patient_id),
rows AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Ps3tUw7YbNa'
)
SELECT r.patient_id, r.value AS old_value, l.status AS new_value FROM rows r JOIN last l ON l.patient_id = r.patient_id
