-- Each patient's status row set from their last mapped removal call in arrival order.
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
removals AS (
    SELECT c.event_id AS call_id, c.enrollment_id, c.created_at,
           CASE WHEN m.value = 'DIED' THEN 'DIED'
                WHEN m.value IN ('TRANSFERRED_TO_PRIVATE_PRACTITIONER', 'TRANSFERRED_TO_ANOTHER_FACILITY', 'MOVED')
                THEN 'TRANSFER' END AS mapped_status
    FROM calls c
    JOIN element r ON r.event_id = c.event_id AND r.key = 'Cq7rTy4BsMw' AND r.value = 'REMOVE_FROM_OVERDUE'
    LEFT JOIN element m ON m.event_id = c.event_id AND m.key = 'Rm3pXv9GjHa'
),
status_rows AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Ps3tUw7YbNa'
),
last_call AS (
    SELECT n.patient_id, r.mapped_status FROM removals r JOIN enrollments n ON n.enrollment_id = r.enrollment_id
    WHERE r.mapped_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n.patient_id
                               ORDER BY r.created_at IS NULL DESC, r.created_at DESC, r.call_id DESC) = 1
)
SELECT s.patient_id, s.value AS old_value, l.mapped_status AS new_value
FROM status_rows s JOIN last_call l ON l.patient_id = s.patient_id
