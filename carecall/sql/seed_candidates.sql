-- Patients the first load would add.
WITH due AS (
    SELECT enrollment_id, max(due_at) AS latest_due_at
    FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
    HAVING max(due_at) < TIMESTAMP '2024-09-30 23:00:00' + INTERVAL 2 HOUR
),
wl AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Wl5gHc1MxVr'
),
cands AS (
    SELECT n.patient_id, max(d.latest_due_at) AS latest_due_at
    FROM due d JOIN enrollments n ON n.enrollment_id = d.enrollment_id WHERE n.status = 'ACTIVE'
    GROUP BY n.patient_id
)
SELECT c.patient_id, c.latest_due_at, EXISTS (SELECT 1 FROM wl w WHERE w.patient_id = c.patient_id) AS has_null_row
FROM cands c WHERE NOT EXISTS (SELECT 1 FROM wl w WHERE w.patient_id = c.patient_id AND w.value IS NOT NULL)
