-- The sweep's decision for every patient with a past-due enrollment.
WITH due AS (
    SELECT enrollment_id, max(due_at) AS latest_due_at
    FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
    HAVING max(due_at) < TIMESTAMP '2024-09-30 23:00:00' + INTERVAL 2 HOUR
),
wl AS (
    SELECT v.* FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
    WHERE a.uid = 'Wl5gHc1MxVr'
),
swept AS (SELECT DISTINCT n.patient_id FROM due d JOIN enrollments n ON n.enrollment_id = d.enrollment_id)
SELECT s.patient_id, CASE WHEN s.patient_id IN (SELECT patient_id FROM wl) THEN 'updated' ELSE 'skipped' END AS outcome
FROM swept s
