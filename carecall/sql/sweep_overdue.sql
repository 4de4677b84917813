-- Listed patients with a past-due enrollment reset to OVERDUE_PENDING_CALL.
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
SELECT w.patient_id, w.value AS old_value, 'OVERDUE_PENDING_CALL' AS value,
       TIMESTAMP '2024-09-30 23:00:00' AS updated_at, 'trigger' AS stored_by
FROM wl w JOIN swept s ON s.patient_id = w.patient_id
