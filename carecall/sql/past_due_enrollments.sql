-- Enrollments whose latest open due time is before 2024-09-30 23:00 plus two hours.
WITH due AS (
    SELECT enrollment_id, max(due_at) AS latest_due_at
    FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
)
SELECT d.enrollment_id, e.patient_id, e.status AS enrollment_status, d.latest_due_at
FROM due d LEFT JOIN enrollments e ON e.enrollment_id = d.enrollment_id
WHERE d.latest_due_at < TIMESTAMP '2024-09-30 23:00:00' + INTERVAL 2 HOUR
