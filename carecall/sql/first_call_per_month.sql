-- Earliest call per enrollment and calendar month.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
ranked AS (
    SELECT enrollment_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month, event_id AS call_id,
           occurred_at AS call_at,
           count(*) OVER (PARTITION BY enrollment_id, date_trunc('month', occurred_at)) AS calls,
           row_number() OVER (PARTITION BY enrollment_id, date_trunc('month', occurred_at)
                              ORDER BY occurred_at, event_id) AS rn
    FROM calls WHERE occurred_at IS NOT NULL
)
SELECT enrollment_id, month, call_id, call_at, calls FROM ranked WHERE rn = 1
