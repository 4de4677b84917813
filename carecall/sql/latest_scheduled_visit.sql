-- Each enrollment's latest scheduled, undeleted visit due on a day before 2024-07-01.
WITH visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
)
SELECT enrollment_id, event_id AS visit_id, due_at FROM visits
WHERE status = 'SCHEDULE' AND NOT deleted AND CAST(due_at AS DATE) < DATE '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY due_at DESC, event_id DESC) = 1
