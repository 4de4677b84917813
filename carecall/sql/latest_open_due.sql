-- Latest open due time and open-event count per enrollment.
SELECT enrollment_id, max(due_at) AS latest_due_at, count(*) AS open_events
FROM tracker_events WHERE status IN ('SCHEDULE', 'OVERDUE') GROUP BY enrollment_id
