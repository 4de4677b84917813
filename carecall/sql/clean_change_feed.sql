-- One row per committed change with its first delivery time and number of copies.
SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op, arg_min(old_status, captured_at) FILTER (WHERE old_status IS NOT NULL) AS old_status, arg_min(event_id, captured_at) FILTER (WHERE event_id IS NOT NULL) AS event_id,
       arg_min(stage_id, captured_at) FILTER (WHERE stage_id IS NOT NULL) AS stage_id, arg_min(status, captured_at) FILTER (WHERE status IS NOT NULL) AS status, min(captured_at) AS first_captured_at,
       count(*) AS copies
FROM event_changes GROUP BY seq
