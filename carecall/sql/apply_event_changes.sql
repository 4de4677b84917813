-- The snapshot with each event's highest-seq row image upserted.
WITH clean AS (
    SELECT seq, arg_min(op, captured_at) FILTER (WHERE op IS NOT NULL) AS op,
           arg_min(old_status, captured_at) FILTER (WHERE old_status IS NOT NULL) AS old_status,
           arg_min(event_id, captured_at) FILTER (WHERE event_id IS NOT NULL) AS event_id,
           arg_min(enrollment_id, captured_at) FILTER (WHERE enrollment_id IS NOT NULL) AS enrollment_id,
           arg_min(stage_id, captured_at) FILTER (WHERE stage_id IS NOT NULL) AS stage_id,
           arg_min(status, captured_at) FILTER (WHERE status IS NOT NULL) AS status,
           arg_min(due_at, captured_at) FILTER (WHERE due_at IS NOT NULL) AS due_at,
           arg_min(occurred_at, captured_at) FILTER (WHERE occurred_at IS NOT NULL) AS occurred_at,
           arg_min(created_at, captured_at) FILTER (WHERE created_at IS NOT NULL) AS created_at,
           arg_min(updated_at, captured_at) FILTER (WHERE updated_at IS NOT NULL) AS updated_at,
           arg_min(deleted, captured_at) FILTER (WHERE deleted IS NOT NULL) AS deleted,
           arg_min(data, captured_at) FILTER (WHERE data IS NOT NULL) AS data,
           min(captured_at) AS captured_at
    FROM event_changes GROUP BY seq
),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1)
SELECT event_id, enrollment_id, stage_id, status, due_at, occurred_at, created_at, updated_at, deleted, data
FROM tracker_events WHERE event_id NOT IN (SELECT event_id FROM latest)
UNION ALL
SELECT event_id, enrollment_id, stage_id, status, due_at, occurred_at, created_at, updated_at, deleted, data
FROM latest
