-- Snapshot rows and committed changes whose enrollment or stage is unknown.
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
rows AS (
    SELECT 'snapshot' AS source, event_id, CAST(NULL AS BIGINT) AS seq, enrollment_id, stage_id FROM tracker_events
    UNION ALL
    SELECT 'feed', event_id, seq, enrollment_id, stage_id FROM clean
),
flagged AS (
    SELECT r.*, r.enrollment_id NOT IN (SELECT enrollment_id FROM enrollments) AS bad_enr,
           r.stage_id NOT IN (SELECT stage_id FROM program_stages) AS bad_stage
    FROM rows r
)
SELECT source, event_id, seq,
       CASE WHEN bad_enr AND bad_stage THEN 'unknown_enrollment_and_stage'
            WHEN bad_enr THEN 'unknown_enrollment' ELSE 'unknown_stage' END AS problem
FROM flagged WHERE bad_enr OR bad_stage
