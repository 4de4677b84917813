-- The call of each visit before and after the feed, each found among all calls between two visits.
WITH attributed AS (
    SELECT t.part, v.event_id AS visit_id, c.event_id AS call_id
    FROM (VALUES ('old'), ('new')) t(part)
    JOIN (SELECT 'old' AS part, * FROM tracker_events UNION ALL SELECT 'new', * FROM {apply_event_changes}) v ON v.part = t.part
    JOIN (SELECT 'old' AS part, * FROM tracker_events UNION ALL SELECT 'new', * FROM {apply_event_changes}) c
      ON c.part = v.part AND c.enrollment_id = v.enrollment_id AND c.occurred_at < v.occurred_at
    JOIN program_stages vs ON vs.stage_id = v.stage_id AND vs.uid = 'Vb7nQe2RtLk'
    JOIN program_stages cs ON cs.stage_id = c.stage_id AND cs.uid = 'Cr4mZp8WsYd'
    WHERE v.status IN ('ACTIVE', 'COMPLETED')
      AND c.occurred_at >= (SELECT max(p.occurred_at) FROM (SELECT 'old' AS part, * FROM tracker_events UNION ALL SELECT 'new', * FROM {apply_event_changes}) p
                            WHERE p.part = v.part AND p.enrollment_id = v.enrollment_id AND p.stage_id = v.stage_id AND p.occurred_at < v.occurred_at)
    QUALIFY row_number() OVER (PARTITION BY t.part, v.event_id ORDER BY date_trunc('month', c.occurred_at) DESC, c.occurred_at, c.event_id) = 1
)
SELECT coalesce(o.visit_id, n.visit_id) AS visit_id, e.enrollment_id, e.occurred_at AS visit_at, o.call_id AS old_call_id, n.call_id
FROM (SELECT * FROM attributed WHERE part = 'old') o FULL JOIN (SELECT * FROM attributed WHERE part = 'new') n ON n.visit_id = o.visit_id
LEFT JOIN {apply_event_changes} e ON e.event_id = coalesce(o.visit_id, n.visit_id)
WHERE o.call_id IS DISTINCT FROM n.call_id
