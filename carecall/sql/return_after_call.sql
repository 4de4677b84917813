-- Waits from the first call after a visit to the next visit, and the product-limit estimate by a running product.
WITH past AS (
    SELECT e.*, s.uid AS stage FROM tracker_events e JOIN program_stages s ON s.stage_id = e.stage_id
    WHERE NOT e.deleted AND e.occurred_at < TIMESTAMP '2024-10-01 00:00:00'
),
visits AS (SELECT * FROM past WHERE stage = 'Vb7nQe2RtLk' AND status IN ('ACTIVE', 'COMPLETED')),
waits AS (
    SELECT c.event_id, c.occurred_at AS call_at,
           (SELECT min(v.occurred_at) FROM visits v WHERE v.enrollment_id = c.enrollment_id AND v.occurred_at > c.occurred_at) AS back_at
    FROM past c WHERE c.stage = 'Cr4mZp8WsYd'
    QUALIFY row_number() OVER (PARTITION BY c.enrollment_id, back_at ORDER BY c.occurred_at, c.event_id) = 1
),
lengths AS (
    SELECT o.call_result, date_diff('day', w.call_at::DATE, coalesce(w.back_at, TIMESTAMP '2024-10-01 00:00:00')::DATE)::INT AS days, w.back_at IS NOT NULL AS back
    FROM waits w JOIN {call_outcomes} o ON o.event_id = w.event_id
),
steps AS (
    SELECT r.call_result, r.days, count(*) FILTER (WHERE r.back) AS returned,
           (SELECT count(*) FROM lengths l WHERE l.call_result IS NOT DISTINCT FROM r.call_result AND l.days >= r.days) AS at_risk
    FROM lengths r GROUP BY r.call_result, r.days HAVING count(*) FILTER (WHERE r.back) > 0
)
SELECT call_result, days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY call_result ORDER BY days ROWS UNBOUNDED PRECEDING) AS share_returned
FROM steps
