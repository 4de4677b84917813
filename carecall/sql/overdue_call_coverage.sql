WITH v AS (
  SELECT e.* FROM tracker_events e JOIN program_stages s USING (stage_id) WHERE s.uid = 'Vb7nQe2RtLk'
), calls AS (
  SELECT e.* FROM tracker_events e JOIN program_stages s USING (stage_id)
  WHERE s.uid = 'Cr4mZp8WsYd' AND e.occurred_at IS NOT NULL
), overdue AS (
  SELECT v.event_id, v.enrollment_id, v.due_at,
    (SELECT min(n.occurred_at) FROM v n
     WHERE n.enrollment_id = v.enrollment_id AND n.occurred_at::date > v.due_at::date) AS next_at
  FROM v
  WHERE NOT v.deleted AND v.due_at::date < DATE '2024-09-30'
    AND (v.occurred_at::date > v.due_at::date
         OR (v.occurred_at IS NULL AND coalesce(v.status NOT IN ('ACTIVE', 'COMPLETED'), true)))
), ranked AS (
  SELECT o.event_id, row_number() OVER (PARTITION BY c.event_id ORDER BY o.due_at DESC, o.event_id DESC) AS n
  FROM calls c JOIN overdue o ON o.enrollment_id = c.enrollment_id
    AND o.due_at::date < c.occurred_at::date AND (o.next_at IS NULL OR o.next_at > c.occurred_at)
)
SELECT p.org_unit_uid, date_trunc('month', o.due_at)::date AS month, count(*) AS overdue_visits,
  count(*) FILTER (o.event_id IN (SELECT event_id FROM ranked WHERE n = 1)) AS called_visits,
  count(*) FILTER (o.event_id IN (SELECT event_id FROM ranked WHERE n = 1)) / count(*) AS coverage
FROM overdue o LEFT JOIN enrollments n USING (enrollment_id) LEFT JOIN patients p USING (patient_id)
GROUP BY ALL
