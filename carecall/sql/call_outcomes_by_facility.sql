-- Monthly overdue-call funnel per facility: each call looks up the latest visit due before its day.
WITH calls AS (
    SELECT o.*, date_trunc('month', o.occurred_at)::DATE AS month, n.patient_id, p.org_unit_uid,
           (SELECT CASE WHEN v.status IN ('ACTIVE', 'COMPLETED') THEN coalesce(v.occurred_at > o.occurred_at, TRUE) ELSE TRUE END
            FROM tracker_events v JOIN program_stages s ON s.stage_id = v.stage_id
            WHERE s.uid = 'Vb7nQe2RtLk' AND v.enrollment_id = o.enrollment_id AND NOT v.deleted AND v.due_at::DATE < o.occurred_at::DATE
            ORDER BY v.due_at DESC, v.event_id DESC LIMIT 1) AS missed
    FROM {call_outcomes} o LEFT JOIN enrollments n ON n.enrollment_id = o.enrollment_id LEFT JOIN patients p ON p.patient_id = n.patient_id
    WHERE o.occurred_at IS NOT NULL
),
back AS (SELECT DISTINCT call_id FROM {visit_call_attribution})
SELECT org_unit_uid, month, count(*) AS calls, count(*) FILTER (WHERE missed) AS reached_overdue,
       count(*) FILTER (WHERE call_result = 'AGREE_TO_VISIT') AS agreed, count(*) FILTER (WHERE call_result = 'REMIND_TO_CALL') AS reminded,
       count(*) FILTER (WHERE call_result = 'REMOVE_FROM_OVERDUE') AS removed,
       count(DISTINCT coalesce(patient_id, -1)) FILTER (WHERE event_id IN (SELECT call_id FROM back)) AS returned
FROM calls GROUP BY ALL
