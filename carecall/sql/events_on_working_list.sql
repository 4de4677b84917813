-- Open events of patients who have a working-list row.
SELECT e.event_id, e.enrollment_id, n.patient_id, e.due_at
FROM tracker_events e JOIN enrollments n ON n.enrollment_id = e.enrollment_id
WHERE e.status IN ('SCHEDULE', 'OVERDUE')
  AND EXISTS (SELECT 1 FROM attribute_values v JOIN tracked_attributes a ON a.attribute_id = v.attribute_id
              WHERE a.uid = 'Wl5gHc1MxVr' AND v.patient_id = n.patient_id)
