-- Events joined to their enrollment and patient.
SELECT e.event_id, e.enrollment_id, n.patient_id, p.uid AS patient_uid, n.status AS enrollment_status,
       n.created_at AS enrollment_created_at
FROM tracker_events e JOIN enrollments n ON n.enrollment_id = e.enrollment_id
JOIN patients p ON p.patient_id = n.patient_id
