-- Events of the patients named in posted documents.
WITH uids AS (
    SELECT DISTINCT json_extract_string(body, '$.trackedEntityInstance') AS uid FROM event_documents
    WHERE json_valid(body) AND json_extract_string(body, '$.trackedEntityInstance') IS NOT NULL
)
SELECT e.event_id, p.uid AS patient_uid, e.enrollment_id, e.stage_id, e.status, e.due_at, e.occurred_at, e.deleted
FROM tracker_events e JOIN enrollments n ON n.enrollment_id = e.enrollment_id
JOIN patients p ON p.patient_id = n.patient_id WHERE p.uid IN (SELECT uid FROM uids)
