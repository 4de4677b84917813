-- The events table without the events of the patients named in posted documents.
WITH uids AS (
    SELECT DISTINCT json_extract_string(body, '$.trackedEntityInstance') AS uid FROM event_documents
    WHERE json_valid(body) AND json_extract_string(body, '$.trackedEntityInstance') IS NOT NULL
)
SELECT * FROM tracker_events WHERE enrollment_id NOT IN (
    SELECT n.enrollment_id FROM enrollments n JOIN patients p ON p.patient_id = n.patient_id
    WHERE p.uid IN (SELECT uid FROM uids))
