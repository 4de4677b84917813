-- Events whose payload is NULL or not a JSON object.
SELECT event_id, stage_id, CASE WHEN data IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM tracker_events
WHERE data IS NULL OR NOT json_valid(data) OR (CASE WHEN json_valid(data) THEN json_type(data) END) <> 'OBJECT'
