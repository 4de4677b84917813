-- One row per event and payload element (last copy of a repeated key).
WITH obj AS (
    SELECT event_id, CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END AS j
    FROM tracker_events
),
all_entries AS (
    SELECT o.event_id, e.key, e.value AS elem, e.id AS pos FROM obj o, json_each(o.j) e WHERE o.j IS NOT NULL
),
entries AS (
    SELECT event_id, key, elem FROM all_entries
    QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY pos DESC) = 1
),
element AS (
    SELECT event_id, key, json_extract_string(elem, '$.value') AS value FROM entries
)
SELECT t.event_id, t.stage_id, e.key AS data_element, json_extract_string(e.elem, '$.value') AS value,
       json_extract_string(e.elem, '$.created') AS created,
       json_extract_string(e.elem, '$.lastUpdated') AS last_updated,
       CAST(json_extract(e.elem, '$.providedElsewhere') AS BOOLEAN) AS provided_elsewhere
FROM entries e JOIN tracker_events t ON t.event_id = e.event_id
