-- Per stage uid and data element: events carrying it and how many with a NULL value.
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
SELECT s.uid AS stage_uid, e.key AS data_element, count(*) AS events,
       count(*) FILTER (WHERE json_extract_string(e.elem, '$.value') IS NULL) AS null_values
FROM entries e JOIN tracker_events t ON t.event_id = e.event_id
LEFT JOIN program_stages s ON s.stage_id = t.stage_id
GROUP BY ALL
