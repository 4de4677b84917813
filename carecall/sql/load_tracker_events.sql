-- Events whose payload is a JSON object, with the payload typed as a map.
WITH obj AS (
    SELECT event_id, CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END AS j
    FROM tracker_events
),
all_entries AS (
    SELECT o.event_id, e.key, e.value AS elem, e.id AS pos FROM obj o, json_each(o.j) e WHERE o.j IS NOT NULL
),
entries AS (
    SELECT event_id, key, elem,
           json_extract_string(elem, '$.value') AS v, json_extract_string(elem, '$.created') AS c,
           json_extract_string(elem, '$.lastUpdated') AS u,
           CAST(json_extract(elem, '$.providedElsewhere') AS BOOLEAN) AS p
    FROM all_entries
    QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY pos DESC) = 1
),
maps AS (
    SELECT event_id, map_from_entries(list(struct_pack(k := key, v := struct_pack(
               value := v, created := c, lastUpdated := u, providedElsewhere := p)))) AS m, count(*) AS n
    FROM entries GROUP BY event_id
)
SELECT t.event_id, t.enrollment_id, t.stage_id, t.status, t.due_at, t.occurred_at, t.created_at, t.updated_at,
       t.deleted, coalesce(m.m, MAP {}) AS data, CAST(coalesce(m.n, 0) AS INTEGER) AS n_elements
FROM tracker_events t JOIN obj o ON o.event_id = t.event_id AND o.j IS NOT NULL
LEFT JOIN maps m ON m.event_id = t.event_id
