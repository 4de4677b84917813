-- Events rendered as documents with sorted data values.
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
vals AS (
    SELECT event_id, list_sort(list(struct_pack(dataElement := key, value := v))) AS dv FROM entries GROUP BY event_id
)
SELECT t.event_id, s.uid AS program_stage, p.uid AS tracked_entity_instance, t.status,
       strftime(t.occurred_at, '%Y-%m-%d') AS event_date, strftime(t.due_at, '%Y-%m-%d') AS due_date,
       coalesce(v.dv, []) AS data_values
FROM tracker_events t LEFT JOIN program_stages s ON s.stage_id = t.stage_id
LEFT JOIN enrollments n ON n.enrollment_id = t.enrollment_id LEFT JOIN patients p ON p.patient_id = n.patient_id
LEFT JOIN vals v ON v.event_id = t.event_id
