-- Visits carrying a first-call stamp, with the stamp read as a day.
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
),
visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
stamps AS (
    SELECT v.event_id, v.status, el.value AS stamp_value,
           CASE WHEN regexp_matches(el.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$')
                THEN TRY_CAST(substr(el.value, 1, 10) AS DATE) END AS stamp_day
    FROM visits v JOIN element el ON el.event_id = v.event_id AND el.key = 'Fc6dLq2NzKe'
)
SELECT event_id, status, stamp_value, stamp_day, stamp_day IS NOT NULL AS valid FROM stamps
