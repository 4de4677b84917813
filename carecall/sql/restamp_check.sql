-- Single step per matched call against the stamp its visit carries in the snapshot.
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
element AS (
    SELECT event_id, key, v AS value FROM entries
),
visits AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Vb7nQe2RtLk'
),
calls AS (
    SELECT e.* FROM tracker_events e JOIN program_stages s ON e.stage_id = s.stage_id WHERE s.uid = 'Cr4mZp8WsYd'
),
matched AS (
    SELECT c.event_id AS call_id, c.enrollment_id, c.occurred_at AS call_at,
           (SELECT v.event_id FROM visits v
            WHERE v.enrollment_id = c.enrollment_id AND v.status = 'SCHEDULE' AND NOT v.deleted
              AND CAST(v.due_at AS DATE) < CAST(c.occurred_at AS DATE)
            ORDER BY v.due_at DESC, v.event_id DESC LIMIT 1) AS visit_id
    FROM calls c
),
stamps AS (
    SELECT v.event_id AS visit_id, el.value AS stamp_value,
           CASE WHEN regexp_matches(el.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$')
                THEN TRY_CAST(substr(el.value, 1, 10) AS DATE) END AS stamp_day, TRUE AS has_stamp
    FROM visits v JOIN element el ON el.event_id = v.event_id AND el.key = 'Fc6dLq2NzKe'
)
SELECT m.call_id, m.visit_id, s.stamp_value,
       CASE WHEN s.has_stamp IS NULL THEN TRUE
            WHEN s.stamp_value IS NULL THEN FALSE
            WHEN s.stamp_day IS NULL THEN NULL
            ELSE CAST(m.call_at AS DATE) < s.stamp_day
                 OR year(m.call_at) * 12 + month(m.call_at) > year(s.stamp_day) * 12 + month(s.stamp_day) END AS restamp
FROM matched m LEFT JOIN stamps s ON s.visit_id = m.visit_id WHERE m.visit_id IS NOT NULL
