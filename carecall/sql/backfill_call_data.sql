-- The history backfill: every OVERDUE event normalised, attended visits enriched.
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
attended AS (
    SELECT event_id AS visit_id, enrollment_id, occurred_at AS visit_at FROM visits
    WHERE status IN ('ACTIVE', 'COMPLETED') AND occurred_at IS NOT NULL
),
prev AS (
    SELECT a.*, (SELECT max(v.occurred_at) FROM visits v
                 WHERE v.enrollment_id = a.enrollment_id AND v.occurred_at < a.visit_at) AS previous_visit_at
    FROM attended a
),
in_interval AS (
    SELECT p.*, c.event_id AS call_id, c.occurred_at AS call_at, c.created_at AS call_created_at,
           c.updated_at AS call_updated_at, date_trunc('month', c.occurred_at) AS m
    FROM prev p JOIN calls c ON c.enrollment_id = p.enrollment_id
     AND c.occurred_at >= p.previous_visit_at AND c.occurred_at < p.visit_at
),
month_firsts AS (
    SELECT * FROM in_interval QUALIFY row_number() OVER (PARTITION BY visit_id, m ORDER BY call_at, call_id) = 1
),
winners AS (
    SELECT * FROM month_firsts QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY m DESC) = 1
),
usable AS (
    SELECT w.*, strftime(w.call_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(w.call_at) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(microsecond(w.call_at) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END AS first_call_date, strftime(w.call_created_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(w.call_created_at) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(microsecond(w.call_created_at) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END AS stamp_created,
           strftime(w.call_updated_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(w.call_updated_at) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(microsecond(w.call_updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END AS stamp_updated
    FROM winners w WHERE w.call_id IN (SELECT event_id FROM obj WHERE j IS NOT NULL)
),
changed_payload AS (
    SELECT uu.visit_id FROM usable uu
    WHERE EXISTS (SELECT 1 FROM entries ce LEFT JOIN entries ve ON ve.event_id = uu.visit_id AND ve.key = ce.key
                  WHERE ce.event_id = uu.call_id AND ce.key <> 'Fc6dLq2NzKe'
                    AND (ve.key IS NULL OR ve.v IS DISTINCT FROM ce.v OR ve.c IS DISTINCT FROM ce.c
                         OR ve.u IS DISTINCT FROM ce.u OR ve.p IS DISTINCT FROM ce.p))
       OR NOT EXISTS (SELECT 1 FROM entries ve WHERE ve.event_id = uu.visit_id AND ve.key = 'Fc6dLq2NzKe'
                        AND ve.v IS NOT DISTINCT FROM uu.first_call_date AND ve.c IS NOT DISTINCT FROM uu.stamp_created
                        AND ve.u IS NOT DISTINCT FROM uu.stamp_updated AND ve.p IS NOT DISTINCT FROM FALSE)
       OR uu.visit_id NOT IN (SELECT event_id FROM obj WHERE j IS NOT NULL)
),
scope AS (SELECT * FROM tracker_events),
rows AS (
    SELECT e.event_id, e.stage_id, CASE WHEN e.status = 'OVERDUE' THEN 'SCHEDULE' ELSE e.status END AS status,
           u.call_id, u.first_call_date,
           CASE WHEN u.call_id IS NOT NULL THEN
                list_sort(list_distinct(list_concat(
                    coalesce((SELECT list(key) FROM entries x WHERE x.event_id = e.event_id), []),
                    coalesce((SELECT list(key) FROM entries x WHERE x.event_id = u.call_id), []),
                    ['Fc6dLq2NzKe'])))
           ELSE coalesce(list_sort((SELECT list(key) FROM entries x WHERE x.event_id = e.event_id)), [])
           END AS data_keys,
           e.status = 'OVERDUE' OR e.event_id IN (SELECT visit_id FROM changed_payload) AS changed
    FROM scope e LEFT JOIN usable u ON u.visit_id = e.event_id
)
SELECT event_id, stage_id, status, call_id, first_call_date,
       data_keys
FROM rows WHERE changed
