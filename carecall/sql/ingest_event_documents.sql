-- Accepted posted documents as event rows.
WITH docs AS (
    SELECT document_id, received_at, body,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM event_documents
),
fields AS (
    SELECT d.*, json_extract_string(j, '$.programStage') AS stage_uid,
           json_extract_string(j, '$.trackedEntityInstance') AS tei, json_extract_string(j, '$.status') AS status,
           json_extract_string(j, '$.eventDate') AS ed, coalesce(json_extract_string(j, '$.dueDate'),
                                                                 json_extract_string(j, '$.eventDate')) AS dd
    FROM docs d
),
typed AS (
    SELECT f.*,
           CASE WHEN regexp_matches(ed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)?$')
                 AND TRY_CAST(substr(ed, 1, 10) AS DATE) IS NOT NULL
                 AND (length(ed) = 10 OR (CAST(substr(ed, 12, 2) AS INT) < 24 AND CAST(substr(ed, 15, 2) AS INT) < 60
                                          AND CAST(substr(ed, 18, 2) AS INT) < 60))
                THEN CASE WHEN length(ed) = 10 THEN CAST(CAST(ed AS DATE) AS TIMESTAMP) ELSE CAST(ed AS TIMESTAMP) END
           END AS occurred_at,
           CASE WHEN regexp_matches(dd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)?$')
                 AND TRY_CAST(substr(dd, 1, 10) AS DATE) IS NOT NULL
                 AND (length(dd) = 10 OR (CAST(substr(dd, 12, 2) AS INT) < 24 AND CAST(substr(dd, 15, 2) AS INT) < 60
                                          AND CAST(substr(dd, 18, 2) AS INT) < 60))
                THEN CASE WHEN length(dd) = 10 THEN CAST(CAST(dd AS DATE) AS TIMESTAMP) ELSE CAST(dd AS TIMESTAMP) END
           END AS due_at
    FROM fields f
),
active AS (
    SELECT patient_id, enrollment_id FROM enrollments WHERE status = 'ACTIVE'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, enrollment_id DESC) = 1
),
checked AS (
    SELECT t.*, s.stage_id, p.patient_id, a.enrollment_id,
           CASE WHEN t.j IS NULL THEN 'malformed' WHEN s.stage_id IS NULL THEN 'unknown_stage'
                WHEN p.patient_id IS NULL THEN 'unknown_patient' WHEN a.enrollment_id IS NULL THEN 'no_active_enrollment'
                WHEN t.dd IS NULL OR t.due_at IS NULL OR (t.ed IS NOT NULL AND t.occurred_at IS NULL) THEN 'bad_date'
           END AS reason
    FROM typed t LEFT JOIN program_stages s ON s.uid = t.stage_uid LEFT JOIN patients p ON p.uid = t.tei
    LEFT JOIN active a ON a.patient_id = p.patient_id
),
final AS (
    SELECT c.*, CASE WHEN c.reason IS NULL AND row_number() OVER (PARTITION BY c.body, c.reason IS NULL
                                                                  ORDER BY c.received_at, c.document_id) > 1
                     THEN 'retry' ELSE c.reason END AS final_reason
    FROM checked c
),
accepted AS (SELECT * FROM final WHERE final_reason IS NULL),
dv AS (
    SELECT a.document_id, json_extract_string(e.value, '$.dataElement') AS k,
           json_extract_string(e.value, '$.value') AS v, e.id AS pos
    FROM accepted a, json_each(json_extract(a.j, '$.dataValues')) e
    WHERE json_extract_string(e.value, '$.dataElement') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.document_id, json_extract_string(e.value, '$.dataElement')
                               ORDER BY e.id DESC) = 1
),
maps AS (SELECT document_id, map_from_entries(list(struct_pack(k := k, v := v))) AS data_values FROM dv GROUP BY 1)
SELECT a.document_id,
       -a.document_id AS event_id,
       a.enrollment_id, a.stage_id, a.status, a.due_at, a.occurred_at, a.received_at AS created_at,
       a.received_at AS updated_at, FALSE AS deleted, coalesce(m.data_values, MAP {}) AS data_values
FROM accepted a LEFT JOIN maps m ON m.document_id = a.document_id
