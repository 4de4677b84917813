WITH c AS (
  -- Copies of a change may lack fields that another copy has.
  SELECT seq, max(op) AS op, max(event_id) AS event_id, max(old_status) AS old_status, max(status) AS status
  FROM event_changes GROUP BY seq
), k AS (
  SELECT c.*,
    (SELECT max(p.seq) FROM c p WHERE p.event_id = c.event_id AND p.seq < c.seq) AS prev_seq,
    EXISTS (SELECT 1 FROM tracker_events e WHERE e.event_id = c.event_id) AS in_snapshot
  FROM c
), s AS (
  SELECT k.*, prev_seq IS NOT NULL OR in_snapshot AS known,
    CASE WHEN prev_seq IS NOT NULL THEN (SELECT max(p.status) FROM c p WHERE p.seq = k.prev_seq)
         ELSE (SELECT max(e.status) FROM tracker_events e WHERE e.event_id = k.event_id) END AS known_status
  FROM k
), r AS (
  SELECT seq, event_id,
    CASE WHEN op = 'INSERT' AND known THEN 'known_event'
         WHEN op = 'UPDATE' AND NOT known THEN 'unknown_event'
         WHEN op = 'UPDATE' AND old_status IS DISTINCT FROM known_status THEN 'status_gap' END AS problem,
    old_status, known_status
  FROM s
)
SELECT * FROM r WHERE problem IS NOT NULL
