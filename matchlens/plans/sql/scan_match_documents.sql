-- latest non-null document per valid document request
WITH d AS (
  SELECT match_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) AS rn
    FROM match_documents WHERE payload IS NOT NULL) WHERE rn = 1)
SELECT r.request_id, r.match_id, d.payload, d.payload IS NOT NULL AS found
FROM requests r LEFT JOIN d ON d.match_id = r.match_id
WHERE r.kind = 'match_document' AND r.match_id IS NOT NULL AND regexp_full_match(r.match_id, '[A-Z0-9]+_[0-9]+')
