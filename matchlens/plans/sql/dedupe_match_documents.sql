-- one current fetch per match id, with copy counts
WITH k AS (
  SELECT match_id, payload, fetched_at, row_number() OVER (
    PARTITION BY match_id ORDER BY payload IS NOT NULL DESC, fetched_at DESC) AS rn
  FROM match_documents),
c AS (SELECT match_id, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads
      FROM match_documents GROUP BY match_id)
SELECT k.match_id, k.payload, k.fetched_at, c.copies, c.distinct_payloads
FROM k JOIN c USING (match_id) WHERE k.rn = 1
