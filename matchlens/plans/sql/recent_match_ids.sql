-- a page of each valid match-list request: distinct ids, newest first, ties by id descending
WITH v AS (
  SELECT request_id, puuid, coalesce(count, 20) AS n FROM requests
  WHERE kind = 'match_ids' AND puuid IS NOT NULL AND regexp_full_match(puuid, '[A-Za-z0-9_-]{78}')
    AND coalesce(count, 20) BETWEEN 20 AND 50),
li AS (SELECT puuid, match_id, max(game_start_ms) AS game_start_ms FROM match_index GROUP BY puuid, match_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY game_start_ms DESC, match_id DESC) AS rank FROM li)
SELECT v.request_id, CAST(r.rank AS INTEGER) AS rank, r.match_id, r.game_start_ms
FROM v JOIN ranked r ON r.puuid = v.puuid AND r.rank <= v.n
