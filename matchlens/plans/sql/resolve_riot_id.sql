-- puuid -> 'name#tag' of its latest observation, for valid Riot-ID lookups
WITH best AS (
  SELECT puuid, coalesce(game_name, '') || '#' || coalesce(tag_line, '') AS riot_id FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY observed_at DESC,
                                 game_name DESC NULLS LAST, tag_line DESC NULLS LAST) AS rn
    FROM accounts)
  WHERE rn = 1)
SELECT r.request_id, b.riot_id, b.riot_id IS NOT NULL AS found
FROM requests r LEFT JOIN best b ON r.puuid = b.puuid
WHERE r.kind = 'riot_id_lookup' AND r.puuid IS NOT NULL
  AND regexp_full_match(r.puuid, '[A-Za-z0-9_-]{78}')
