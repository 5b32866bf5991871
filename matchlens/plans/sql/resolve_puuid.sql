-- (name, tag) -> puuid: latest observation per case-insensitive, trailing-space-insensitive key
WITH best AS (
  SELECT nk, tk, puuid FROM (
    SELECT lower(rtrim(game_name, ' ')) AS nk, lower(rtrim(tag_line, ' ')) AS tk, puuid,
           row_number() OVER (PARTITION BY lower(rtrim(game_name, ' ')), lower(rtrim(tag_line, ' '))
                              ORDER BY observed_at DESC, puuid ASC) AS rn
    FROM accounts WHERE game_name IS NOT NULL AND tag_line IS NOT NULL)
  WHERE rn = 1)
SELECT r.request_id, b.puuid, b.puuid IS NOT NULL AS found
FROM requests r
LEFT JOIN best b ON lower(rtrim(r.game_name, ' ')) = b.nk AND lower(rtrim(r.tag_line, ' ')) = b.tk
WHERE r.kind IN ('puuid_lookup', 'player_summaries')
