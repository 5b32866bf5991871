-- stored puuid against the account the member's Riot ID resolves to
WITH best AS (
  SELECT nk, tk, puuid FROM (
    SELECT lower(rtrim(game_name, ' ')) AS nk, lower(rtrim(tag_line, ' ')) AS tk, puuid,
           row_number() OVER (PARTITION BY lower(rtrim(game_name, ' ')), lower(rtrim(tag_line, ' '))
                              ORDER BY observed_at DESC, puuid ASC) AS rn
    FROM accounts WHERE game_name IS NOT NULL AND tag_line IS NOT NULL)
  WHERE rn = 1)
SELECT p.player_id, p.puuid AS stored_puuid, b.puuid AS resolved_puuid,
  CASE WHEN b.puuid IS NULL THEN 'unresolved' WHEN b.puuid = p.puuid THEN 'same' ELSE 'changed' END AS status
FROM players p LEFT JOIN best b ON lower(rtrim(p.game_name, ' ')) = b.nk AND lower(rtrim(p.tag_line, ' ')) = b.tk
