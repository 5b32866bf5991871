-- key values held by more than one row
SELECT 'players_pk' AS "constraint", CAST(player_id AS VARCHAR) AS key, count(*) AS rows
FROM players WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1
UNION ALL
SELECT 'players_puuid', puuid, count(*) FROM players WHERE puuid IS NOT NULL GROUP BY puuid HAVING count(*) > 1
UNION ALL
SELECT 'players_riot_id', lower(rtrim(game_name, ' ')) || '#' || lower(rtrim(tag_line, ' ')), count(*)
FROM players WHERE game_name IS NOT NULL AND tag_line IS NOT NULL
GROUP BY lower(rtrim(game_name, ' ')) || '#' || lower(rtrim(tag_line, ' ')) HAVING count(*) > 1
UNION ALL
SELECT 'queues_pk', CAST(queue_id AS VARCHAR), count(*) FROM queue_definitions
WHERE queue_id IS NOT NULL GROUP BY queue_id HAVING count(*) > 1
