-- null puuids become '' and collide with each other
WITH b AS (SELECT player_id, coalesce(puuid, '') AS puuid, game_name, tag_line, puuid IS NULL AS backfilled FROM players)
SELECT player_id, puuid, game_name, tag_line, backfilled, count(*) OVER (PARTITION BY puuid) > 1 AS collides FROM b
