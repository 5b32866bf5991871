-- one row per (puuid, match_id) with first and last listing and distinct listing times
SELECT puuid, match_id, max(game_start_ms) AS game_start_ms, min(listed_at) AS first_listed,
       max(listed_at) AS last_listed, count(DISTINCT listed_at) AS listings
FROM match_index GROUP BY puuid, match_id
