-- members with the length of their puuid without trailing spaces
SELECT player_id, game_name, tag_line, CAST(length(rtrim(puuid, ' ')) AS INTEGER) AS puuid_length
FROM players ORDER BY player_id
