-- 'name#tag' per account observation, null parts printed empty
SELECT puuid, observed_at, coalesce(game_name, '') || '#' || coalesce(tag_line, '') AS riot_id FROM accounts
