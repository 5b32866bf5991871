-- roster members as stored
SELECT player_id, game_name, tag_line FROM players
