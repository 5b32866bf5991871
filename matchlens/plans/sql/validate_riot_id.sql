-- Riot ID messages for name requests and roster change requests
WITH u AS (
  SELECT 'requests' AS source, request_id, game_name, tag_line FROM requests
  WHERE kind IN ('player_summaries', 'puuid_lookup')
  UNION ALL
  SELECT 'roster_changes', seq, game_name, tag_line FROM roster_changes)
SELECT source, request_id, list_filter([
    CASE WHEN game_name IS NULL OR regexp_full_match(game_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'GameName 不可為空' END,
    CASE WHEN tag_line IS NULL OR regexp_full_match(tag_line, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'TagLine 不可為空' END],
  lambda x: x IS NOT NULL) AS messages
FROM u
