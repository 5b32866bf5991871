-- per-kind rule sets as field -> messages maps; valid when the map is empty
WITH m AS (
  SELECT request_id, kind,
    CASE WHEN game_name IS NULL OR regexp_full_match(game_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ['GameName 不可為空'] ELSE [] END AS gn,
    CASE WHEN tag_line IS NULL OR regexp_full_match(tag_line, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN ['TagLine 不可為空'] ELSE [] END AS tl,
    list_filter([
      CASE WHEN puuid IS NULL OR regexp_full_match(puuid, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'puuid 不可為空' END,
      CASE WHEN puuid IS NOT NULL AND NOT regexp_full_match(puuid, '[A-Za-z0-9_-]{78}') THEN 'puuid 格式不正確' END],
      lambda x: x IS NOT NULL) AS pu,
    list_filter([
      CASE WHEN match_id IS NULL OR regexp_full_match(match_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'MatchId 不可為空' END,
      CASE WHEN match_id IS NOT NULL AND NOT regexp_full_match(match_id, '[A-Z0-9]+_[0-9]+') THEN 'MatchIds 格式不正確' END],
      lambda x: x IS NOT NULL) AS mi,
    CASE WHEN coalesce(count, 20) BETWEEN 20 AND 50 THEN [] ELSE ['Count must be between 20 and 50.'] END AS co
  FROM requests),
e AS (
  SELECT request_id, kind, CASE kind
      WHEN 'player_summaries' THEN [{'k': 'GameName', 'v': gn}, {'k': 'TagLine', 'v': tl}, {'k': 'Count', 'v': co}]
      WHEN 'match_ids' THEN [{'k': 'Puuid', 'v': pu}, {'k': 'Count', 'v': co}]
      WHEN 'puuid_lookup' THEN [{'k': 'GameName', 'v': gn}, {'k': 'TagLine', 'v': tl}]
      WHEN 'riot_id_lookup' THEN [{'k': 'Puuid', 'v': pu}]
      WHEN 'match_document' THEN [{'k': 'MatchId', 'v': mi}]
      WHEN 'match_timeline' THEN [{'k': 'MatchId', 'v': mi}]
      ELSE [{'k': 'Kind', 'v': ['unknown kind']}] END AS entries
  FROM m)
SELECT request_id, kind, len(list_filter(entries, lambda x: len(x.v) > 0)) = 0 AS valid,
  map_from_entries(list_transform(list_filter(entries, lambda x: len(x.v) > 0), lambda x: {'key': x.k, 'value': x.v})) AS errors
FROM e
