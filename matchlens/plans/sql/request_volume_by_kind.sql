-- daily (Taipei) request volume per kind, valid and rejected, distinct players
WITH c AS (
  SELECT *,
    game_name IS NULL OR regexp_full_match(game_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS name_blank,
    tag_line IS NULL OR regexp_full_match(tag_line, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS tag_blank,
    puuid IS NULL OR NOT regexp_full_match(puuid, '[A-Za-z0-9_-]{78}') AS puuid_bad,
    match_id IS NULL OR NOT regexp_full_match(match_id, '[A-Z0-9]+_[0-9]+') AS match_bad,
    coalesce(count, 20) NOT BETWEEN 20 AND 50 AS count_bad
  FROM requests),
v AS (
  SELECT *, CASE kind
      WHEN 'player_summaries' THEN NOT (name_blank OR tag_blank OR count_bad)
      WHEN 'match_ids' THEN NOT (puuid_bad OR count_bad)
      WHEN 'puuid_lookup' THEN NOT (name_blank OR tag_blank)
      WHEN 'riot_id_lookup' THEN NOT puuid_bad
      WHEN 'match_document' THEN NOT match_bad
      WHEN 'match_timeline' THEN NOT match_bad
      ELSE false END AS valid,
    CASE WHEN kind IN ('player_summaries', 'puuid_lookup') AND game_name IS NOT NULL AND tag_line IS NOT NULL
           THEN lower(rtrim(game_name, ' ')) || '#' || lower(rtrim(tag_line, ' '))
         WHEN kind IN ('match_ids', 'riot_id_lookup') THEN puuid END AS player
  FROM c)
SELECT CAST(timezone('Asia/Taipei', timezone('UTC', requested_at)) AS DATE) AS day, kind,
  count(*) AS requests, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS rejected,
  count(DISTINCT player) AS distinct_players
FROM v GROUP BY ALL
