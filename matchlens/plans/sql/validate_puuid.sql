-- puuid messages: blank, then format (78 ASCII letters, digits, '_' or '-')
SELECT request_id, list_filter([
    CASE WHEN puuid IS NULL OR regexp_full_match(puuid, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'puuid 不可為空' END,
    CASE WHEN puuid IS NOT NULL AND NOT regexp_full_match(puuid, '[A-Za-z0-9_-]{78}') THEN 'puuid 格式不正確' END],
  lambda x: x IS NOT NULL) AS messages
FROM requests WHERE kind IN ('match_ids', 'riot_id_lookup')
