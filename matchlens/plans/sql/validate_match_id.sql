-- match id messages: blank, then format (upper-case letters or digits, '_', digits)
SELECT request_id, list_filter([
    CASE WHEN match_id IS NULL OR regexp_full_match(match_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'MatchId 不可為空' END,
    CASE WHEN match_id IS NOT NULL AND NOT regexp_full_match(match_id, '[A-Z0-9]+_[0-9]+') THEN 'MatchIds 格式不正確' END],
  lambda x: x IS NOT NULL) AS messages
FROM requests WHERE kind IN ('match_document', 'match_timeline')
