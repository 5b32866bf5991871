-- required columns that are null and text over its limit, counted in UTF-16 code units
WITH p AS (
  SELECT CAST(player_id AS VARCHAR) AS row_key, c.* FROM players,
  LATERAL (VALUES
    ('puuid', puuid IS NULL, length(puuid) + length(regexp_replace(puuid, '[\x{0}-\x{FFFF}]', '', 'g')), 78),
    ('game_name', game_name IS NULL, length(game_name) + length(regexp_replace(game_name, '[\x{0}-\x{FFFF}]', '', 'g')), 30),
    ('tag_line', tag_line IS NULL, length(tag_line) + length(regexp_replace(tag_line, '[\x{0}-\x{FFFF}]', '', 'g')), 10),
    ('created_at', created_at IS NULL, NULL, NULL),
    ('updated_at', updated_at IS NULL, NULL, NULL)) AS c(column_name, is_null, len, lim)),
q AS (
  SELECT CAST(queue_id AS VARCHAR) AS row_key, c.* FROM queue_definitions,
  LATERAL (VALUES
    ('name', name IS NULL, length(name) + length(regexp_replace(name, '[\x{0}-\x{FFFF}]', '', 'g')), 50, true),
    ('description', false, length(description) + length(regexp_replace(description, '[\x{0}-\x{FFFF}]', '', 'g')), 255, false))
    AS c(column_name, is_null, len, lim, required))
SELECT 'players' AS table_name, row_key, column_name, 'required' AS violation, CAST(NULL AS INTEGER) AS length
FROM p WHERE is_null
UNION ALL
SELECT 'players', row_key, column_name, 'max_length', CAST(len AS INTEGER) FROM p WHERE len > lim
UNION ALL
SELECT 'queue_definitions', row_key, column_name, 'required', CAST(NULL AS INTEGER) FROM q WHERE required AND is_null
UNION ALL
SELECT 'queue_definitions', row_key, column_name, 'max_length', CAST(len AS INTEGER) FROM q WHERE len > lim
