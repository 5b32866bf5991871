-- ids the team run needs (ten newest per resolved member) with no non-null landed document
WITH best AS (
  SELECT nk, tk, puuid FROM (
    SELECT lower(rtrim(game_name, ' ')) AS nk, lower(rtrim(tag_line, ' ')) AS tk, puuid,
           row_number() OVER (PARTITION BY lower(rtrim(game_name, ' ')), lower(rtrim(tag_line, ' '))
                              ORDER BY observed_at DESC, puuid ASC) AS rn
    FROM accounts WHERE game_name IS NOT NULL AND tag_line IS NOT NULL)
  WHERE rn = 1),
members AS (
  SELECT p.player_id, b.puuid FROM players p
  JOIN best b ON lower(rtrim(p.game_name, ' ')) = b.nk AND lower(rtrim(p.tag_line, ' ')) = b.tk),
li AS (SELECT puuid, match_id, max(game_start_ms) AS ms FROM match_index GROUP BY puuid, match_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY ms DESC, match_id DESC) AS rank FROM li),
wanted AS (SELECT m.player_id, r.match_id FROM members m JOIN ranked r ON r.puuid = m.puuid AND r.rank <= 10)
SELECT match_id, count(DISTINCT player_id) AS wanted_by FROM wanted
WHERE match_id NOT IN (SELECT match_id FROM match_documents WHERE payload IS NOT NULL)
GROUP BY match_id
