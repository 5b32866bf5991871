-- which of the four files each landed (version, lang) could refresh, in file order
WITH found AS (
  SELECT version, lang, list(DISTINCT file_name) FILTER (WHERE content IS NOT NULL) AS files
  FROM static_files GROUP BY version, lang),
r AS (
  SELECT version, lang,
    list_filter(['champion.json', 'item.json', 'summoner.json', 'runesReforged.json'],
                lambda f: list_contains(coalesce(files, []), f)) AS success_files,
    list_filter(['champion.json', 'item.json', 'summoner.json', 'runesReforged.json'],
                lambda f: NOT list_contains(coalesce(files, []), f)) AS failed_files
  FROM found)
SELECT version, lang, len(success_files) AS success_count, len(failed_files) AS failed_count,
  success_files, failed_files,
  CASE WHEN len(failed_files) = 0 THEN 200 WHEN len(success_files) = 0 THEN 502 ELSE 207 END AS status
FROM r
