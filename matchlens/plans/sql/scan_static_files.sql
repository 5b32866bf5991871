-- latest fetch with content per (version, lang, file_name)
SELECT version, lang, file_name, content, content IS NOT NULL AS found FROM (
  SELECT *, row_number() OVER (PARTITION BY version, lang, file_name
                               ORDER BY content IS NOT NULL DESC, fetched_at DESC) AS rn
  FROM static_files) WHERE rn = 1
