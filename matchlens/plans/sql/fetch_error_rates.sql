-- upstream outcomes per UTC hour and endpoint family
WITH f AS (
  SELECT date_trunc('hour', logged_at) AS hour,
    CASE WHEN starts_with(path, '/riot/account/') THEN 'account' WHEN ends_with(path, '/timeline') THEN 'timeline'
         WHEN contains(path, '/by-puuid/') THEN 'match_ids' ELSE 'match' END AS endpoint,
    upstream_status AS s FROM fetch_log)
SELECT hour, endpoint, count(*) AS calls,
  count(*) FILTER (WHERE s BETWEEN 200 AND 299) AS ok, count(*) FILTER (WHERE s = 429) AS throttled,
  count(*) FILTER (WHERE s = 404) AS not_found, count(*) FILTER (WHERE s BETWEEN 500 AND 599) AS server,
  count(*) FILTER (WHERE s IS NULL) AS no_status,
  (count(*) - count(*) FILTER (WHERE s BETWEEN 200 AND 299)) / count(*) AS error_rate
FROM f GROUP BY hour, endpoint
