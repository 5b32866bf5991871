-- first element of each version listing; empty or null lists are errors
SELECT listing_id, CASE WHEN len(versions) > 0 THEN versions[1] END AS latest_version,
       coalesce(len(versions), 0) = 0 AS error
FROM static_versions
