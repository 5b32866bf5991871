-- effective count (default 20) and its range message
SELECT request_id, CAST(coalesce(count, 20) AS INTEGER) AS effective_count,
       CASE WHEN coalesce(count, 20) BETWEEN 20 AND 50 THEN []::VARCHAR[]
            ELSE ['Count must be between 20 and 50.'] END AS messages
FROM requests WHERE kind IN ('player_summaries', 'match_ids')
