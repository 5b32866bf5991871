-- stored timeline per valid timeline request
SELECT r.request_id, r.match_id, t.payload, t.match_id IS NOT NULL AS found
FROM requests r LEFT JOIN match_timelines t ON t.match_id = r.match_id
WHERE r.kind = 'match_timeline' AND r.match_id IS NOT NULL AND regexp_full_match(r.match_id, '[A-Z0-9]+_[0-9]+')
