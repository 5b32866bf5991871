-- failed upstream calls with the response status, title, detail and log level
SELECT request_id, logged_at, path, upstream_status,
  CASE upstream_status WHEN 429 THEN 429 WHEN 400 THEN 400 WHEN 404 THEN 404 ELSE 500 END AS status,
  CASE upstream_status WHEN 429 THEN 'Too Many Requests' WHEN 400 THEN 'Bad Request'
       WHEN 404 THEN 'Player not found' ELSE 'Server error' END AS title,
  CASE upstream_status WHEN 429 THEN '查詢過快，請稍後再試試看!' WHEN 400 THEN '請求參數格式不正確，請確認輸入內容'
       WHEN 404 THEN '找不到玩家，請確認輸入的名稱與 TagLine 是否正確' ELSE '系統發生未預期的錯誤' END AS detail,
  CASE upstream_status WHEN 429 THEN 'Warning' WHEN 400 THEN 'Information'
       WHEN 404 THEN 'Information' ELSE 'Error' END AS level
FROM fetch_log WHERE upstream_status IS NULL OR upstream_status NOT BETWEEN 200 AND 299
