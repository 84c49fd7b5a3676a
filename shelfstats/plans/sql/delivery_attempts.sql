SELECT DISTINCT *, http_status IS NOT DISTINCT FROM (CASE request_kind WHEN 'notify' THEN 202 ELSE 200 END) AS ok
FROM delivery_log
WHERE request_kind IN ('notify', 'delete')
