SELECT endpoint, CAST(requested_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)) AS usable,
       count(*) - count(*) FILTER (WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)) AS failed
FROM api_payloads GROUP BY endpoint, CAST(requested_at AS DATE)
