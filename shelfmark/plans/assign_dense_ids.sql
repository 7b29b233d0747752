WITH ok AS (
  SELECT payload_id, CAST(json_extract(body, '$.works') AS JSON[]) AS works
  FROM api_payloads WHERE endpoint = 'catalogue' AND status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)),
w AS (SELECT payload_id, unnest(works) AS work, unnest(range(1, len(works) + 1)) AS pos FROM ok)
SELECT payload_id, CAST(pos AS BIGINT) AS pos,
       (SELECT max(id) FROM book_feed) + row_number() OVER (ORDER BY payload_id, pos) AS new_id
FROM w
