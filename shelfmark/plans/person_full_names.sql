SELECT payload_id,
  CASE WHEN status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN
    json_extract_string(body, '$.results[0].name.first') || ' ' || json_extract_string(body, '$.results[0].name.last')
  END AS full_name
FROM api_payloads WHERE endpoint = 'person'
