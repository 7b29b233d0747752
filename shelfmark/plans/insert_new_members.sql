WITH target AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM member_feed WHERE extracted_at < TIMESTAMP '2024-03-01 00:00:00') WHERE rn = 1),
batch_rows AS (SELECT * FROM member_feed WHERE extracted_at >= TIMESTAMP '2024-03-01 00:00:00'),
distinct_rows AS (SELECT DISTINCT id, name, date_of_birth, created_at, updated_at, extracted_at FROM batch_rows),
ok AS (
  SELECT * EXCLUDE (extracted_at) FROM distinct_rows
  WHERE id NOT IN (SELECT id FROM target)
    AND id IN (SELECT id FROM distinct_rows GROUP BY id HAVING count(*) = 1))
SELECT * FROM target UNION ALL SELECT * FROM ok
