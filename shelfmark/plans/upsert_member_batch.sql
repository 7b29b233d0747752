WITH target AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM member_feed WHERE extracted_at < TIMESTAMP '2024-03-01 00:00:00') WHERE rn = 1),
batch_rows AS (SELECT * FROM member_feed WHERE extracted_at >= TIMESTAMP '2024-03-01 00:00:00'),
batch AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM batch_rows) WHERE rn = 1)
SELECT * FROM target WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT * FROM batch
