WITH target AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM member_feed WHERE extracted_at < TIMESTAMP '2024-03-01 00:00:00') WHERE rn = 1),
batch_rows AS (SELECT * FROM member_feed WHERE extracted_at >= TIMESTAMP '2024-03-01 00:00:00'),
batch AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM batch_rows) WHERE rn = 1)
SELECT b.id, CASE WHEN t.id IS NULL THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN t.id IS NULL THEN NULL ELSE
         (b.name IS DISTINCT FROM t.name OR b.date_of_birth IS DISTINCT FROM t.date_of_birth
          OR b.created_at IS DISTINCT FROM t.created_at OR b.updated_at IS DISTINCT FROM t.updated_at) END AS changed
FROM batch b LEFT JOIN target t ON b.id = t.id
