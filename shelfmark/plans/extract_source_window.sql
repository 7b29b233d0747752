WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1)
SELECT * FROM cur_rent
WHERE updated_at > TIMESTAMP '2024-02-14 00:00:00' AND updated_at <= TIMESTAMP '2024-02-15 00:00:00'
