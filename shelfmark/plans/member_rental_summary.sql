WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1), cur_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM member_feed) WHERE rn = 1),
per AS (
  SELECT library_member_id AS id, count(*) AS rentals,
         sum(date_diff('day', CAST(rent_date AS DATE), CAST(return_date AS DATE))) AS total_days,
         max(rent_date) AS last_rent
  FROM cur_rent WHERE library_member_id IS NOT NULL GROUP BY library_member_id)
SELECT m.id, coalesce(p.rentals, 0) AS rentals, CAST(coalesce(p.total_days, 0) AS BIGINT) AS total_days, p.last_rent
FROM cur_member m LEFT JOIN per p ON m.id = p.id
