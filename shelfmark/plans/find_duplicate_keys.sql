WITH d AS (
  SELECT extracted_at, id, count(*) AS copies FROM rent_feed
  GROUP BY extracted_at, id, book_id, library_member_id, rent_date, return_date, created_at, updated_at)
SELECT extracted_at, id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM d GROUP BY extracted_at, id HAVING sum(copies) > 1
