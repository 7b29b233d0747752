WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1), cur_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM book_feed) WHERE rn = 1),
active AS (
  SELECT book_id, count(*) AS active FROM cur_rent
  WHERE rent_date <= TIMESTAMP '2024-02-15 12:00:00'
    AND (return_date IS NULL OR TIMESTAMP '2024-02-15 12:00:00' < return_date)
  GROUP BY book_id)
SELECT a.book_id, a.active, b.stock, a.active > b.stock AS over_stock
FROM active a LEFT JOIN cur_book b ON a.book_id = b.id
