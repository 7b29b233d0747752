WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1), cur_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM book_feed) WHERE rn = 1),
counts AS (
  SELECT r.book_id, b.title, count(*) AS rentals
  FROM cur_rent r JOIN cur_book b ON r.book_id = b.id GROUP BY r.book_id, b.title)
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, book_id) AS BIGINT) AS rank, book_id, title, rentals
FROM counts ORDER BY rentals DESC, book_id LIMIT 10
