WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1), cur_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM book_feed) WHERE rn = 1), cur_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM member_feed) WHERE rn = 1)
SELECT r.id, r.book_id, r.library_member_id,
       b.id IS NULL AS missing_book, m.id IS NULL AS missing_member
FROM cur_rent r LEFT JOIN cur_book b ON r.book_id = b.id LEFT JOIN cur_member m ON r.library_member_id = m.id
WHERE b.id IS NULL OR m.id IS NULL
