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
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM cur_rent r JOIN cur_book b ON r.book_id = b.id JOIN cur_member m ON r.library_member_id = m.id
