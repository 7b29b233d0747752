WITH runs_rent AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.updated_at > m.wm), prod_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_rent) WHERE rn = 1), runs_book AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM book_feed GROUP BY extracted_at),
marks_book AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_book),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book m USING (extracted_at) WHERE f.updated_at > m.wm), prod_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_book) WHERE rn = 1), runs_member AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM member_feed GROUP BY extracted_at),
marks_member AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_member),
staged_member AS (
  SELECT f.* FROM member_feed f JOIN marks_member m USING (extracted_at) WHERE f.updated_at > m.wm), prod_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_member) WHERE rn = 1)
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM prod_rent r JOIN prod_book b ON r.book_id = b.id JOIN prod_member m ON r.library_member_id = m.id
