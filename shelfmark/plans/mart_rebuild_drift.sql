WITH runs_rent AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.updated_at > m.wm),
ver_rent AS (
  SELECT *, lead(run_from) OVER (PARTITION BY id ORDER BY run_from) AS run_to FROM (
    SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at, extracted_at AS run_from FROM (
      SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_rent)
    WHERE rn = 1)),
first_rent AS (SELECT id, min(extracted_at) AS first_run FROM staged_rent GROUP BY id), runs_book AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM book_feed GROUP BY extracted_at),
marks_book AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_book),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book m USING (extracted_at) WHERE f.updated_at > m.wm),
ver_book AS (
  SELECT *, lead(run_from) OVER (PARTITION BY id ORDER BY run_from) AS run_to FROM (
    SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, extracted_at AS run_from FROM (
      SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_book)
    WHERE rn = 1)),
first_book AS (SELECT id, min(extracted_at) AS first_run FROM staged_book GROUP BY id), runs_member AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM member_feed GROUP BY extracted_at),
marks_member AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_member),
staged_member AS (
  SELECT f.* FROM member_feed f JOIN marks_member m USING (extracted_at) WHERE f.updated_at > m.wm),
ver_member AS (
  SELECT *, lead(run_from) OVER (PARTITION BY id ORDER BY run_from) AS run_to FROM (
    SELECT id, name, date_of_birth, created_at, updated_at, extracted_at AS run_from FROM (
      SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_member)
    WHERE rn = 1)),
first_member AS (SELECT id, min(extracted_at) AS first_run FROM staged_member GROUP BY id),
joinable AS (
  SELECT r.*, greatest(r.run_from, fb.first_run, fm.first_run) AS join_run
  FROM ver_rent r JOIN first_book fb ON r.book_id = fb.id JOIN first_member fm ON r.library_member_id = fm.id),
live AS (SELECT * FROM joinable WHERE run_to IS NULL OR join_run < run_to),
per_run AS (SELECT join_run, max(updated_at) AS run_max FROM live GROUP BY join_run),
cursors AS (
  SELECT join_run, max(run_max) OVER (ORDER BY join_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
  FROM per_run),
written AS (
  SELECT l.* FROM live l JOIN cursors c USING (join_run) WHERE c.cursor IS NULL OR l.updated_at > c.cursor),
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM written) WHERE rn = 1),
prod_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_rent) WHERE rn = 1),
prod_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_book) WHERE rn = 1),
prod_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_member) WHERE rn = 1),
inc_mart AS (
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM final r
JOIN ver_book b ON b.id = r.book_id AND b.run_from <= r.join_run AND (b.run_to IS NULL OR r.join_run < b.run_to)
JOIN ver_member m ON m.id = r.library_member_id AND m.run_from <= r.join_run AND (m.run_to IS NULL OR r.join_run < m.run_to)),
full_mart AS (
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM prod_rent r JOIN prod_book b ON r.book_id = b.id JOIN prod_member m ON r.library_member_id = m.id)
SELECT f.id, CASE WHEN i.id IS NULL THEN 'missing' ELSE 'stale' END AS status
FROM full_mart f LEFT JOIN inc_mart i ON f.id = i.id
WHERE i.id IS NULL
   OR f.book_id IS DISTINCT FROM i.book_id OR f.book_title IS DISTINCT FROM i.book_title
   OR f.renter_id IS DISTINCT FROM i.renter_id OR f.renter_name IS DISTINCT FROM i.renter_name
   OR f.renter_age IS DISTINCT FROM i.renter_age OR f.rent_day IS DISTINCT FROM i.rent_day
   OR f.return_day IS DISTINCT FROM i.return_day OR f.rent_date IS DISTINCT FROM i.rent_date
   OR f.return_date IS DISTINCT FROM i.return_date OR f.no_rent_days IS DISTINCT FROM i.no_rent_days
   OR f.created_at IS DISTINCT FROM i.created_at
