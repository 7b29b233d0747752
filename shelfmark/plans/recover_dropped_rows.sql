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
mart_before AS (
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM final r
JOIN ver_book b ON b.id = r.book_id AND b.run_from <= r.join_run AND (b.run_to IS NULL OR r.join_run < b.run_to)
JOIN ver_member m ON m.id = r.library_member_id AND m.run_from <= r.join_run AND (m.run_to IS NULL OR r.join_run < m.run_to)),
mart_after AS (
SELECT r.id, r.book_id, b.title AS book_title, r.library_member_id AS renter_id, m.name AS renter_name,
       CAST(2025 - year(m.date_of_birth) AS BIGINT) AS renter_age,
       dayname(r.rent_date) AS rent_day, dayname(r.return_date) AS return_day,
       r.rent_date, r.return_date,
       date_diff('day', CAST(r.rent_date AS DATE), CAST(r.return_date AS DATE)) AS no_rent_days,
       r.created_at
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn FROM rent_feed) WHERE rn = 1) r
JOIN (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn FROM book_feed) WHERE rn = 1) b ON b.id = r.book_id
JOIN (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn FROM member_feed) WHERE rn = 1) m ON m.id = r.library_member_id)
SELECT CASE WHEN x.id IS NULL THEN 'added' WHEN y.id IS NULL THEN 'removed' ELSE 'changed' END AS action,
       CASE WHEN y.id IS NULL THEN x.id ELSE y.id END AS id, CASE WHEN y.id IS NULL THEN x.book_id ELSE y.book_id END AS book_id, CASE WHEN y.id IS NULL THEN x.book_title ELSE y.book_title END AS book_title, CASE WHEN y.id IS NULL THEN x.renter_id ELSE y.renter_id END AS renter_id, CASE WHEN y.id IS NULL THEN x.renter_name ELSE y.renter_name END AS renter_name, CASE WHEN y.id IS NULL THEN x.renter_age ELSE y.renter_age END AS renter_age, CASE WHEN y.id IS NULL THEN x.rent_day ELSE y.rent_day END AS rent_day, CASE WHEN y.id IS NULL THEN x.return_day ELSE y.return_day END AS return_day, CASE WHEN y.id IS NULL THEN x.rent_date ELSE y.rent_date END AS rent_date, CASE WHEN y.id IS NULL THEN x.return_date ELSE y.return_date END AS return_date, CASE WHEN y.id IS NULL THEN x.no_rent_days ELSE y.no_rent_days END AS no_rent_days, CASE WHEN y.id IS NULL THEN x.created_at ELSE y.created_at END AS created_at
FROM mart_before x FULL JOIN mart_after y ON x.id = y.id
WHERE x.id IS NULL OR y.id IS NULL OR x.book_id IS DISTINCT FROM y.book_id OR x.book_title IS DISTINCT FROM y.book_title OR x.renter_id IS DISTINCT FROM y.renter_id OR x.renter_name IS DISTINCT FROM y.renter_name OR x.renter_age IS DISTINCT FROM y.renter_age OR x.rent_day IS DISTINCT FROM y.rent_day OR x.return_day IS DISTINCT FROM y.return_day OR x.rent_date IS DISTINCT FROM y.rent_date OR x.return_date IS DISTINCT FROM y.return_date OR x.no_rent_days IS DISTINCT FROM y.no_rent_days OR x.created_at IS DISTINCT FROM y.created_at
