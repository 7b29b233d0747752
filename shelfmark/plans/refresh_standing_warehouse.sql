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
  SELECT l.* FROM live l JOIN cursors c USING (join_run) WHERE c.cursor IS NULL OR l.updated_at > c.cursor)
SELECT run_from AS extracted_at, 'src_books' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_book JOIN first_book USING (id) GROUP BY run_from
UNION ALL
SELECT run_from AS extracted_at, 'dim_books' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_book JOIN first_book USING (id) GROUP BY run_from
UNION ALL
SELECT run_from, 'snapshot_books', count(*), count(*) FILTER (run_from > first_run)
FROM ver_book JOIN first_book USING (id) GROUP BY run_from
UNION ALL
SELECT run_from AS extracted_at, 'src_members' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_member JOIN first_member USING (id) GROUP BY run_from
UNION ALL
SELECT run_from AS extracted_at, 'dim_members' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_member JOIN first_member USING (id) GROUP BY run_from
UNION ALL
SELECT run_from, 'snapshot_members', count(*), count(*) FILTER (run_from > first_run)
FROM ver_member JOIN first_member USING (id) GROUP BY run_from
UNION ALL
SELECT run_from AS extracted_at, 'src_rents' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_rent JOIN first_rent USING (id) GROUP BY run_from
UNION ALL
SELECT run_from AS extracted_at, 'fct_rent_transactions' AS table_name, count(*) FILTER (run_from = first_run) AS inserted,
       count(*) FILTER (run_from > first_run) AS updated
FROM ver_rent JOIN first_rent USING (id) GROUP BY run_from
UNION ALL
SELECT run_from, 'snapshot_rents', count(*), count(*) FILTER (run_from > first_run)
FROM ver_rent JOIN first_rent USING (id) GROUP BY run_from
UNION ALL
SELECT join_run, 'mart_rent_transactions', count(*) FILTER (join_run = first_write), count(*) FILTER (join_run > first_write)
FROM (SELECT join_run, min(join_run) OVER (PARTITION BY id) AS first_write FROM written) GROUP BY join_run
