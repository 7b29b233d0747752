WITH runs_book AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM book_feed GROUP BY extracted_at),
marks_book AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_book),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book m USING (extracted_at) WHERE f.updated_at > m.wm),
per_run_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_book)
  WHERE rn = 1),
versions AS (
  SELECT id, genre, stock, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
  FROM per_run_book),
days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(extracted_at)), date_trunc('day', max(extracted_at)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM book_feed),
counting AS (
  SELECT day, day + INTERVAL 1 DAY AS e, v.* FROM days JOIN versions v
  ON v.valid_from <= day + INTERVAL 1 DAY AND (v.valid_to IS NULL OR day + INTERVAL 1 DAY < v.valid_to)),
rents AS (SELECT book_id, rent_date, return_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn FROM rent_feed) WHERE rn = 1),
lent AS (
  SELECT day, genre, count(*) AS copies_out FROM counting JOIN rents
  ON book_id = id AND rent_date <= e AND (return_date IS NULL OR e < return_date) GROUP BY day, genre)
SELECT c.day, c.genre, c.books, c.held, coalesce(l.copies_out, 0) AS copies_out, c.held - coalesce(l.copies_out, 0) AS free
FROM (SELECT day, genre, count(*) AS books, CAST(sum(coalesce(stock, 0)) AS BIGINT) AS held FROM counting GROUP BY day, genre) c
LEFT JOIN lent l ON l.day = c.day AND l.genre IS NOT DISTINCT FROM c.genre
