WITH runs_book AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM book_feed GROUP BY extracted_at),
marks_book AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_book),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book m USING (extracted_at) WHERE f.updated_at > m.wm), prod_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_book) WHERE rn = 1)
SELECT * FROM prod_book
