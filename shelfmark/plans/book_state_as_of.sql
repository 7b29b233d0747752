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
v_book AS (SELECT *, timezone('Asia/Jakarta', updated_at) AS t FROM per_run_book),
hist_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, t AS model_updated_at,
         md5(concat_ws('|', CAST(id AS VARCHAR), CAST(epoch_us(t) AS VARCHAR))) AS scd_id,
         t AS scd_updated_at, t AS valid_from,
         lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to
  FROM v_book)
SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM hist_book
WHERE valid_from <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-02-15 00:00:00+00' < valid_to)
