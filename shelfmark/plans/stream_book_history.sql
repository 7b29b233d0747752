WITH per_run AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn
    FROM book_feed WHERE updated_at IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, max(updated_at) OVER (PARTITION BY id ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM per_run),
v AS (SELECT *, timezone('Asia/Jakarta', updated_at) AS t FROM marked WHERE best_before IS NULL OR updated_at > best_before)
SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, t AS model_updated_at,
       md5(concat_ws('|', CAST(id AS VARCHAR), CAST(epoch_us(t) AS VARCHAR))) AS scd_id,
       t AS scd_updated_at, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to
FROM v
