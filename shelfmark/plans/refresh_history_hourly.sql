WITH marks_book AS (
  SELECT extracted_at, greatest(TIMESTAMP '1970-01-01 00:00:00', max(max(updated_at)) OVER (
           ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM book_feed GROUP BY extracted_at),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book USING (extracted_at) WHERE f.updated_at > mark),
versions_book AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at
  FROM (SELECT * FROM staged_book QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) = 1)),
timed AS (SELECT *, timezone('Asia/Jakarta', updated_at) AS t FROM versions_book)
SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at, extracted_at, t AS model_updated_at,
       md5(concat_ws('|', CAST(id AS VARCHAR), CAST(epoch_us(t) AS VARCHAR))) AS scd_id,
       t AS scd_updated_at, t AS valid_from, timezone('Asia/Jakarta', next_at) AS valid_to
FROM timed
