WITH runs_rent AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.updated_at > m.wm),
per_run_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_rent)
  WHERE rn = 1),
v_rent AS (SELECT *, timezone('Asia/Jakarta', updated_at) AS t FROM per_run_rent),
hist_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at, t AS model_updated_at,
         md5(concat_ws('|', CAST(id AS VARCHAR), CAST(epoch_us(t) AS VARCHAR))) AS scd_id,
         t AS scd_updated_at, t AS valid_from,
         lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to
  FROM v_rent)
SELECT * FROM hist_rent
