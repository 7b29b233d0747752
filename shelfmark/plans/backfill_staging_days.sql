WITH runs_rent AS (
  SELECT extracted_at, max(created_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.created_at > m.wm), cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1)
SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM staged_rent WHERE created_at IS NULL OR CAST(created_at AS DATE) NOT BETWEEN DATE '2024-02-10' AND DATE '2024-02-12'
UNION ALL
SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM cur_rent WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-02-10' AND DATE '2024-02-12'
