WITH cur_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM rent_feed) WHERE rn = 1), runs_rent AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.updated_at > m.wm), prod_rent AS (
  SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_rent) WHERE rn = 1)
SELECT s.id, CASE WHEN p.id IS NULL THEN 'missing' ELSE 'stale' END AS status
FROM cur_rent s LEFT JOIN prod_rent p ON s.id = p.id
WHERE p.id IS NULL
   OR s.book_id IS DISTINCT FROM p.book_id OR s.library_member_id IS DISTINCT FROM p.library_member_id
   OR s.rent_date IS DISTINCT FROM p.rent_date OR s.return_date IS DISTINCT FROM p.return_date
   OR s.created_at IS DISTINCT FROM p.created_at OR s.updated_at IS DISTINCT FROM p.updated_at
