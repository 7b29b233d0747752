WITH runs_rent AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM rent_feed GROUP BY extracted_at),
marks_rent AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_rent),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent m USING (extracted_at) WHERE f.updated_at > m.wm)
SELECT f.id, f.updated_at, f.extracted_at, m.wm AS watermark,
       CASE WHEN f.updated_at IS NULL THEN 'null cursor' WHEN f.updated_at = m.wm THEN 'tie' ELSE 'behind' END AS reason,
       count(*) AS copies
FROM rent_feed f JOIN marks_rent m USING (extracted_at)
WHERE f.updated_at IS NULL OR f.updated_at <= m.wm
GROUP BY f.id, f.updated_at, f.extracted_at, m.wm, reason
