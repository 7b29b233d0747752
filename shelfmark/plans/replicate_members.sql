WITH runs_member AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM member_feed GROUP BY extracted_at),
marks_member AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_member),
staged_member AS (
  SELECT f.* FROM member_feed f JOIN marks_member m USING (extracted_at) WHERE f.updated_at > m.wm), prod_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extracted_at DESC) AS rn
    FROM staged_member) WHERE rn = 1)
SELECT * FROM prod_member
