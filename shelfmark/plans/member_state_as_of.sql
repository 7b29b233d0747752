WITH runs_member AS (
  SELECT extracted_at, max(updated_at) AS run_max FROM member_feed GROUP BY extracted_at),
marks_member AS (
  SELECT extracted_at,
         greatest(coalesce(max(run_max) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01 00:00:00'), TIMESTAMP '1970-01-01 00:00:00') AS wm
  FROM runs_member),
staged_member AS (
  SELECT f.* FROM member_feed f JOIN marks_member m USING (extracted_at) WHERE f.updated_at > m.wm),
per_run_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at, extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) AS rn FROM staged_member)
  WHERE rn = 1),
v_member AS (SELECT *, timezone('Asia/Jakarta', updated_at) AS t FROM per_run_member),
hist_member AS (
  SELECT id, name, date_of_birth, created_at, updated_at, t AS model_updated_at,
         md5(concat_ws('|', CAST(id AS VARCHAR), CAST(epoch_us(t) AS VARCHAR))) AS scd_id,
         t AS scd_updated_at, t AS valid_from,
         lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to
  FROM v_member)
SELECT id, name, date_of_birth, created_at, updated_at FROM hist_member
WHERE valid_from <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-02-15 00:00:00+00' < valid_to)
